-- Every wait row with its park's name, its UTC hour, and its local date and hour.
SELECT raw_wait_times.*, park_name,
       time_bucket(INTERVAL 1 HOUR, collected_at) AS wait_hour,
       timezone('America/New_York', collected_at)::DATE AS local_date,
       hour(timezone('America/New_York', collected_at))::INTEGER AS hour_of_day
FROM raw_wait_times LEFT JOIN parks USING (park_id)
