WITH pulls AS (
    SELECT ride_id, collected_at, max(ride_name) AS ride_name
    FROM raw_wait_times
    WHERE ride_id IS NOT NULL AND ride_name IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY ride_id ORDER BY collected_at)
           - row_number() OVER (PARTITION BY ride_id, ride_name ORDER BY collected_at) AS island
    FROM pulls
)
SELECT ride_id, row_number() OVER by_time::INTEGER AS version, ride_name,
       min(collected_at) AS valid_from, lead(min(collected_at)) OVER by_time AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS pulls
FROM islands
GROUP BY ride_id, ride_name, island
WINDOW by_time AS (PARTITION BY ride_id ORDER BY min(collected_at))
