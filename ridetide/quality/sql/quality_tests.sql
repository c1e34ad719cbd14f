WITH counts AS (
    SELECT 'raw_wait_times' AS table_name, count(*) AS total_rows,
           count(*) - count(ride_id) AS null_ride_id,
           count(*) FILTER (standby_wait < 0) AS negative_wait,
           count(*) FILTER (park_id NOT IN (SELECT park_id FROM parks)) AS unlisted_park,
           count(ride_id) - count(DISTINCT (ride_id, collected_at)) FILTER (ride_id IS NOT NULL)
               AS repeated_key
    FROM raw_wait_times
    UNION ALL
    SELECT 'raw_forecast', count(*), count(*) - count(ride_id), count(*) FILTER (wait_time < 0),
           count(*) FILTER (park_id NOT IN (SELECT park_id FROM parks)),
           count(*) FILTER (has_key)
               - count(DISTINCT (ride_id, collected_at, forecasted_time)) FILTER (has_key)
    FROM (SELECT *, ride_id IS NOT NULL AND forecasted_time IS NOT NULL AS has_key
          FROM raw_forecast)
)
SELECT table_name, test_name, failing_rows, total_rows, failing_rows = 0 AS passed
FROM counts
UNPIVOT (failing_rows FOR test_name IN (null_ride_id, negative_wait, unlisted_park, repeated_key))
