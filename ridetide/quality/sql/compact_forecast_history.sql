WITH kept AS (
    SELECT *
    FROM raw_forecast
    WHERE ride_id IS NOT NULL AND forecasted_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ride_id, forecasted_time, collected_at
        ORDER BY wait_time DESC NULLS LAST, percentage DESC NULLS LAST
    ) = 1
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY ride_id, forecasted_time ORDER BY collected_at)
           - row_number() OVER (
               PARTITION BY ride_id, forecasted_time, wait_time, percentage ORDER BY collected_at
           ) AS island
    FROM kept
)
SELECT ride_id, forecasted_time, row_number() OVER by_time::INTEGER AS revision, wait_time,
       percentage, min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at,
       count(*) AS pulls, wait_time::BIGINT - lag(wait_time) OVER by_time AS wait_change
FROM islands
GROUP BY ride_id, forecasted_time, wait_time, percentage, island
WINDOW by_time AS (PARTITION BY ride_id, forecasted_time ORDER BY min(collected_at))
