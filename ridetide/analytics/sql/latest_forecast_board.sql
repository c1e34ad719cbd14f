WITH newest AS (
    SELECT *
    FROM raw_forecast
    WHERE ride_id IS NOT NULL AND collected_at <= TIMESTAMPTZ '2025-11-09 17:30:00Z'
    QUALIFY collected_at = max(collected_at) OVER (PARTITION BY ride_id)
), coming AS (
    SELECT ride_id, forecasted_time, max(wait_time) AS wait_time, collected_at
    FROM newest
    WHERE wait_time IS NOT NULL AND forecasted_time > TIMESTAMPTZ '2025-11-09 17:30:00Z'
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY ride_id ORDER BY wait_time, forecasted_time) = 1 AS is_best
FROM coming
