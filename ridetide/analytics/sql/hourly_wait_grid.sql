WITH observed AS (
    SELECT *
    FROM {{timed_waits}}
    WHERE ride_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ride_id, wait_hour
        ORDER BY collected_at DESC, standby_wait DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
), grid AS (
    SELECT ride_id,
           unnest(generate_series(min(wait_hour), max(wait_hour), INTERVAL 1 HOUR)) AS wait_hour
    FROM observed
    GROUP BY ride_id
)
SELECT grid.*, status, standby_wait,
       ((epoch(grid.wait_hour) - epoch(observed.wait_hour)) / 3600)::INTEGER AS hours_stale
FROM grid
ASOF JOIN observed ON grid.ride_id = observed.ride_id AND grid.wait_hour >= observed.wait_hour
WHERE hours_stale <= 3
