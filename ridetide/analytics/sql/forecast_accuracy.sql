WITH predictions AS (
    SELECT ride_id, forecast_hour AS wait_hour, collected_at AS predicted_at,
           avg(wait_time) AS predicted_wait
    FROM {{stg_forecast}}
    WHERE wait_time IS NOT NULL AND collected_at < forecast_hour
    GROUP BY ride_id, forecast_hour, collected_at
    QUALIFY collected_at = max(collected_at) OVER (PARTITION BY ride_id, forecast_hour)
)
SELECT *, predicted_wait - actual_wait AS error_minutes, abs(error_minutes) AS absolute_error
FROM predictions JOIN {{ride_hours}} USING (ride_id, wait_hour)
