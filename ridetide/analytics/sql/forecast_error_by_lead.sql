WITH forecasts AS (
    SELECT DISTINCT ride_id, park_id, forecasted_time, wait_time, collected_at,
           forecast_hour AS wait_hour,
           (epoch(forecast_hour) / 3600 - floor(epoch(collected_at) / 3600))::INTEGER AS lead_hours
    FROM {{stg_forecast}}
    WHERE wait_time IS NOT NULL
)
SELECT park_id, lead_hours, count(*) AS forecasts, avg(wait_time - actual_wait) AS bias,
       avg(abs(wait_time - actual_wait)) AS mean_absolute_error,
       sqrt(avg((wait_time - actual_wait) ** 2)) AS root_mean_square_error
FROM forecasts JOIN {{ride_hours}} USING (ride_id, wait_hour)
WHERE lead_hours >= 1
GROUP BY ALL
