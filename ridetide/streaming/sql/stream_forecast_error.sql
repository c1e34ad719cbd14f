SELECT waits.park_id, wait_hour, count(*) AS pairs, avg(wait_time::BIGINT - standby_wait) AS bias,
       avg(abs(wait_time::BIGINT - standby_wait)) AS mean_absolute_error
FROM {{ride_waits}} AS waits
JOIN {{stg_forecast}} AS forecasts
  ON waits.ride_id = forecasts.ride_id AND wait_hour = forecast_hour
WHERE wait_time IS NOT NULL
  AND forecasts.collected_at >= wait_hour - INTERVAL 3 HOUR AND forecasts.collected_at < wait_hour
GROUP BY ALL
