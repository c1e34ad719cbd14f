SELECT today.ride_id, count(*) AS hours, avg(absolute_error) AS forecast_mae,
       avg(abs(yesterday.actual_wait - today.actual_wait)) AS naive_mae, avg(error_minutes) AS bias,
       forecast_mae / nullif(naive_mae, 0) AS error_ratio
FROM {{forecast_accuracy}} AS today
JOIN {{ride_hours}} AS yesterday
    ON today.ride_id = yesterday.ride_id
 AND today.wait_hour = yesterday.wait_hour + INTERVAL 24 HOUR
GROUP BY today.ride_id
