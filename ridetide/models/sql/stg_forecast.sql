SELECT raw_forecast.*, park_name,
       time_bucket(INTERVAL 1 HOUR, forecasted_time) AS forecast_hour,
       strftime(timezone('America/New_York', forecasted_time), '%a') AS day_of_week,
       hour(timezone('America/New_York', forecasted_time))::INTEGER AS hour_of_day
FROM raw_forecast LEFT JOIN parks USING (park_id)
