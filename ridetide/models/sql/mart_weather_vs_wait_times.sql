SELECT waits.*, temperature_f, humidity_pct, precipitation_mm, weather_condition, temp_category,
       wind_speed_kmh
FROM {{hourly_park_waits}} AS waits LEFT JOIN {{stg_weather}} ON wait_hour = weather_hour
