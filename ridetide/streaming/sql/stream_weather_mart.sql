SELECT waits.*, collected_at AS weather_at, temperature_f, precipitation_mm, weather_code
FROM {{hourly_park_waits}} AS waits LEFT JOIN {{latest_readings}} ON wait_hour = weather_hour
