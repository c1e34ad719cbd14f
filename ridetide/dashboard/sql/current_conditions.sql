SELECT wait_hour, temperature_f, humidity_pct, weather_condition, precipitation_mm
FROM (SELECT max(wait_hour) AS wait_hour FROM {{posted_waits}} HAVING count(*) > 0)
LEFT JOIN {{latest_readings}} ON wait_hour = weather_hour
