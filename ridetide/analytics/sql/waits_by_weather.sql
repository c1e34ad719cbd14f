SELECT park_name, weather_condition, temp_category, count(DISTINCT wait_hour) AS hours,
       count(*) AS snapshots, avg(standby_wait) AS avg_wait_minutes,
       avg((standby_wait > 60)::INTEGER) AS very_long_share
FROM {{posted_waits}} LEFT JOIN {{latest_readings}} ON wait_hour = weather_hour
GROUP BY ALL
