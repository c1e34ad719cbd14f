SELECT *,
       time_bucket(INTERVAL 1 HOUR, collected_at) AS weather_hour,
       CASE WHEN precipitation_mm > 0 THEN 'RAINY'
            WHEN weather_code >= 95 THEN 'STORMY'
            WHEN weather_code >= 61 THEN 'DRIZZLE'
            WHEN weather_code >= 3 THEN 'CLOUDY'
            ELSE 'CLEAR' END AS weather_condition,
       CASE WHEN temperature_f >= 95 THEN 'VERY_HOT'
            WHEN temperature_f >= 85 THEN 'HOT'
            WHEN temperature_f >= 75 THEN 'WARM'
            WHEN temperature_f >= 65 THEN 'MILD'
            ELSE 'COOL' END AS temp_category
FROM raw_weather
