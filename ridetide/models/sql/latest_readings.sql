-- The latest weather reading of each hour.
SELECT *
FROM {{stg_weather}}
QUALIFY row_number() OVER (
    PARTITION BY weather_hour
    ORDER BY collected_at DESC, temperature_f DESC NULLS LAST, humidity_pct DESC NULLS LAST,
             precipitation_mm DESC NULLS LAST, weather_code DESC NULLS LAST,
             wind_speed_kmh DESC NULLS LAST
) = 1
