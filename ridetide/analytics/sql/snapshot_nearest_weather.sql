WITH nearest AS (
    SELECT pulls.collected_at, raw_weather.collected_at AS weather_at, temperature_f,
           precipitation_mm, weather_code
    FROM (SELECT DISTINCT collected_at FROM raw_wait_times) AS pulls
    JOIN raw_weather ON raw_weather.collected_at
        BETWEEN pulls.collected_at - INTERVAL 1 HOUR AND pulls.collected_at + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY pulls.collected_at
        ORDER BY abs(epoch_us(weather_at) - epoch_us(pulls.collected_at)), weather_at,
                 temperature_f DESC NULLS LAST, humidity_pct DESC NULLS LAST,
                 precipitation_mm DESC NULLS LAST, weather_code DESC NULLS LAST
    ) = 1
)
SELECT ride_id, park_id, collected_at, status, standby_wait, weather_at, temperature_f,
       precipitation_mm, weather_code
FROM raw_wait_times LEFT JOIN nearest USING (collected_at)
