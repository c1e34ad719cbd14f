WITH times AS (
    SELECT 'raw_wait_times' AS table_name, collected_at FROM raw_wait_times
    UNION ALL SELECT 'raw_forecast', collected_at FROM raw_forecast
    UNION ALL SELECT 'raw_weather', collected_at FROM raw_weather
)
SELECT table_name, timezone('UTC', collected_at)::DATE AS collected_date,
       count(*) AS row_count, count(DISTINCT collected_at) AS pulls,
       min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM times
GROUP BY ALL
