WITH raw AS (
    SELECT 'raw_wait_times' AS table_name, park_id, collected_at, standby_wait AS value
    FROM (FROM raw_wait_times UNION ALL FROM {{ingest_wait_times}})
    UNION ALL
    SELECT 'raw_forecast', park_id, collected_at, wait_time
    FROM (FROM raw_forecast UNION ALL FROM {{ingest_forecast}})
    UNION ALL
    SELECT 'raw_weather', NULL, collected_at, humidity_pct
    FROM (FROM raw_weather UNION ALL FROM {{ingest_weather}})
)
SELECT table_name, park_id, timezone('UTC', collected_at)::DATE AS collected_date,
       count(*) AS row_count, count(DISTINCT collected_at) AS pulls,
       coalesce(sum(value), 0)::BIGINT AS value_sum
FROM raw
GROUP BY ALL
