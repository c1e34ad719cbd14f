WITH loaded AS (
    SELECT 'raw_wait_times' AS table_name, collected_at, standby_wait AS amount
    FROM {{ingest_wait_times}}
    UNION ALL SELECT 'raw_forecast', collected_at, wait_time FROM {{ingest_forecast}}
    UNION ALL SELECT 'raw_weather', collected_at, humidity_pct FROM {{ingest_weather}}
)
SELECT table_name, collected_at, count(*) AS row_count,
       coalesce(sum(amount), 0)::BIGINT AS value_sum
FROM loaded
GROUP BY ALL
