WITH events AS (
    SELECT 'live' AS source, collected_at, 'document' AS kind, reason FROM {{live_verdicts}}
    UNION ALL SELECT 'weather', collected_at, 'document', reason FROM {{weather_verdicts}}
    UNION ALL SELECT 'live', collected_at, 'wait', NULL FROM {{ingest_wait_times}}
    UNION ALL SELECT 'live', collected_at, 'forecast', NULL FROM {{ingest_forecast}}
    UNION ALL SELECT 'weather', collected_at, 'weather', NULL FROM {{ingest_weather}}
)
SELECT source, collected_at,
       count(*) FILTER (kind = 'document') AS documents,
       count(reason) AS rejected_documents,
       count(*) FILTER (kind = 'wait') AS wait_rows,
       count(*) FILTER (kind = 'forecast') AS forecast_rows,
       count(*) FILTER (kind = 'weather') AS weather_rows
FROM events
GROUP BY ALL
