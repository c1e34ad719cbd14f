-- The weather mart, over raw tables that the documents were added to.
WITH raw_wait_times AS (FROM raw_wait_times UNION ALL FROM {{ingest_wait_times}}),
     raw_weather AS (FROM raw_weather UNION ALL FROM {{ingest_weather}})
SELECT * FROM {{mart_weather_vs_wait_times}}
