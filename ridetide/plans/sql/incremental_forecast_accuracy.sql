-- A full rebuild, over raw tables that the documents were added to.
WITH raw_wait_times AS (FROM raw_wait_times UNION ALL FROM {{ingest_wait_times}}),
     raw_forecast AS (FROM raw_forecast UNION ALL FROM {{ingest_forecast}})
SELECT * FROM {{forecast_accuracy}}
