-- A full rebuild, over a raw table that the documents were added to.
WITH raw_wait_times AS (FROM raw_wait_times UNION ALL FROM {{ingest_wait_times}})
SELECT * FROM {{park_mart_full_history}}
