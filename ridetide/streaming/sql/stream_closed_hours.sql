WITH sound AS (
    SELECT document_id, park_id, time_bucket(INTERVAL 1 HOUR, collected_at) AS hour_collected,
           landed_at < hour_collected + INTERVAL 2 HOUR AS is_on_time
    FROM {{live_verdicts}}
    WHERE reason IS NULL
), waits AS (
    SELECT document_id, standby_wait FROM {{document_attractions}} WHERE status = 'OPERATING'
)
SELECT park_id, hour_collected,
       count(DISTINCT document_id) FILTER (is_on_time) AS on_time_documents,
       count(DISTINCT document_id) FILTER (NOT is_on_time) AS late_documents,
       count(standby_wait) FILTER (is_on_time) AS snapshots,
       avg(standby_wait) FILTER (is_on_time) AS avg_wait_minutes,
       max(standby_wait) FILTER (is_on_time) AS max_wait_minutes
FROM sound LEFT JOIN waits USING (document_id)
GROUP BY ALL
