WITH restated AS (
    SELECT park_id, time_bucket(INTERVAL 1 HOUR, collected_at) AS hour_collected,
           count(standby_wait) AS waits, avg(standby_wait) AS mean, max(standby_wait) AS longest
    FROM {{document_attractions}}
    WHERE status = 'OPERATING'
    GROUP BY ALL
)
SELECT park_id, hour_collected, late_documents,
       published.snapshots AS published_snapshots, published.avg_wait_minutes AS published_avg_wait,
       coalesce(waits, 0) AS snapshots, mean AS avg_wait_minutes, longest AS max_wait_minutes
FROM {{stream_closed_hours}} AS published LEFT JOIN restated USING (park_id, hour_collected)
WHERE late_documents > 0
