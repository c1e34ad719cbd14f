WITH last_entries AS (
    FROM {{document_attractions}}
    WHERE ride_id IS NOT NULL
    QUALIFY entry_position = max(entry_position) OVER (PARTITION BY document_id, ride_id)
), numbered AS (
    SELECT park_id, ride_id, collected_at, document_id, status, standby_wait,
           row_number() OVER (snapshot ORDER BY landed_at, document_id) AS number,
           count(*) OVER snapshot AS versions
    FROM last_entries
    WINDOW snapshot AS (PARTITION BY park_id, ride_id, collected_at)
), compared AS (
    SELECT park_id, early.document_id <> late.document_id AS is_resent,
           early.status IS DISTINCT FROM late.status AS has_new_status,
           early.standby_wait IS DISTINCT FROM late.standby_wait AS has_new_wait,
           abs(late.standby_wait::BIGINT - early.standby_wait) AS minutes
    FROM numbered AS early JOIN numbered AS late USING (park_id, ride_id, collected_at)
    WHERE early.number = 1 AND late.number = late.versions
)
SELECT park_id, count(*) AS snapshots, count(*) FILTER (is_resent) AS resent,
       count(*) FILTER (is_resent AND has_new_status) AS status_corrections,
       count(*) FILTER (is_resent AND has_new_wait) AS wait_corrections,
       avg(minutes) FILTER (is_resent AND has_new_wait) AS avg_correction_minutes
FROM compared
GROUP BY ALL
