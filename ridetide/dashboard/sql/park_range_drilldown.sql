WITH raw_wait_times AS (
    SELECT *
    FROM raw_wait_times
    WHERE collected_at >= TIMESTAMPTZ '2025-11-01 04:00:00Z'
      AND collected_at < TIMESTAMPTZ '2025-11-03 05:00:00Z'
)
SELECT * EXCLUDE (park_name) FROM {{ride_mart_full_history}} WHERE park_name = 'Quillmarrow Gardens'
