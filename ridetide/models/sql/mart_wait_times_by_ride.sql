-- The whole-history statement, over a raw table narrowed to the trailing day.
WITH raw_wait_times AS (
    SELECT * FROM raw_wait_times WHERE collected_at >= TIMESTAMPTZ '2025-11-09 00:00:00Z'
)
SELECT * FROM {{ride_mart_full_history}}
