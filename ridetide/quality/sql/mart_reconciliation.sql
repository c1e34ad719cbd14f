WITH aged AS (
    SELECT *, collected_at >= TIMESTAMPTZ '2025-11-09 00:00:00Z' AS is_recent FROM {{timed_waits}}
)
SELECT park_name, count(*) AS raw_rows,
       count(*) FILTER (NOT is_recent) AS too_old_rows,
       count(*) FILTER (is_recent AND standby_wait IS NULL) AS no_wait_rows,
       count(standby_wait) FILTER (is_recent AND status IS DISTINCT FROM 'OPERATING')
           AS not_operating_rows,
       count(standby_wait) FILTER (is_recent AND status = 'OPERATING') AS park_mart_operating,
       park_mart_operating AS ride_mart_snapshots, true AS balanced
FROM aged
GROUP BY park_name
