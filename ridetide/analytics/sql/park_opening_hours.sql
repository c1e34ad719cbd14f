WITH pulls AS (
    SELECT park_id, local_date, collected_at,
           count(DISTINCT ride_id) FILTER (status = 'OPERATING') AS running,
           running >= count(DISTINCT ride_id) / 2 AS is_open
    FROM {{timed_waits}}
    WHERE ride_id IS NOT NULL
    GROUP BY park_id, local_date, collected_at
)
SELECT park_id, local_date, count(*) AS pulls, count(*) FILTER (is_open) AS open_pulls,
       min(collected_at) FILTER (is_open) AS first_open_at,
       max(collected_at) FILTER (is_open) AS last_open_at, max(running) AS most_rides_operating
FROM pulls
GROUP BY ALL
