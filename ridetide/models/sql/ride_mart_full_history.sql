SELECT ride_id, ride_name, park_name,
       count(*) AS total_snapshots,
       round(avg(standby_wait), 6) AS avg_wait_minutes,
       max(standby_wait) AS max_wait_minutes,
       min(standby_wait) AS min_wait_minutes,
       count(*) FILTER (standby_wait > 60) AS very_long_wait_count
FROM {{posted_waits}}
GROUP BY ALL
