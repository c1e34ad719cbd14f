SELECT park_id, wait_hour + to_hours(ahead) AS period_end, count(*) AS snapshots,
       avg(standby_wait) AS avg_wait_minutes, max(standby_wait) AS max_wait_minutes,
       count(*) FILTER (standby_wait > 60) AS very_long_wait_count
FROM (SELECT *, unnest(generate_series(1, 24)) AS ahead FROM {{posted_waits}})
GROUP BY ALL
