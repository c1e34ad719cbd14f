SELECT ['PARK_DAY', 'PARK', 'DAY', 'ALL'][1 + grouping(park_name, local_date)] AS level,
       park_name, local_date, count(*) AS snapshots, count(DISTINCT ride_id) AS rides,
       avg(standby_wait) AS avg_wait_minutes, max(standby_wait) AS max_wait_minutes,
       count(*) FILTER (standby_wait > 60) AS very_long_wait_count
FROM {{posted_waits}}
GROUP BY CUBE (park_name, local_date)
