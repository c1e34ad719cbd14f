SELECT ride_id, strftime(local_date, '%a') AS day_of_week, hour_of_day, count(*) AS snapshots,
       count(DISTINCT local_date) AS days, avg(standby_wait) AS avg_wait_minutes,
       stddev_pop(standby_wait) AS stddev_wait_minutes, max(standby_wait) AS max_wait_minutes
FROM {{ride_waits}}
GROUP BY ALL
