SELECT park_id, local_date,
       row_number() OVER (
           PARTITION BY park_id, local_date ORDER BY sum(standby_wait) / count(*) DESC, ride_id
       )::INTEGER AS position,
       ride_id, avg(standby_wait) AS avg_wait_minutes, max(standby_wait) AS max_wait_minutes,
       count(*) AS snapshots
FROM {{ride_waits}}
GROUP BY park_id, local_date, ride_id
QUALIFY position <= 3
