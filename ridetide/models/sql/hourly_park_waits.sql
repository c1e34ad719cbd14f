-- The wait side of the weather marts.
SELECT wait_hour, park_name,
       round(avg(standby_wait), 6) AS avg_wait_minutes,
       max(standby_wait) AS max_wait_minutes,
       count(DISTINCT ride_id) AS rides_tracked
FROM {{posted_waits}}
GROUP BY ALL
