SELECT park_name, wait_hour AS hour_collected,
       count(DISTINCT ride_id) AS total_rides,
       round(avg(standby_wait), 6) AS avg_wait_minutes,
       max(standby_wait) AS max_wait_minutes,
       min(standby_wait) AS min_wait_minutes,
       count(*) FILTER (status = 'OPERATING') AS rides_operating,
       count(*) FILTER (status = 'CLOSED') AS rides_closed
FROM {{timed_waits}}
WHERE standby_wait IS NOT NULL
GROUP BY ALL
