-- The mean posted wait of each ride and hour.
SELECT ride_id, wait_hour, avg(standby_wait) AS actual_wait FROM {{ride_waits}} GROUP BY ALL
