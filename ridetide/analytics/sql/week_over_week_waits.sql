WITH cells AS (
    SELECT park_id, ride_id, local_date, hour_of_day, avg(standby_wait) AS wait
    FROM {{ride_waits}}
    GROUP BY ALL
)
SELECT park_id, later.local_date, count(*) AS pairs, count(DISTINCT ride_id) AS rides,
       avg(later.wait) AS avg_wait, avg(earlier.wait) AS previous_avg_wait,
       CASE WHEN previous_avg_wait > 0 THEN avg_wait / previous_avg_wait END AS wait_ratio
FROM cells AS later JOIN cells AS earlier USING (park_id, ride_id, hour_of_day)
WHERE later.local_date = earlier.local_date + 7
GROUP BY park_id, later.local_date
