WITH hours AS (
    SELECT park_id, local_date, hour_of_day, sum(standby_wait) AS minutes, count(*) AS snapshots
    FROM {{ride_waits}}
    GROUP BY ALL
), days AS (
    SELECT park_id, local_date, sum(minutes) / sum(snapshots) AS avg_wait_minutes,
           first(hour_of_day ORDER BY minutes / snapshots DESC, hour_of_day) AS peak_hour,
           max(minutes / snapshots) AS peak_avg_wait
    FROM hours
    GROUP BY ALL
)
SELECT park_id, local_date, avg_wait_minutes,
       (SELECT 1 + 10 * count(*) FILTER (other.avg_wait_minutes < days.avg_wait_minutes) // count(*)
        FROM days AS other
        WHERE other.park_id = days.park_id)::INTEGER AS crowd_level,
       peak_hour, peak_avg_wait
FROM days
