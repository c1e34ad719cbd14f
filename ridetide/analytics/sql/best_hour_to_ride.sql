WITH hours AS (
    SELECT ride_id, hour_of_day, sum(standby_wait) / count(*) AS mean
    FROM {{ride_waits}}
    GROUP BY ALL
    HAVING count(DISTINCT local_date) >= 5
)
SELECT ride_id,
       first(hour_of_day ORDER BY mean, hour_of_day) AS best_hour, min(mean) AS best_avg_wait,
       first(hour_of_day ORDER BY mean DESC, hour_of_day) AS worst_hour,
       max(mean) AS worst_avg_wait,
       max(mean) - min(mean) AS minutes_saved, count(*)::INTEGER AS hours_compared
FROM hours
GROUP BY ALL
