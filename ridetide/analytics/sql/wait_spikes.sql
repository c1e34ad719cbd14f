WITH snapshots AS (
    SELECT ride_id, collected_at, hour_of_day, max(standby_wait) AS standby_wait
    FROM {{ride_waits}}
    GROUP BY ALL
), usual AS (
    SELECT ride_id, hour_of_day, median(standby_wait::DOUBLE) AS usual_wait,
           greatest(mad(standby_wait::DOUBLE), 5) AS spread
    FROM snapshots
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT ride_id, collected_at, standby_wait, usual_wait, spread,
       (standby_wait - usual_wait) / spread AS score
FROM snapshots JOIN usual USING (ride_id, hour_of_day)
WHERE score > 5
