WITH offers AS (
    SELECT ride_id, standby_wait,
           greatest(epoch_us(lightning_lane_return_start) - epoch_us(collected_at), 0) / 60e6
               AS delay
    FROM {{ride_waits}}
    WHERE lightning_lane_state = 'AVAILABLE' AND lightning_lane_return_start IS NOT NULL
)
SELECT ride_id, count(*) AS offers, avg(standby_wait) AS avg_minutes_saved,
       avg(delay) AS avg_return_minutes,
       count(*) FILTER (delay < standby_wait) / count(*) AS sooner_share
FROM offers
GROUP BY ALL
