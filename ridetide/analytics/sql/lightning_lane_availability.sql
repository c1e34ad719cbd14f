SELECT park_name, wait_hour AS hour_collected, count(*) AS snapshots,
       count(*) FILTER (lightning_lane_state = 'AVAILABLE') AS available_snapshots,
       available_snapshots / snapshots AS available_share,
       avg(epoch_us(lightning_lane_return_start) - epoch_us(collected_at))
           FILTER (lightning_lane_state = 'AVAILABLE') / 6e7 AS avg_return_minutes
FROM {{timed_waits}}
WHERE lightning_lane_state IS NOT NULL
GROUP BY park_name, wait_hour
