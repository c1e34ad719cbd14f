SELECT DISTINCT ride_id, collected_at, count(*) OVER last_day AS total_snapshots,
       sum(standby_wait) OVER last_day / count(*) OVER last_day AS avg_wait_minutes,
       max(standby_wait) OVER last_day AS max_wait_minutes,
       min(standby_wait) OVER last_day AS min_wait_minutes,
       count(*) FILTER (standby_wait > 60) OVER last_day AS very_long_wait_count
FROM {{ride_waits}}
WINDOW last_day AS (
    PARTITION BY ride_id ORDER BY epoch_us(collected_at) RANGE 86400000000 PRECEDING
)
