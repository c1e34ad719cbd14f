WITH hours AS (
    SELECT weather_hour AS wait_hour, bool_or(precipitation_mm > 0) AS is_wet
    FROM {{stg_weather}}
    WHERE isfinite(precipitation_mm)
    GROUP BY ALL
)
SELECT ride_id, count(*) FILTER (is_wet) AS wet_snapshots,
       count(*) FILTER (NOT is_wet) AS dry_snapshots,
       avg(standby_wait) FILTER (is_wet AND status = 'OPERATING') AS wet_avg_wait,
       avg(standby_wait) FILTER (NOT is_wet AND status = 'OPERATING') AS dry_avg_wait,
       count(*) FILTER (is_wet AND status = 'DOWN') / nullif(wet_snapshots, 0) AS wet_down_share,
       count(*) FILTER (NOT is_wet AND status = 'DOWN') / nullif(dry_snapshots, 0)
           AS dry_down_share,
       wet_avg_wait / nullif(dry_avg_wait, 0) AS wait_ratio
FROM {{timed_waits}} JOIN hours USING (wait_hour)
WHERE ride_id IS NOT NULL AND status IN ('OPERATING', 'DOWN')
GROUP BY ride_id
