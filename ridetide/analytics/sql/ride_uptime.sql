WITH spans AS (
    SELECT *, lag(state) OVER by_time AS state_before,
           least(coalesce(
               (epoch_us(lead(collected_at) OVER by_time) - epoch_us(collected_at)) / 6e7, 0
           ), 120) AS minutes
    FROM {{ride_states}}
    WINDOW by_time AS (PARTITION BY ride_id ORDER BY collected_at)
)
SELECT ride_id,
       coalesce(sum(minutes) FILTER (state = 'operating'), 0) AS operating_minutes,
       coalesce(sum(minutes) FILTER (state = 'down'), 0) AS down_minutes,
       operating_minutes / nullif(operating_minutes + down_minutes, 0) AS uptime_share,
       count(*) FILTER (state = 'down' AND state_before = 'operating') AS breakdowns,
       operating_minutes / nullif(breakdowns, 0) AS minutes_between_breakdowns
FROM spans
GROUP BY ride_id
