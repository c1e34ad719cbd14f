WITH pulls AS (
    SELECT ride_id, collected_at, max(standby_wait) AS wait,
           collected_at >= lag(collected_at) OVER (PARTITION BY ride_id ORDER BY collected_at)
               + INTERVAL 90 MINUTE AS follows_gap
    FROM {{ride_waits}}
    WHERE standby_wait > 60
    GROUP BY ride_id, collected_at
), spells AS (
    SELECT *,
           count(*) FILTER (follows_gap) OVER (PARTITION BY ride_id ORDER BY collected_at) AS spell
    FROM pulls
)
SELECT ride_id, min(collected_at) AS started_at, max(collected_at) AS last_seen_at,
       count(*) AS pulls, max(wait) AS peak_wait
FROM spells
GROUP BY ride_id, spell
HAVING last_seen_at >= started_at + INTERVAL 150 MINUTE
