WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY ride_id ORDER BY collected_at)
           - row_number() OVER (PARTITION BY ride_id, standby_wait ORDER BY collected_at) AS island
    FROM {{ride_states}}
)
SELECT ride_id, min(collected_at) AS started_at, max(collected_at) AS ended_at, standby_wait,
       count(*) AS pulls
FROM islands
WHERE standby_wait IS NOT NULL
GROUP BY ride_id, standby_wait, island
HAVING ended_at >= started_at + INTERVAL 24 HOUR
