WITH rides AS (
    SELECT park_id, ride_id, collected_at, bool_or(status = 'DOWN') AS is_down,
           CASE WHEN NOT is_down THEN max(standby_wait) END AS wait
    FROM raw_wait_times
    WHERE ride_id IS NOT NULL AND status IN ('DOWN', 'OPERATING')
    GROUP BY park_id, ride_id, collected_at
), surroundings AS (
    SELECT *, avg(wait) OVER (
        PARTITION BY park_id, collected_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS others_wait
    FROM rides
)
SELECT park_id, ride_id, count(others_wait) FILTER (is_down) AS down_pulls,
       count(others_wait) FILTER (NOT is_down) AS operating_pulls,
       avg(others_wait) FILTER (is_down) AS others_wait_when_down,
       avg(others_wait) FILTER (NOT is_down) AS others_wait_when_operating
FROM surroundings
GROUP BY ALL
HAVING down_pulls > 0 AND operating_pulls > 0
