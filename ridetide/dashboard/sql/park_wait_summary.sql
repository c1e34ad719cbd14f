-- Averaged in whole millionths, so that an exact half is rounded as one.
WITH means AS (
    SELECT park_name, round(avg(round(avg_wait_minutes * 1e6))) / 1e6 AS avg_wait_minutes
    FROM {{mart_wait_times_by_park}}
    WHERE park_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY avg_wait_minutes DESC, park_name)::INTEGER AS position
FROM means
