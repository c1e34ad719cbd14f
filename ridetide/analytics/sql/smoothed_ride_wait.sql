WITH smoothed AS (
    SELECT *,
           list_reduce(
               list(actual_wait) OVER (PARTITION BY ride_id ORDER BY wait_hour),
               lambda so_far, newest: 0.3 * newest + 0.7 * so_far
           ) AS smoothed_wait
    FROM {{ride_hours}}
)
SELECT *, lag(smoothed_wait) OVER (PARTITION BY ride_id ORDER BY wait_hour) AS expected_wait
FROM smoothed
