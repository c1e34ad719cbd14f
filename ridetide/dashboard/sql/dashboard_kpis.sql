SELECT count(*) AS total_snapshots, avg(avg_wait_minutes) AS avg_wait_minutes,
       max(max_wait_minutes) AS peak_wait_minutes, count(DISTINCT park_name) AS parks_tracked
FROM {{mart_wait_times_by_park}}
