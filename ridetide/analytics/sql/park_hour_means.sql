-- The unrounded mean posted wait of each named park and hour.
SELECT park_name, wait_hour, sum(standby_wait) / count(*) AS wait
FROM {{posted_waits}}
WHERE park_name IS NOT NULL
GROUP BY ALL
