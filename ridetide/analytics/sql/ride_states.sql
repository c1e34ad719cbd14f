-- Each ride's state and greatest posted wait at each of its pulls.
SELECT ride_id, collected_at,
       CASE WHEN bool_or(status = 'DOWN') THEN 'down'
            WHEN bool_or(status = 'OPERATING') THEN 'operating'
            ELSE 'other' END AS state,
       max(standby_wait) FILTER (status = 'OPERATING') AS standby_wait
FROM raw_wait_times
WHERE ride_id IS NOT NULL
GROUP BY ALL
