SELECT ride_id,
       count(*) FILTER (standby_wait IS NULL) AS no_data_count,
       count(*) FILTER (standby_wait <= 15) AS short_count,
       count(*) FILTER (standby_wait BETWEEN 16 AND 30) AS moderate_count,
       count(*) FILTER (standby_wait BETWEEN 31 AND 60) AS long_count,
       count(*) FILTER (standby_wait > 60) AS very_long_count,
       CASE greatest(short_count, moderate_count, long_count, very_long_count)
           WHEN 0 THEN 'NO_DATA'
           WHEN very_long_count THEN 'VERY_LONG'
           WHEN long_count THEN 'LONG'
           WHEN moderate_count THEN 'MODERATE'
           ELSE 'SHORT' END AS usual_category
FROM raw_wait_times
WHERE status = 'OPERATING' AND ride_id IS NOT NULL
GROUP BY ride_id
