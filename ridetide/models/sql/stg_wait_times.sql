SELECT raw_wait_times.*, park_name,
       CASE WHEN standby_wait IS NULL THEN 'NO_DATA'
            WHEN standby_wait <= 15 THEN 'SHORT'
            WHEN standby_wait <= 30 THEN 'MODERATE'
            WHEN standby_wait <= 60 THEN 'LONG'
            ELSE 'VERY_LONG' END AS wait_category
FROM raw_wait_times LEFT JOIN parks USING (park_id)
