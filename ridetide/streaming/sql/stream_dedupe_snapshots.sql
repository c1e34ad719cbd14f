SELECT DISTINCT * FROM raw_wait_times
