SELECT * REPLACE (
    nullif(park_name, '') AS park_name,
    strftime(timezone('UTC', hour_collected), '%Y-%m-%d %H:%M:%S+00:00') AS hour_collected
)
FROM {{mart_wait_times_by_park}}
