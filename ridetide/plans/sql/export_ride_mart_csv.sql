SELECT * REPLACE (
    nullif(ride_id, '') AS ride_id, nullif(ride_name, '') AS ride_name,
    nullif(park_name, '') AS park_name
)
FROM {{mart_wait_times_by_ride}}
