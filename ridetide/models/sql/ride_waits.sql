-- The posted waits of identified rides.
SELECT * FROM {{posted_waits}} WHERE ride_id IS NOT NULL
