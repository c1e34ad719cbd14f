SELECT *, count(*) OVER (PARTITION BY ride_id, collected_at) AS copies
FROM raw_wait_times
WHERE ride_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ride_id, collected_at
    ORDER BY standby_wait DESC NULLS LAST, status DESC NULLS LAST, ride_name DESC NULLS LAST,
             park_id DESC, lightning_lane_state DESC NULLS LAST,
             lightning_lane_return_start DESC NULLS LAST
) = 1
