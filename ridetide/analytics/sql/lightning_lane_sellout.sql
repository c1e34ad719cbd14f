WITH waits AS {{timed_waits}}, offers AS (
    SELECT ride_id, local_date, count(DISTINCT collected_at) AS available_pulls,
           min(collected_at) AS first_available_at, max(collected_at) AS last_available_at,
           max(lightning_lane_return_start) AS last_return_start
    FROM waits
    WHERE ride_id IS NOT NULL AND lightning_lane_state = 'AVAILABLE'
    GROUP BY ALL
)
SELECT * EXCLUDE (last_return_start),
       (SELECT min(collected_at)
        FROM waits
        WHERE ride_id = offers.ride_id AND local_date = offers.local_date
          AND lightning_lane_state = 'FINISHED'
          AND collected_at > last_available_at) AS sold_out_at,
       last_return_start
FROM offers
