SELECT row_number() OVER (
           ORDER BY avg_wait_minutes DESC, ride_id NULLS LAST, ride_name NULLS LAST,
                    park_name NULLS LAST
       )::INTEGER AS position,
       ride_name, park_name, avg_wait_minutes, max_wait_minutes
FROM {{mart_wait_times_by_ride}}
QUALIFY position <= 10
