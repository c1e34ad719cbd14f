WITH seen AS (
    SELECT ride_id, max(collected_at) AS collected_at, min(collected_at) AS first_seen_at,
           max(collected_at) FILTER (status = 'OPERATING') AS last_operating_at
    FROM raw_wait_times
    GROUP BY ALL
)
SELECT * EXCLUDE (copies) FROM {{dedupe_snapshots}} JOIN seen USING (ride_id, collected_at)
