WITH covered AS (
    SELECT 'live' AS source, park_id, floor(epoch(collected_at) / 3600)::BIGINT AS hour
    FROM raw_wait_times
    UNION SELECT 'weather', NULL, floor(epoch(collected_at) / 3600)::BIGINT FROM raw_weather
), missing AS (
    SELECT source, park_id,
           unnest(generate_series(min(hour), (SELECT max(hour) FROM covered))) AS hour
    FROM covered
    GROUP BY source, park_id
    EXCEPT FROM covered
), islands AS (
    SELECT *, hour - row_number() OVER (PARTITION BY source, park_id ORDER BY hour) AS island
    FROM missing
)
SELECT source, park_id, to_timestamp(min(hour) * 3600) AS first_missing_hour,
       to_timestamp(max(hour) * 3600) AS last_missing_hour, count(*) AS missing_hours,
       max(hour) = (SELECT max(hour) FROM covered) AS ongoing
FROM islands
GROUP BY source, park_id, island
