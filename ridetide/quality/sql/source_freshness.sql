WITH feeds AS (
    SELECT 'live' AS source, park_id, max(collected_at) AS last_collected_at
    FROM (FROM raw_wait_times WHERE collected_at <= TIMESTAMPTZ '2025-11-10 00:00:00Z')
    FULL JOIN parks USING (park_id)
    GROUP BY park_id
    UNION ALL
    SELECT 'weather', NULL, max(collected_at)
    FROM raw_weather
    WHERE collected_at <= TIMESTAMPTZ '2025-11-10 00:00:00Z'
)
SELECT *,
       date_diff('microsecond', last_collected_at, TIMESTAMPTZ '2025-11-10 00:00:00Z') / 60e6
           AS minutes_behind,
       CASE WHEN minutes_behind <= 120 THEN 'FRESH'
            WHEN minutes_behind <= 1440 THEN 'LATE'
            WHEN minutes_behind > 1440 THEN 'STALE'
            ELSE 'SILENT' END AS state
FROM feeds
