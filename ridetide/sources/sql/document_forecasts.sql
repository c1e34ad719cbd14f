-- The forecast items of the sound live documents, in the columns of raw_forecast.
WITH items AS (
    SELECT *, unnest(json_extract(entry, '$.forecast[*]')) AS item FROM {{document_attractions}}
), texts AS (
    SELECT *,
           item ->> '$.time' AS written_time,
           try_cast(item ->> '$.waitTime' AS DOUBLE) AS minutes,
           try_cast(item ->> '$.percentage' AS DOUBLE) AS share
    FROM items
)
SELECT ride_id, ride_name, park_id,
       CASE WHEN regexp_matches(written_time, 'T[\d:.]+(Z|[+-][\d:]+)$')
           THEN try_cast(written_time AS TIMESTAMPTZ) END AS forecasted_time,
       CASE WHEN minutes = trunc(minutes) THEN try_cast(minutes AS INTEGER) END AS wait_time,
       CASE WHEN isfinite(share) THEN share END AS percentage,
       collected_at, written_time
FROM texts
