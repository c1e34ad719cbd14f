-- The attractions of the sound live documents, in the columns of raw_wait_times.
WITH texts AS (
    SELECT *,
           try_cast(entry ->> '$.queue.STANDBY.waitTime' AS DOUBLE) AS minutes,
           entry ->> '$.queue.RETURN_TIME.returnStart' AS return_start
    FROM {{sound_entries}}
    WHERE (entry ->> '$.entityType') = 'ATTRACTION'
)
SELECT CASE json_type(entry, '$.id') WHEN 'VARCHAR' THEN entry ->> '$.id' END AS ride_id,
       CASE json_type(entry, '$.name') WHEN 'VARCHAR' THEN entry ->> '$.name' END AS ride_name,
       park_id,
       CASE json_type(entry, '$.status') WHEN 'VARCHAR' THEN entry ->> '$.status' END AS status,
       CASE WHEN minutes = trunc(minutes) THEN try_cast(minutes AS INTEGER) END AS standby_wait,
       CASE json_type(entry, '$.queue.RETURN_TIME.state')
           WHEN 'VARCHAR' THEN entry ->> '$.queue.RETURN_TIME.state' END AS lightning_lane_state,
       CASE WHEN regexp_matches(return_start, 'T[\d:.]+(Z|[+-][\d:]+)$')
           THEN try_cast(return_start AS TIMESTAMPTZ) END AS lightning_lane_return_start,
       collected_at, document_id, landed_at, entry_position, entry
FROM texts
