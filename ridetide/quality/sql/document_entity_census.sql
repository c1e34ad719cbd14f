WITH kinds AS (
    SELECT *,
           CASE json_type(entry, '$.entityType')
               WHEN 'VARCHAR' THEN entry ->> '$.entityType' END AS entity_type,
           unnest(if(len(json_keys(entry, '$.queue')) > 0, json_keys(entry, '$.queue'), [NULL]))
               AS queue_kind
    FROM {{sound_entries}}
)
SELECT entity_type, queue_kind, count(*) AS entries, count(DISTINCT document_id) AS documents,
       count(DISTINCT park_id) AS parks,
       min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM kinds
GROUP BY ALL
