-- Every live document with the reason to reject it, null if it is sound.
WITH incomplete AS (
    SELECT document_id
    FROM {{live_entries}}
    WHERE NOT json_exists(entry, '$.entityType')
       OR (entry ->> '$.entityType') = 'ATTRACTION' AND (
           NOT list_has_all(json_keys(entry), ['id', 'name'])
           OR len(list_filter(
               json_extract(entry, '$.forecast[*]'),
               lambda item: NOT list_has_all(json_keys(item), ['time', 'waitTime', 'percentage'])
           )) > 0
       )
)
SELECT document_id, park_id, collected_at, landed_at, content,
       CASE WHEN json_type(content) IS DISTINCT FROM 'OBJECT' THEN 'NOT_JSON'
            WHEN json_type(content, '$.liveData') IS DISTINCT FROM 'ARRAY' THEN 'NO_PAYLOAD'
            WHEN document_id IN (FROM incomplete) THEN 'MISSING_KEY' END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS content FROM live_documents)
