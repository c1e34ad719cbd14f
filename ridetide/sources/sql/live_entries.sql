-- Every liveData entry of every live document that has such an array, sound or not.
WITH lists AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.liveData[*]') END AS entries
    FROM live_documents
)
SELECT document_id, park_id, collected_at, landed_at,
       unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_position
FROM lists
