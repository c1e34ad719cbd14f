WITH directory AS (
    SELECT park_id, park_name, false AS is_new FROM parks
    UNION ALL
    SELECT park_id, content ->> '$.name', true
    FROM {{live_verdicts}} ANTI JOIN parks USING (park_id)
    WHERE json_type(content, '$.name') = 'VARCHAR' AND (content ->> '$.name') <> ''
    QUALIFY row_number()
        OVER (PARTITION BY park_id ORDER BY collected_at DESC, document_id DESC) = 1
)
SELECT park_id, park_name, is_new, count(collected_at) AS snapshots
FROM directory LEFT JOIN raw_wait_times USING (park_id)
GROUP BY ALL
