-- Every weather document with the reason to reject it, null if it is sound.
SELECT document_id, collected_at, content,
       CASE WHEN json_type(content) IS DISTINCT FROM 'OBJECT' THEN 'NOT_JSON'
            WHEN json_type(content, '$.current') IS DISTINCT FROM 'OBJECT' THEN 'NO_PAYLOAD'
            WHEN NOT list_has_all(
                json_keys(content, '$.current'),
                ['temperature_2m', 'relative_humidity_2m', 'precipitation', 'weather_code',
                 'wind_speed_10m']
            ) THEN 'MISSING_KEY' END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS content FROM weather_documents)
