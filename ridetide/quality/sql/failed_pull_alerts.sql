WITH documents AS (
    SELECT source, park_id, reason, time_bucket(INTERVAL 1 HOUR, landed_at) AS run_hour,
           run_hour = time_bucket(INTERVAL 1 HOUR, collected_at) AS is_answer
    FROM (
        SELECT 'live' AS source, * FROM live_documents
        UNION ALL BY NAME SELECT 'weather' AS source, * FROM weather_documents
    )
    LEFT JOIN (SELECT source, document_id, reason FROM {{rejected_documents}})
        USING (source, document_id)
), runs AS (
    SELECT run_hour, unnest(['live', 'weather']) AS source
    FROM (
        SELECT unnest(generate_series(min(run_hour), max(run_hour), INTERVAL 1 HOUR)) AS run_hour
        FROM documents
    )
), outcomes AS (
    SELECT run_hour, source, count(is_answer) AS answers,
           count(is_answer) FILTER (reason IS NULL) AS sound_answers,
           CASE WHEN answers = 0 THEN 'NO_ANSWER'
                WHEN sound_answers = 0 THEN 'ALL_REJECTED'
                ELSE 'OK' END AS outcome,
           count(DISTINCT park_id) FILTER (reason IS NULL AND park_name IS NOT NULL) AS parks_heard
    FROM runs
    LEFT JOIN (FROM documents WHERE is_answer) USING (run_hour, source)
    LEFT JOIN parks USING (park_id)
    GROUP BY run_hour, source
), streaks AS (
    SELECT *, count(*) FILTER (outcome = 'OK') OVER (PARTITION BY source ORDER BY run_hour) AS streak
    FROM outcomes
)
SELECT run_hour, source, answers, sound_answers, outcome,
       CASE WHEN source = 'live' THEN (SELECT count(*) FROM parks) - parks_heard END AS parks_missing,
       count(*) FILTER (outcome <> 'OK') OVER (PARTITION BY source, streak ORDER BY run_hour)
           AS failures_in_a_row,
       bool_or(outcome <> 'OK') OVER (PARTITION BY run_hour) AS run_failed
FROM streaks
