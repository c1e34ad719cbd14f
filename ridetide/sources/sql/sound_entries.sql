-- The liveData entries of the sound live documents.
SELECT *
FROM {{live_entries}}
WHERE document_id IN (SELECT document_id FROM {{live_verdicts}} WHERE reason IS NULL)
