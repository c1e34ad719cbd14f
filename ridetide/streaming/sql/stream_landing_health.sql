SELECT park_id, time_bucket(INTERVAL 1 HOUR, landed_at) AS landing_hour,
       count(*) AS documents, count(reason) AS rejected_documents,
       max(epoch_us(landed_at) - epoch_us(collected_at)) / 60e6 AS longest_delay_minutes
FROM {{live_verdicts}}
GROUP BY ALL
