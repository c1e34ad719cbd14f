WITH delays AS (
    SELECT park_id, (epoch_us(landed_at) - epoch_us(collected_at)) / 60e6 AS minutes,
           list_min(list_filter([5, 60, 360, 1440, 10080], lambda bound: minutes <= bound))
               AS within_minutes,
           cume_dist() OVER (PARTITION BY park_id ORDER BY minutes) AS share
    FROM live_documents
)
SELECT park_id, within_minutes, count(*) AS documents, max(minutes) AS longest_minutes,
       max(share) AS share_landed
FROM delays
GROUP BY ALL
