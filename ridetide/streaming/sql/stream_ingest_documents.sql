WITH waits AS (
    SELECT park_id, collected_at, count(*) AS wait_rows, count(DISTINCT ride_id) AS rides,
           sum(standby_wait) AS wait_sum
    FROM {{ingest_wait_times}}
    GROUP BY ALL
), forecasts AS (
    SELECT park_id, collected_at, count(*) AS forecast_rows, sum(wait_time) AS forecast_sum
    FROM {{ingest_forecast}}
    GROUP BY ALL
)
SELECT park_id, collected_at, wait_rows, coalesce(forecast_rows, 0) AS forecast_rows, rides,
       coalesce(wait_sum, 0)::BIGINT AS wait_sum, coalesce(forecast_sum, 0)::BIGINT AS forecast_sum
FROM waits LEFT JOIN forecasts USING (park_id, collected_at)
