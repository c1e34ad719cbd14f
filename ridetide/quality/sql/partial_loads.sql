WITH pulls AS (
    SELECT park_id, collected_at, coalesce(waits, 0) AS wait_rows,
           coalesce(forecasts, 0) AS forecast_rows
    FROM (SELECT park_id, collected_at, count(*) AS waits FROM raw_wait_times GROUP BY ALL)
    FULL JOIN (SELECT park_id, collected_at, count(*) AS forecasts FROM raw_forecast GROUP BY ALL)
    USING (park_id, collected_at)
)
SELECT park_id, collected_at,
       CASE WHEN wait_rows = 0 THEN 'WAITS_MISSING'
            WHEN forecast_rows = 0 AND lag(forecast_rows) OVER by_time > 0
                 AND lead(forecast_rows) OVER by_time > 0 THEN 'FORECAST_MISSING' END AS problem,
       wait_rows, forecast_rows
FROM pulls
WINDOW by_time AS (PARTITION BY park_id ORDER BY collected_at)
QUALIFY problem IS NOT NULL
