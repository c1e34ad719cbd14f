SELECT park_id, strftime(written_time[:10]::DATE, '%a') AS day_of_week,
       written_time[12:13]::INTEGER AS hour_of_day, count(*) AS items,
       avg(wait_time) AS avg_forecast_wait, max(wait_time) AS max_forecast_wait
FROM {{document_forecasts}}
WHERE forecasted_time IS NOT NULL AND wait_time IS NOT NULL
GROUP BY ALL
