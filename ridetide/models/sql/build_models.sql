SELECT 'stg_wait_times' AS model_name, 'view' AS kind, count(*) AS row_count FROM raw_wait_times
UNION ALL SELECT 'stg_forecast', 'view', count(*) FROM raw_forecast
UNION ALL SELECT 'stg_weather', 'view', count(*) FROM raw_weather
UNION ALL SELECT 'mart_wait_times_by_park', 'table', count(*) FROM {{mart_wait_times_by_park}}
UNION ALL SELECT 'mart_wait_times_by_ride', 'table', count(*) FROM {{mart_wait_times_by_ride}}
UNION ALL SELECT 'mart_weather_vs_wait_times', 'table', count(*) FROM {{mart_weather_vs_wait_times}}
