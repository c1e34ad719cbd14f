SELECT wait_hour, temperature_f, avg_wait_minutes
FROM {{mart_weather_vs_wait_times}}
WHERE park_name = 'Quillmarrow Gardens' AND NOT isnan(temperature_f)
