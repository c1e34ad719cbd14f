WITH raw_weather AS (FROM raw_weather WHERE isfinite(temperature_f)), fits AS (
    SELECT park_name, count(*) AS hours, corr(wait, temperature_f) AS correlation,
           regr_slope(wait, temperature_f) AS slope,
           hours >= 3 AND count(DISTINCT wait) > 1 AND count(DISTINCT temperature_f) > 1
               AS is_defined
    FROM {{park_hour_means}} JOIN {{latest_readings}} ON wait_hour = weather_hour
    GROUP BY park_name
)
SELECT park_name, hours, CASE WHEN is_defined THEN correlation END AS correlation,
       CASE WHEN is_defined THEN slope END AS minutes_per_degree
FROM fits
