WITH numbers AS (
    SELECT collected_at,
           try_cast(content ->> '$.current.temperature_2m' AS DOUBLE) AS temperature,
           try_cast(content ->> '$.current.relative_humidity_2m' AS DOUBLE) AS humidity,
           try_cast(content ->> '$.current.precipitation' AS DOUBLE) AS rain,
           try_cast(content ->> '$.current.weather_code' AS DOUBLE) AS code,
           try_cast(content ->> '$.current.wind_speed_10m' AS DOUBLE) AS wind
    FROM {{weather_verdicts}}
    WHERE reason IS NULL
)
SELECT collected_at,
       CASE WHEN isfinite(temperature) THEN temperature END AS temperature_f,
       CASE WHEN humidity = trunc(humidity) THEN try_cast(humidity AS INTEGER) END AS humidity_pct,
       CASE WHEN isfinite(rain) THEN rain END AS precipitation_mm,
       CASE WHEN code = trunc(code) THEN try_cast(code AS INTEGER) END AS weather_code,
       CASE WHEN isfinite(wind) THEN wind END AS wind_speed_kmh
FROM numbers
