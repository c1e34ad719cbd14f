WITH figures AS {{dashboard_kpis}}, conditions AS {{current_conditions}}
SELECT unnest(['total_snapshots', 'avg_wait', 'peak_wait', 'parks_tracked']) AS tile,
       unnest([
           format('{:,}', total_snapshots),
           round_even(avg_wait_minutes, 0)::BIGINT || ' min',
           peak_wait_minutes || ' min',
           parks_tracked::VARCHAR
       ]) AS display
FROM figures
UNION ALL
SELECT unnest(['temperature', 'humidity', 'conditions', 'precipitation']),
       unnest([
           try_cast(round_even(temperature_f, 0) AS BIGINT) || '°F',
           humidity_pct || '%',
           weather_condition,
           try_cast(round_even(precipitation_mm, 1) AS DECIMAL(18, 1)) || 'mm'
       ])
FROM conditions
