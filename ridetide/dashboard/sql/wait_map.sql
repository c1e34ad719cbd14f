SELECT park_id, floor(latitude * 512)::INTEGER AS cell_row,
       floor(longitude * 512)::INTEGER AS cell_column,
       count(DISTINCT ride_id) AS rides, count(*) AS snapshots,
       avg(standby_wait) AS avg_wait_minutes, max(standby_wait) AS max_wait_minutes
FROM {{ride_waits}} JOIN ride_locations USING (ride_id)
WHERE collected_at >= TIMESTAMPTZ '2025-11-09 00:00:00Z'
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL
