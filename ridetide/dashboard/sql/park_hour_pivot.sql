SELECT hour_collected,
       max(avg_wait_minutes) FILTER (park_name = 'Quillmarrow Gardens') AS quillmarrow_gardens,
       max(avg_wait_minutes) FILTER (park_name = 'Brinewhistle Pier') AS brinewhistle_pier,
       max(avg_wait_minutes) FILTER (park_name = 'Ombervale Studios') AS ombervale_studios,
       max(avg_wait_minutes) FILTER (park_name = 'Tansyfell Wilds') AS tansyfell_wilds
FROM {{mart_wait_times_by_park}}
GROUP BY ALL
HAVING coalesce(quillmarrow_gardens, brinewhistle_pier, ombervale_studios, tansyfell_wilds) NOT NULL
