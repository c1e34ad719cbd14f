SELECT * FROM {{park_mart_full_history}} WHERE hour_collected >= TIMESTAMPTZ '2025-11-09 00:00:00Z'
