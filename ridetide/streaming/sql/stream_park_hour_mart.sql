SELECT * FROM {{park_mart_full_history}}
