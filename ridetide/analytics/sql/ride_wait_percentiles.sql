SELECT park_id, ride_id, count(*) AS snapshots,
       quantile_cont(standby_wait::DOUBLE, 0.5) AS median_wait,
       quantile_cont(standby_wait::DOUBLE, 0.75) AS p75_wait,
       quantile_cont(standby_wait::DOUBLE, 0.95) AS p95_wait,
       rank() OVER (PARTITION BY park_id ORDER BY median_wait DESC)::INTEGER AS park_rank
FROM {{ride_waits}}
GROUP BY park_id, ride_id
