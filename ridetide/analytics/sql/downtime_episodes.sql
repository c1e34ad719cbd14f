-- The down pulls of one episode share the next pull at which the ride is not down.
WITH states AS {{ride_states}}
SELECT down.ride_id, min(down.collected_at) AS started_at, up.collected_at AS ended_at,
       count(*) AS down_pulls, (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS minutes_down,
       CASE up.state WHEN 'operating' THEN 'REOPENED' WHEN 'other' THEN 'NOT_REOPENED'
           ELSE 'ONGOING' END AS outcome
FROM (FROM states WHERE state = 'down') AS down
ASOF LEFT JOIN (FROM states WHERE state <> 'down') AS up
    ON down.ride_id = up.ride_id AND down.collected_at < up.collected_at
GROUP BY down.ride_id, up.collected_at, up.state
