WITH RECURSIVE names AS (
    SELECT ride_id, park_id, nullif(lower(trim(ride_name, ' ')), '') AS name, count(*) AS snapshots
    FROM raw_wait_times
    WHERE ride_id IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT one.ride_id AS one_id, other.ride_id AS other_id
    FROM names AS one JOIN names AS other USING (park_id, name)
), reached AS (
    SELECT ride_id, ride_id AS reached_id FROM names
    UNION SELECT ride_id, other_id FROM reached JOIN links ON reached_id = one_id
)
SELECT ride_id, canonical_ride_id, count(*) OVER same_ride AS group_ids,
       sum(snapshots) OVER same_ride::BIGINT AS group_snapshots
FROM (SELECT ride_id, min(reached_id) AS canonical_ride_id FROM reached GROUP BY ALL)
JOIN (SELECT ride_id, sum(snapshots) AS snapshots FROM names GROUP BY ALL) USING (ride_id)
WINDOW same_ride AS (PARTITION BY canonical_ride_id)
