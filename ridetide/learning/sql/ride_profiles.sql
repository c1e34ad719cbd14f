-- Each ride's median waits for the local hours 10 to 18, if it has all nine.
WITH medians AS (
    SELECT ride_id, hour_of_day, median(standby_wait::DOUBLE) AS wait
    FROM {{ride_waits}}
    WHERE hour_of_day BETWEEN 10 AND 18
    GROUP BY ALL
)
SELECT ride_id, list(wait ORDER BY hour_of_day) AS profile
FROM medians
GROUP BY ALL
HAVING count(*) = 9
