WITH hours AS (
    SELECT *, wait_hour < TIMESTAMPTZ '2025-11-03 05:00:00Z' AS is_training
    FROM {{forecast_accuracy}}
), lines AS (
    SELECT ride_id, count(*) AS train_hours,
           regr_intercept(actual_wait, predicted_wait) AS intercept,
           regr_slope(actual_wait, predicted_wait) AS slope
    FROM hours
    WHERE is_training
    GROUP BY ALL
    HAVING train_hours >= 10 AND count(DISTINCT predicted_wait) > 1
)
SELECT lines.*, count(wait_hour) AS test_hours, avg(absolute_error) AS raw_mae,
       avg(abs(intercept + slope * predicted_wait - actual_wait)) AS calibrated_mae
FROM lines LEFT JOIN (FROM hours WHERE NOT is_training) USING (ride_id)
GROUP BY ALL
