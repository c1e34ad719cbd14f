"""Predict each ride's hourly wait a day ahead, including where the source has no forecast.

Waits are modelled on a log scale, which makes the weekday effect additive across rides and limits
the influence of outliers. After subtracting the weekday effect, a regression combines the ride's
historical dry-weather averages: overall, for that hour of day, and over the last week.
"""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    map_from_arrays,
    try_divide,
    unix_micros,
    when,
)

from ridetide.functions.clock import (
    HOUR,
    WEEKDAYS,
    timestamp_literal,
    local_date_sql,
    local_hour,
    to_micros,
    weekday_sql,
)
from ridetide.learning.linear import (
    INTERCEPT,
    define_metrics_table,
    linear_score,
    read_metrics,
    write_metrics,
)
from ridetide.operators.grains import get_hourly_rain_flags, ride_hours, ride_waits
from ridetide.operators.joins import with_weather
from ridetide.operators.ridge import fit_ridge_by_group
from ridetide.sources.tables import Table
from ridetide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL = define_metrics_table("next_day_model")
SCORES = define_metrics_table("next_day_scores")
PREDICTIONS = Table(
    "next_day_predictions",
    "ride_id string, wait_hour timestamp, actual_wait double, predicted_wait double, "
    "baseline_wait double",
)

FEATURES = ("is_new", "usual_level", "hour_offset", "recent_offset")

# Offset of the latest hour whose rows were all collected at least 24 hours before the target hour.
WINDOW_END_OFFSET_HOURS = -25
HOURS_PER_WEEK = 7 * 24

# Log-scale scores are clamped between a zero wait and the largest wait that a raw row can hold.
MAX_SCORE = 21.5


def train(
    warehouse: Warehouse, waits: DataFrame, weather: DataFrame, until: datetime
) -> None:
    """Fit the model on rows collected before ``until`` and store it."""
    is_training = col("collected_at") < timestamp_literal(until)
    train_waits = ride_waits(waits).filter(is_training)
    mean_log_waits = train_waits.rollup(_weekday("collected_at")).agg(
        avg(_log_wait("standby_wait"))
    )
    hourly_waits = ride_hours(train_waits)
    weekday_means = dict(mean_log_waits.collect())
    weekday_effects = {
        day: weekday_means.get(day, weekday_means.get(None, 0.0)) for day in WEEKDAYS
    }
    examples = _with_features(
        hourly_waits, weather.filter(is_training), weekday_effects
    ).dropna(subset="dry_level")
    # The penalty keeps the equations solvable when a short history leaves a feature constant.
    fit = fit_ridge_by_group(
        examples, [], dict(zip(FEATURES, FEATURES)), "dry_level", penalty=0.01
    )
    weights = fit.select(INTERCEPT, *FEATURES).fillna(0.0).first().asDict()
    write_metrics(warehouse, MODEL, weekday_effects | weights)


def predict(
    warehouse: Warehouse, waits: DataFrame, weather: DataFrame, start: datetime
) -> DataFrame:
    """Predict every ride-hour from ``start`` on with the stored model; store and return the result.

    ``baseline_wait`` is the ride's mean before ``start``, or the global mean for a new ride.
    """
    model = read_metrics(warehouse, MODEL)
    hourly_waits = ride_hours(waits)
    score = col("weekday_effect") + linear_score(model, FEATURES)
    historical_wait = when(
        col("wait_hour") < timestamp_literal(start), col("actual_wait")
    )
    prediction_columns = {
        "predicted_wait": expm1(least(greatest(score, lit(0.0)), lit(MAX_SCORE))),
        "baseline_wait": coalesce(
            avg(historical_wait).over(Window.partitionBy("ride_id")),
            hourly_waits.agg(avg(historical_wait)).scalar(),
        ),
    }
    predictions = _with_features(hourly_waits, weather, model).withColumns(
        prediction_columns
    )
    return warehouse.store(
        PREDICTIONS, predictions.filter(col("wait_hour") >= timestamp_literal(start))
    )


def evaluate(warehouse: Warehouse) -> dict[str, float | None]:
    """Store, log and return the mean absolute errors of the stored predictions and the baseline."""
    errors = warehouse.read(PREDICTIONS).selectExpr(
        "avg(abs(predicted_wait - actual_wait)) AS model_mae",
        "avg(abs(baseline_wait - actual_wait)) AS baseline_mae",
    )
    metrics = errors.first().asDict()
    write_metrics(warehouse, SCORES, metrics)
    log.info("next-day wait errors: %s", metrics)
    return metrics


def _weekday(timestamp_col: str) -> Column:
    return expr(weekday_sql(local_date_sql(timestamp_col)))


def _log_wait(wait_col: str) -> Column:
    return log1p(greatest(wait_col, lit(0.0)))


def _with_features(
    hourly_waits: DataFrame, weather: DataFrame, model: Mapping[str, float]
) -> DataFrame:
    """Add the ``FEATURES`` columns.

    Every window ends at ``WINDOW_END_OFFSET_HOURS`` to prevent leakage from the last 24 hours.
    """
    weekday_effects = map_from_arrays(
        lit(list(WEEKDAYS)), lit([model[day] for day in WEEKDAYS])
    )
    is_dry = ~col("is_wet").eqNullSafe(True)
    levels = (
        with_weather(hourly_waits, get_hourly_rain_flags(weather), "left")
        .withColumn("weekday_effect", weekday_effects[_weekday("wait_hour")])
        .withColumns(
            {
                "dry_level": when(
                    is_dry, _log_wait("actual_wait") - col("weekday_effect")
                ),
                "hour_number": floor(unix_micros("wait_hour") / to_micros(HOUR)),
                "hour_of_day": local_hour("wait_hour"),
            }
        )
    )
    history_window = Window.orderBy("hour_number").rangeBetween(
        Window.unboundedPreceding, WINDOW_END_OFFSET_HOURS
    )
    ride_window = history_window.partitionBy("ride_id")
    ride_hour_window = history_window.partitionBy("ride_id", "hour_of_day")
    week_lag_window = ride_window.rangeBetween(
        Window.unboundedPreceding, WINDOW_END_OFFSET_HOURS - HOURS_PER_WEEK
    )
    level_sum = F.sum("dry_level")
    level_count = count("dry_level")
    mean_level = col("usual_level")

    def trailing_week_total(agg_expr: Column) -> Column:
        # Two running totals are cheaper than a sliding frame, which Spark recomputes for each row.
        return agg_expr.over(ride_window) - coalesce(
            agg_expr.over(week_lag_window), lit(0)
        )

    # Shrink the offset towards zero for hours of day with few observations.
    shrinkage_factor = 1 - 1 / (2 * level_count.over(ride_hour_window) + 1)
    feature_columns = {
        "recent_offset": col("recent_level") - mean_level,
        "hour_offset": (avg("dry_level").over(ride_hour_window) - mean_level)
        * shrinkage_factor,
        "is_new": mean_level.isNull().cast("double"),
    }
    return (
        levels.withColumn("usual_level", avg("dry_level").over(ride_window))
        .withColumn(
            "recent_level",
            try_divide(
                trailing_week_total(level_sum), trailing_week_total(level_count)
            ),
        )
        .withColumns(feature_columns)
        .fillna(0.0, ["usual_level", "hour_offset", "recent_offset"])
    )
