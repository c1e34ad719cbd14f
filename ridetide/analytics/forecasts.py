"""Summaries and accuracy metrics for the wait forecasts published by the source."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayname,
    explode,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
)

from ridetide.functions.clock import (
    DAY,
    hours_between,
    timestamp_literal,
    shifted,
    utc_hour,
)
from ridetide.operators.grains import SNAPSHOT_KEY, filter_with_ride_id, ride_waits
from ridetide.operators.joins import join_group_aggregates, large, union_by_name
from ridetide.operators.skew import by_key_size
from ridetide.operators.timeline import MAX_KEY_ROWS
from ridetide.session import materialize_to_parquet
from ridetide.sources.documents import explode_forecast_items, parse_live
from ridetide.sources.tables import Table

RIDE_HOUR_KEYS = ["ride_id", "wait_hour"]

ACCURACY_MART = Table(
    "mart_forecast_accuracy",
    "ride_id string, wait_hour timestamp, predicted_at timestamp, predicted_wait double, "
    "actual_wait double, error_minutes double, absolute_error double",
)


def final_predictions(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per ride and ``wait_hour`` collected before that hour began."""
    advance_forecasts = (
        filter_with_ride_id(forecasts)
        .withColumn("wait_hour", utc_hour("forecasted_time"))
        .filter(col("wait_time").isNotNull() & (col("collected_at") < col("wait_hour")))
    )
    return by_key_size(
        advance_forecasts,
        ["ride_id"],
        MAX_KEY_ROWS,
        _get_latest_forecasts,
        _get_latest_forecasts,
    )


def _get_latest_forecasts(ahead: DataFrame) -> DataFrame:
    pulls = ahead.groupBy(*RIDE_HOUR_KEYS, "collected_at").agg(
        avg("wait_time").alias("wait_time")
    )
    return pulls.groupBy(*RIDE_HOUR_KEYS).agg(
        F.max("collected_at").alias("predicted_at"),
        max_by("wait_time", "collected_at").alias("predicted_wait"),
    )


def compute_forecast_accuracy(waits: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare predicted and actual waits for every ride and hour that has both."""
    return with_errors(materialize_to_parquet(final_predictions(forecasts)), waits)


def with_errors(predictions: DataFrame, waits: DataFrame) -> DataFrame:
    """Compute forecast accuracy from already materialized ``final_predictions`` output."""
    error = col("predicted_wait") - col("actual_wait")
    combined = union_by_name([predictions, _select_waits_with_hour(waits)])
    matched = by_key_size(
        combined,
        ["ride_id"],
        MAX_KEY_ROWS,
        _align_predicted_and_actual,
        _align_predicted_and_actual,
    )
    return matched.withColumns({"error_minutes": error, "absolute_error": F.abs(error)})


def _select_waits_with_hour(waits: DataFrame) -> DataFrame:
    return ride_waits(waits).select(
        "ride_id", utc_hour().alias("wait_hour"), "standby_wait"
    )


def _align_predicted_and_actual(both: DataFrame) -> DataFrame:
    hourly_waits = both.groupBy(*RIDE_HOUR_KEYS).agg(
        F.max("predicted_at").alias("predicted_at"),
        F.max("predicted_wait").alias("predicted_wait"),
        avg("standby_wait").alias("actual_wait"),
    )
    return hourly_waits.dropna(subset=["predicted_at", "actual_wait"])


def compute_error_by_lead_time(
    waits: DataFrame, forecasts: DataFrame, max_ride_rows: int = MAX_KEY_ROWS
) -> DataFrame:
    """Compute forecast error by park and lead time in hours. Duplicate forecasts count once."""
    advance_forecasts = (
        forecasts.select(
            "ride_id", "park_id", "forecasted_time", "wait_time", "collected_at"
        )
        .dropna()
        .withColumn("wait_hour", utc_hour("forecasted_time"))
        .filter(col("collected_at") < col("wait_hour"))
    )
    combined = union_by_name([advance_forecasts, _select_waits_with_hour(waits)])
    error = col("wait_time") - col("actual_wait")
    return (
        by_key_size(
            combined,
            ["ride_id"],
            max_ride_rows,
            _with_actual_wait,
            _with_actual_wait_skewed,
        )
        .groupBy(
            "park_id",
            hours_between(utc_hour(), "wait_hour").cast("int").alias("lead_hours"),
        )
        .agg(
            count("*").alias("forecasts"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mean_absolute_error"),
            sqrt(avg(error * error)).alias("root_mean_square_error"),
        )
    )


def _with_actual_wait(both: DataFrame) -> DataFrame:
    """Return each distinct forecast with the ``actual_wait`` for its ride and hour.

    ``both`` is the union of forecasts and posted waits. Wait rows are null in every forecast-only
    column, so they form a single group per ride-hour.
    """
    grouped = both.groupBy(both.drop("standby_wait").columns)
    actual_wait = F.max("actual_wait").over(Window.partitionBy(*RIDE_HOUR_KEYS))
    return (
        grouped.agg(avg("standby_wait").alias("actual_wait"))
        .withColumn("actual_wait", actual_wait)
        .dropna(subset=["wait_time", "actual_wait"])
    )


def _with_actual_wait_skewed(both: DataFrame) -> DataFrame:
    """Variant of ``_with_actual_wait`` for hot keys, where one ride-hour may need several tasks."""
    grouped_waits = both.filter("standby_wait IS NOT NULL").groupBy(*RIDE_HOUR_KEYS)
    forecasts = both.filter("wait_time IS NOT NULL").drop("standby_wait").distinct()
    return join_group_aggregates(
        forecasts,
        grouped_waits.agg(avg("standby_wait").alias("actual_wait")),
        RIDE_HOUR_KEYS,
    )


def compute_forecast_skill(waits: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare each ride's forecast error with a naive baseline: the wait 24 hours earlier.

    An ``error_ratio`` below 1 means the forecast outperforms the baseline.
    """
    # Emit each wait for its own hour and for the same hour a day later to avoid a self-join.
    days_ago = col("days_ago")
    wait = col("standby_wait")
    hourly_waits = (
        ride_waits(waits)
        .withColumn("days_ago", explode(lit([0, 1])))
        .groupBy("ride_id", shifted(utc_hour(), DAY, days_ago).alias("wait_hour"))
        .agg(
            avg(when(days_ago == 0, wait)).alias("actual_wait"),
            avg(when(days_ago == 1, wait)).alias("naive_wait"),
        )
        .dropna()
    )
    error = col("predicted_wait") - col("actual_wait")
    return (
        final_predictions(forecasts)
        .join(large(hourly_waits), RIDE_HOUR_KEYS)
        .groupBy("ride_id")
        .agg(
            count("*").alias("hours"),
            avg(F.abs(error)).alias("forecast_mae"),
            avg(F.abs(col("naive_wait") - col("actual_wait"))).alias("naive_mae"),
            avg(error).alias("bias"),
        )
        .withColumn("error_ratio", try_divide("forecast_mae", "naive_mae"))
    )


def build_latest_forecast_board(forecasts: DataFrame, as_of: datetime) -> DataFrame:
    """Return each ride's latest forecast at ``as_of`` for future times, flagging the best time."""
    known_forecasts = filter_with_ride_id(forecasts).filter(
        col("collected_at") <= timestamp_literal(as_of)
    )
    upcoming = (
        known_forecasts.filter(
            col("wait_time").isNotNull()
            & (col("forecasted_time") > timestamp_literal(as_of))
        )
        .groupBy(*SNAPSHOT_KEY, "forecasted_time")
        .agg(F.max("wait_time").alias("wait_time"))
    )
    best_time = min_by("forecasted_time", struct("wait_time", "forecasted_time"))
    best_per_pull = upcoming.groupBy(*SNAPSHOT_KEY).agg(best_time.alias("best_time"))
    latest_pulls = known_forecasts.groupBy("ride_id").agg(
        F.max("collected_at").alias("collected_at")
    )
    board = join_group_aggregates(
        upcoming, best_per_pull.join(large(latest_pulls), [*SNAPSHOT_KEY]), SNAPSHOT_KEY
    )
    is_best = (col("forecasted_time") == col("best_time")).alias("is_best")
    return board.select(
        "ride_id", "forecasted_time", "wait_time", "collected_at", is_best
    )


def aggregate_by_source_local_time(documents: DataFrame) -> DataFrame:
    """Aggregate forecast waits by park and the local weekday and hour in the source documents.

    The raw table stores only the instant; the documents preserve each park's local time.
    """
    items = explode_forecast_items(parse_live(documents)).dropna(
        subset=["forecasted_time", "wait_time"]
    )
    day_of_week = dayname(substring("written_time", 1, 10).try_cast("date"))
    hour_of_day = substring("written_time", 12, 2).try_cast("int")
    return items.groupBy(
        "park_id", day_of_week.alias("day_of_week"), hour_of_day.alias("hour_of_day")
    ).agg(
        count("*").alias("items"),
        avg("wait_time").alias("avg_forecast_wait"),
        F.max("wait_time").alias("max_forecast_wait"),
    )
