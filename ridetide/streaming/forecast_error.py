"""Monitor short-horizon forecast error as the actual wait times arrive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from ridetide.functions.clock import HOUR, shifted, utc_hour
from ridetide.operators.grains import filter_with_ride_id, ride_waits
from ridetide.operators.joins import join_group_aggregates, union_by_name
from ridetide.operators.skew import by_key_size
from ridetide.operators.timeline import MAX_KEY_ROWS
from ridetide.sources.periods import append_noting_hours
from ridetide.sources.tables import Table
from ridetide.sources.warehouse import Commit, tune_write_layout
from ridetide.streaming.job import StreamJob

RIDE_HOUR_KEY = ("ride_id", "wait_hour")

# Posted and forecast wait minutes per ride-hour. Forecast rows do not need a park_id.
FORECAST_ERROR_INPUT = Table(
    "forecast_error_input",
    "ride_id string, wait_hour timestamp, park_id string, minutes int, is_forecast boolean",
    dated_by="wait_hour",
    append_only=True,
)
FORECAST_ERROR = Table(
    "forecast_error",
    "park_id string, wait_hour timestamp, pairs bigint, bias double, mean_absolute_error double",
    dated_by="wait_hour",
)


def forecast_error_job(
    waits: DataFrame, forecasts: DataFrame, max_lead_time: timedelta = 3 * HOUR
) -> StreamJob:
    """Build the job that tracks forecast error per park and hour.

    Each posted wait is compared with every forecast for the same ride and hour that was made within
    ``max_lead_time`` before that hour, regardless of arrival order.
    """

    def update_error_metrics(commit: Commit, batch_df: DataFrame) -> None:
        hours = append_noting_hours(
            commit,
            tune_write_layout(FORECAST_ERROR_INPUT, batch_df),
            batch_df,
            "wait_hour",
        )
        hours.replace(
            commit,
            FORECAST_ERROR,
            _aggregate_pairwise_errors(hours.read(commit, FORECAST_ERROR_INPUT)),
        )

    issued_at = col("collected_at")
    wait_hour = col("wait_hour")
    actual_df = (
        ride_waits(waits)
        .withColumn("wait_hour", utc_hour())
        .selectExpr(
            *RIDE_HOUR_KEY, "park_id", "standby_wait AS minutes", "false AS is_forecast"
        )
    )
    predicted_df = (
        filter_with_ride_id(forecasts)
        .withColumn("wait_hour", utc_hour("forecasted_time"))
        .filter(col("wait_time").isNotNull())
        .filter(
            (issued_at >= shifted(wait_hour, -max_lead_time)) & (issued_at < wait_hour)
        )
        .selectExpr(*RIDE_HOUR_KEY, "wait_time AS minutes", "true AS is_forecast")
    )
    return StreamJob(
        "forecast_error", union_by_name([actual_df, predicted_df]), update_error_metrics
    )


def _aggregate_pairwise_errors(seen: DataFrame) -> DataFrame:
    """Aggregate errors over all (wait, forecast) pairs without materializing the pairs."""
    pair_count = F.sum("partners")
    return (
        by_key_size(
            seen,
            ["ride_id"],
            MAX_KEY_ROWS,
            _compute_wait_errors,
            _compute_hot_key_wait_errors,
        )
        .groupBy("park_id", "wait_hour")
        .agg(
            pair_count.alias("pairs"),
            (F.sum("error") / pair_count).alias("bias"),
            (F.sum("magnitude") / pair_count).alias("mean_absolute_error"),
        )
    )


def _compute_wait_errors(seen: DataFrame) -> DataFrame:
    """Return each posted wait that has matching forecasts, with its error sums."""
    counts_df = seen.withColumn("forecasts", col("is_forecast").cast("long"))
    return _with_error_sums(counts_df).filter("NOT is_forecast")


def _compute_hot_key_wait_errors(seen: DataFrame) -> DataFrame:
    """Compute the same result as ``_compute_wait_errors`` for skewed ride IDs.

    Rows are pre-aggregated, so a window task processes only one count per distinct wait value.
    """
    group_keys = [*RIDE_HOUR_KEY, "minutes"]
    counts_df = seen.groupBy(*group_keys).agg(
        count_if("is_forecast").alias("forecasts")
    )
    return join_group_aggregates(
        seen.filter("NOT is_forecast"), _with_error_sums(counts_df), group_keys
    )


def _with_error_sums(counts_df: DataFrame) -> DataFrame:
    """Add each row's error sums against all ``forecasts`` for its ride-hour, using running sums.

    The signed error sum is ``sum(forecast minutes) - wait * forecast count``. The absolute error sum
    is that value minus twice the same expression over forecasts less than or equal to the wait.
    """
    cumulative_window = Window.partitionBy(*RIDE_HOUR_KEY).orderBy("minutes")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_errors(window: WindowSpec) -> Column:
        forecast_sum = F.sum(col("forecasts") * col("minutes")).over(window)
        return (forecast_sum - col("minutes") * F.sum("forecasts").over(window)).cast(
            "double"
        )

    error_columns = {
        "partners": F.sum("forecasts").over(full_window),
        "error": sum_errors(full_window),
        "magnitude": sum_errors(full_window) - 2 * sum_errors(cumulative_window),
    }
    return (
        counts_df.withColumns(error_columns)
        .filter(col("partners") > 0)
        .drop("forecasts")
    )
