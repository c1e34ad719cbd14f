"""Per-ride wait time series: hourly resampling, rolling 24-hour metrics and smoothing."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from ridetide.functions.clock import HOUR, hours_between, shifted, utc_hour
from ridetide.functions.measures import mean_wait, wait_totals
from ridetide.operators.grains import (
    SNAPSHOT_KEY,
    filter_with_ride_id,
    ride_hours,
    ride_waits,
)
from ridetide.operators.ranking import keep_max_per_key
from ridetide.operators.skew import by_key_size
from ridetide.operators.timeline import MAX_KEY_ROWS
from ridetide.operators.trailing import MAX, MIN, SUM, aggregate_trailing_day


def resample_hourly(waits: DataFrame, max_stale_hours: int = 3) -> DataFrame:
    """Resample to the latest status and wait per ride and hour, forward-filling short gaps.

    ``hours_stale`` is the age of a filled value. No rows are added past a ride's last observed hour.
    """
    waits_with_hour = filter_with_ride_id(waits).withColumn("wait_hour", utc_hour())
    forward_fill = partial(_forward_fill_hours, max_stale_hours=max_stale_hours)
    return by_key_size(
        waits_with_hour, ["ride_id"], MAX_KEY_ROWS, forward_fill, forward_fill
    )


def _forward_fill_hours(rows: DataFrame, max_stale_hours: int) -> DataFrame:
    latest_per_hour = keep_max_per_key(
        rows, ["ride_id", "wait_hour"], ["collected_at", "standby_wait", "status"]
    )
    next_observed = lead("wait_hour").over(
        Window.partitionBy("ride_id").orderBy("wait_hour")
    )
    gap_hours = coalesce(hours_between("wait_hour", next_observed) - 1, lit(0))
    return (
        latest_per_hour.withColumn(
            "bridged", least(gap_hours, lit(max_stale_hours)).cast("int")
        )
        .withColumn("hours_stale", explode(sequence(lit(0), "bridged")))
        .withColumn("wait_hour", shifted("wait_hour", HOUR, col("hours_stale")))
        .select("ride_id", "wait_hour", "status", "standby_wait", "hours_stale")
    )


def compute_rolling_waits(waits: DataFrame) -> DataFrame:
    """Compute the ride mart's metrics over a trailing 24-hour window for each ride and pull."""
    merge_ops = {
        "snapshots": SUM,
        "wait_sum": SUM,
        "max_wait_minutes": MAX,
        "min_wait_minutes": MIN,
        "very_long_wait_count": SUM,
    }
    return aggregate_trailing_day(
        ride_waits(waits), ["ride_id"], wait_totals(), merge_ops
    ).select(
        *SNAPSHOT_KEY,
        col("snapshots").alias("total_snapshots"),
        mean_wait().alias("avg_wait_minutes"),
        "max_wait_minutes",
        "min_wait_minutes",
        "very_long_wait_count",
    )


def compute_smoothed_waits(waits: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smooth each ride's hourly waits, with weight ``alpha`` on the latest hour.

    ``expected_wait`` is the smoothed wait of the previous observed hour. SQL cannot express this
    recurrence, so pandas computes it over sorted partitions, one Arrow batch at a time. A ride's
    full history never has to fit in memory.
    """

    def smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seed_rows = []
        for batch in batches:
            # Prepend the previous batch's last result so smoothing continues across batches.
            pdf = pd.concat([*seed_rows, batch], ignore_index=True)
            waits_by_ride = pdf.groupby("ride_id", sort=False)["actual_wait"]
            pdf["smoothed_wait"] = (
                waits_by_ride.ewm(alpha=alpha, adjust=False).mean().droplevel(0)
            )
            pdf["expected_wait"] = pdf.groupby("ride_id", sort=False)[
                "smoothed_wait"
            ].shift()
            yield pdf.iloc[len(seed_rows) :]
            seed_rows = [
                batch.tail(1).assign(actual_wait=pdf["smoothed_wait"].iloc[-1])
            ]

    hourly_waits = ride_hours(waits).withColumn("wait_hour", unix_micros("wait_hour"))
    schema = (
        "ride_id string, wait_hour long, actual_wait double, smoothed_wait double, "
        "expected_wait double"
    )
    return (
        hourly_waits.repartition("ride_id")
        .sortWithinPartitions("ride_id", "wait_hour")
        .mapInPandas(smooth_batches, schema)
        .withColumn("wait_hour", timestamp_micros("wait_hour"))
    )
