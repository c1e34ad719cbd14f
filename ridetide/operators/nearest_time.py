"""As-of joins: match each row to the nearest reading in time, or the latest at or before it.

Each reading gets a validity interval, split into time buckets as wide as the tolerance. Rows join
on their bucket and match at most one interval in it, so this is an equi-join that neither
duplicates nor sorts the rows. Reading timestamps must be unique.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    sequence,
    shiftright,
    unix_micros,
)

from ridetide.functions.clock import to_micros

# Maps the previous, current and next reading times to an inclusive (start, end) in microseconds.
IntervalRule = Callable[[Column, Column, Column], tuple[Column, Column]]


def join_nearest(
    rows: DataFrame,
    readings: DataFrame,
    row_time: str,
    reading_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left-join the nearest reading within ``tolerance``. Ties go to the earlier reading."""

    def get_midpoint_bounds(
        prev_ts: Column, ts: Column, next_ts: Column
    ) -> tuple[Column, Column]:
        # Halve with a bit shift, since division would cast the microseconds to double.
        return shiftright(prev_ts + ts, 1) + 1, shiftright(ts + next_ts, 1)

    return _join_on_intervals(
        rows, readings, row_time, reading_time, tolerance, get_midpoint_bounds
    )


def join_latest(
    rows: DataFrame,
    readings: DataFrame,
    row_time: str,
    reading_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left-join the latest reading at or before each row that is no older than ``tolerance``."""
    return _join_on_intervals(
        rows,
        readings,
        row_time,
        reading_time,
        tolerance,
        lambda _, ts, next_ts: (ts, next_ts - 1),
    )


def _join_on_intervals(
    rows: DataFrame,
    readings: DataFrame,
    row_time: str,
    reading_time: str,
    tolerance: timedelta,
    interval_rule: IntervalRule,
) -> DataFrame:
    tolerance_us = to_micros(tolerance)
    reading_ts = unix_micros(reading_time)
    row_ts = unix_micros(row_time)
    reading_bucket = floor(reading_ts / tolerance_us)
    bucket = col("_bucket")
    window = Window.partitionBy(bucket).orderBy(reading_time)
    start, end = interval_rule(
        lag(reading_ts).over(window), reading_ts, lead(reading_ts).over(window)
    )
    bounds = {
        "_from": greatest(start, reading_ts - tolerance_us, bucket * tolerance_us),
        "_to": least(end, reading_ts + tolerance_us, (bucket + 1) * tolerance_us - 1),
    }
    intervals = (
        readings.withColumn(
            "_bucket", explode(sequence(reading_bucket - 1, reading_bucket + 1))
        )
        .withColumns(bounds)
        .filter(col("_from") <= col("_to"))
    )
    # As in join_skew_aware, use null-safe equality so that AQE can split a skewed bucket.
    condition = bucket.eqNullSafe(floor(row_ts / tolerance_us)) & row_ts.between(
        col("_from"), col("_to")
    )
    return rows.join(intervals, condition, "left").drop("_bucket", *bounds)
