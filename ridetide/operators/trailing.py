"""Trailing 24-hour aggregates for each key and pull."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from ridetide.functions.clock import DAY, HOUR, to_micros
from ridetide.operators.joins import large
from ridetide.operators.skew import Transform, by_key_size
from ridetide.operators.timeline import MAX_KEY_ROWS, TIME_COLUMN


class MergeableAggregate(NamedTuple):
    """An aggregate and a function that merges two partial results; the second may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: left + coalesce(right, lit(0)))
MAX = MergeableAggregate(F.max, greatest)
MIN = MergeableAggregate(F.min, least)


def aggregate_trailing_day(
    rows: DataFrame,
    keys: Sequence[str],
    pull_aggregates: Sequence[Column],
    folds: Mapping[str, MergeableAggregate],
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Return one row per key and pull, aggregated over the trailing 24 hours, both ends inclusive.

    ``pull_aggregates`` are computed per pull; ``folds`` maps each one's name to its window aggregate.
    """

    def make_transform(window_fn: Callable[..., DataFrame]) -> Transform:
        return lambda df: window_fn(
            df.groupBy(*keys, TIME_COLUMN).agg(*pull_aggregates), keys, folds
        )

    return by_key_size(
        rows,
        keys,
        max_key_rows,
        make_transform(_aggregate_sliding_window),
        make_transform(_aggregate_cumulative_windows),
    )


def _aggregate_sliding_window(
    rows: DataFrame, keys: Sequence[str], folds: Mapping[str, MergeableAggregate]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy("_time")
        .rangeBetween(-to_micros(DAY), Window.currentRow)
    )
    aggregates = [
        agg.aggregate(col(name)).over(window).alias(name) for name, agg in folds.items()
    ]
    return rows.withColumn("_time", unix_micros(TIME_COLUMN)).select(
        *keys, TIME_COLUMN, *aggregates
    )


def _aggregate_cumulative_windows(
    rows: DataFrame, keys: Sequence[str], folds: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Aggregate hot keys, for which a sliding frame would be quadratic in the pulls per day.

    A row's window consists of its current hour so far, the rest of the same hour on the previous day,
    and the 23 full hours in between. The first two are running aggregates, for which a task sorts two
    hours of a key. The third slides over one row per hour, so it is bounded by the time range.
    """
    hour_us = to_micros(HOUR)
    hours_per_day = DAY // HOUR
    ts = unix_micros(TIME_COLUMN)
    rows = rows.withColumns({"_hour": floor(ts / hour_us), "_into": pmod(ts, hour_us)})
    full_hours_window = (
        Window.partitionBy(*keys).orderBy("_hour").rangeBetween(1 - hours_per_day, -1)
    )
    aggregates = {name: agg.aggregate(col(name)) for name, agg in folds.items()}
    full_hours = struct(
        *[expr.over(full_hours_window).alias(name) for name, expr in aggregates.items()]
    )
    hourly = (
        rows.groupBy(*keys, "_hour")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select(*keys, "_hour", full_hours.alias("_between"))
    )

    is_today = col("_days_ago") == 0
    hour_window = Window.partitionBy(*keys, "_hour")

    def merge_partials(name: str, agg: MergeableAggregate) -> Column:
        today, yesterday = (
            agg.aggregate(when(c, col(name))) for c in (is_today, ~is_today)
        )
        partial_hours = agg.combine(
            today.over(hour_window.orderBy("_into")),
            yesterday.over(hour_window.orderBy(desc("_into"))),
        )
        return agg.combine(partial_hours, col("_between")[name])

    return (
        rows.withColumn("_days_ago", explode(lit([0, 1])))
        .withColumn("_hour", col("_hour") + col("_days_ago") * hours_per_day)
        .join(large(hourly), [*keys, "_hour"])
        .withColumns({name: merge_partials(name, agg) for name, agg in folds.items()})
        .filter(is_today)
        .select(*keys, TIME_COLUMN, *folds)
    )
