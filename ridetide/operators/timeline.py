"""Operators over each key's pulls in time order.

A key within the row limit is sorted in one task. A hot key is split into time slices that are sorted
independently. Values that cross slice boundaries are resolved from each slice's first and last rows,
whose count is bounded by the time range rather than the data volume. Keys must not be null.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    floor,
    lag,
    lead,
    lit,
    nvl2,
    row_number,
    struct,
    unix_micros,
)

from ridetide.functions.clock import MINUTE, to_micros
from ridetide.operators.joins import large
from ridetide.operators.skew import by_key_size

TIME_COLUMN = "collected_at"

# More than five years of hourly pulls.
MAX_KEY_ROWS = 50_000


def sequence_pulls(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Return one row per key and pull, with the aggregate ``value`` and sequence columns.

    These are the 1-based ``position``, the key's ``first_collected_at``, and the time and value of
    the adjacent pulls, as ``previous_collected_at``, ``following_value`` and so on.
    """
    return _apply_with_skew_handling(
        partial(_sequence_pulls, keys, value), rows, keys, max_key_rows
    )


def find_value_runs(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive pulls with the same aggregate ``value``.

    Null equals null and NaN equals NaN. Besides the keys and ``value``, each row has the 1-based
    ``run`` number, ``first_at``, ``last_at``, ``pulls``, ``previous_value``, ``following_value``
    and ``following_at``, the start time of the next run.
    """
    return _apply_with_skew_handling(
        partial(_find_value_runs, keys, value), rows, keys, max_key_rows
    )


def _apply_with_skew_handling(
    operator: Callable[..., DataFrame],
    rows: DataFrame,
    keys: Sequence[str],
    max_key_rows: int,
) -> DataFrame:
    transform_normal = partial(operator, slices=None)
    transform_hot = partial(operator, slices=MINUTE)
    return by_key_size(rows, keys, max_key_rows, transform_normal, transform_hot)


def _sequence_pulls(
    keys: Sequence[str], value: Column, rows: DataFrame, slices: timedelta | None
) -> DataFrame:
    pulls = rows.groupBy(*keys, TIME_COLUMN).agg(value.alias("value"))
    return _with_lag_and_lead(pulls, keys, ["value"], slices)


def _find_value_runs(
    keys: Sequence[str], value: Column, rows: DataFrame, slices: timedelta | None
) -> DataFrame:
    """Derive each run from its last pull and the last pull of the previous run."""
    last_pulls = (
        _sequence_pulls(keys, value, rows, slices)
        .filter(
            "following_collected_at IS NULL OR following_value IS DISTINCT FROM value"
        )
        .selectExpr(
            *keys,
            TIME_COLUMN,
            "value",
            "position AS pulls_so_far",
            "first_collected_at AS key_began_at",
            "following_collected_at AS changed_at",
            "following_value AS changed_to",
        )
    )
    lag_lead_cols = ["value", "pulls_so_far", "changed_at"]
    return _with_lag_and_lead(last_pulls, keys, lag_lead_cols, slices).selectExpr(
        *keys,
        "CAST(position AS INT) AS run",
        "value",
        "coalesce(previous_changed_at, key_began_at) AS first_at",
        f"{TIME_COLUMN} AS last_at",
        "pulls_so_far - coalesce(previous_pulls_so_far, 0) AS pulls",
        "previous_value",
        "changed_to AS following_value",
        "changed_at AS following_at",
    )


def _with_lag_and_lead(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    slices: timedelta | None,
) -> DataFrame:
    """Add row number, lag and lead columns per key. Timestamps must be unique within a key.

    Adds the 1-based ``position``, the key's ``first_collected_at``, and ``previous_<name>`` and
    ``following_<name>`` for the timestamp and each of ``columns``. If ``slices`` is None, each key
    is sorted in a single task.
    """
    lag_lead_cols = [TIME_COLUMN, *columns]
    if slices is None:
        window = Window.partitionBy(*keys).orderBy(TIME_COLUMN)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.select(
            "*",
            row_number().over(window).cast("long").alias("position"),
            first(TIME_COLUMN).over(cumulative_window).alias("first_collected_at"),
            *[
                lag(name).over(window).alias(f"previous_{name}")
                for name in lag_lead_cols
            ],
            *[
                lead(name).over(window).alias(f"following_{name}")
                for name in lag_lead_cols
            ],
        )
    # With a nullable slice id, Spark would filter one side of the join and scan the input twice.
    slice_id = coalesce(floor(unix_micros(TIME_COLUMN) / to_micros(slices)), lit(0))
    rows = rows.withColumn("_slice", slice_id)
    cross_slice_cols = {
        f"{side}_{name}": nvl2(
            f"{side}_{TIME_COLUMN}", f"{side}_{name}", f"_outside.{side}.{name}"
        )
        for side in ("previous", "following")
        for name in lag_lead_cols
    } | {
        "position": col("position") + col("_outside.earlier_rows"),
        "first_collected_at": col("_outside.first_collected_at"),
    }
    return (
        _with_lag_and_lead(rows, [*keys, "_slice"], columns, slices=None)
        .join(
            large(_get_slice_boundaries(rows, keys, struct(*lag_lead_cols))),
            [*keys, "_slice"],
        )
        .withColumns(cross_slice_cols)
        .drop("_slice", "_outside")
    )


def _get_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], row_struct: Column
) -> DataFrame:
    """Return each slice's row offset, its key's first timestamp, and the rows adjacent to it."""
    slice_stats = rows.groupBy(*keys, "_slice").agg(
        count("*").alias("size"),
        F.min(row_struct).alias("first"),
        F.max(row_struct).alias("last"),
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    boundaries = struct(
        (F.sum("size").over(window) - col("size")).alias("earlier_rows"),
        first(f"first.{TIME_COLUMN}").over(window).alias("first_collected_at"),
        lag("last").over(window).alias("previous"),
        lead("first").over(window).alias("following"),
    )
    return slice_stats.select(*keys, "_slice", boundaries.alias("_outside"))
