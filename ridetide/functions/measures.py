"""Predicates and aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, try_divide, when

from ridetide.functions.categories import VERY_LONG_WAIT

MART_DECIMALS = 6


def has_status(status: str) -> Column:
    """Check for an exact, case-sensitive match on ``status``."""
    return col("status") == status


def is_operating() -> Column:
    """Check whether the ride's status is OPERATING."""
    return has_status("OPERATING")


def is_very_long() -> Column:
    """Check whether the posted wait is in the VERY_LONG category."""
    return col("standby_wait") > VERY_LONG_WAIT


def is_finite(column: Column | str) -> Column:
    """Check whether the value is neither NaN nor infinite. Returns null for null input."""
    number = col(column) if isinstance(column, str) else column
    return F.abs(number.cast("double")) < float("inf")


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has more than one distinct value.

    Compares min and max because floating-point error can give constant values a non-zero variance.
    """
    return F.min(column) < F.max(column)


def ride_state() -> Column:
    """Aggregate a ride's rows from one pull to a state, by precedence: DOWN, OPERATING, OTHER."""
    return (
        when(bool_or(has_status("DOWN")), "DOWN")
        .when(bool_or(is_operating()), "OPERATING")
        .otherwise("OTHER")
    )


def posted_wait() -> Column:
    """Aggregate a ride's rows from one pull to the maximum wait posted while operating."""
    return F.max(when(is_operating(), col("standby_wait")))


def wait_totals() -> list[Column]:
    """Return partial aggregates of ``standby_wait`` that ``merged_wait_totals`` can combine."""
    return [
        count("standby_wait").alias("snapshots"),
        F.sum("standby_wait").alias("wait_sum"),
        F.max("standby_wait").alias("max_wait_minutes"),
        F.min("standby_wait").alias("min_wait_minutes"),
        count_if(is_very_long()).alias("very_long_wait_count"),
    ]


def merged_wait_totals() -> list[Column]:
    """Return expressions that roll up partial ``wait_totals`` aggregates to a coarser grain."""
    return [
        total("snapshots"),
        total("wait_sum"),
        F.max("max_wait_minutes").alias("max_wait_minutes"),
        F.min("min_wait_minutes").alias("min_wait_minutes"),
        total("very_long_wait_count"),
    ]


def total(column: str) -> Column:
    """Sum ``column``, keeping its name and coalescing a null result to 0."""
    return expr(f"coalesce(sum({column}), 0) AS {column}")


def mean_wait() -> Column:
    """Compute the mean wait from ``wait_totals`` columns, or null if there are no snapshots."""
    return try_divide("wait_sum", "snapshots")


def mart_average() -> Column:
    """Return ``mean_wait`` rounded to ``MART_DECIMALS`` and aliased as ``avg_wait_minutes``."""
    return F.round(mean_wait(), MART_DECIMALS).alias("avg_wait_minutes")
