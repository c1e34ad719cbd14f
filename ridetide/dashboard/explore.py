"""Drill-down views: ride metrics by park and time range, wait categories and the wait map."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor, greatest, when

from ridetide.functions.categories import WAIT_CATEGORIES
from ridetide.functions.measures import (
    is_operating,
    mean_wait,
    merged_wait_totals,
    wait_totals,
)
from ridetide.models.marts import build_ride_mart
from ridetide.models.staging import STG_WAIT_TIMES
from ridetide.operators.grains import filter_with_ride_id, ride_waits
from ridetide.operators.skew import KeySet
from ridetide.sources.tables import PARKS, RAW_WAIT_TIMES, TableSource

CELLS_PER_DEGREE = 512


def lookup_park_keys(source: TableSource, *park_names: str) -> KeySet:
    """Look up parks by name and return a key set for filtering reads to those parks."""
    return KeySet(source.read(PARKS).filter(col("park_name").isin(*park_names)))


def compute_park_drilldown(
    source: TableSource, park_name: str, start: datetime, end: datetime
) -> DataFrame:
    """Compute ride mart metrics for one park from ``start`` (inclusive) to ``end`` (exclusive)."""
    park_keys = lookup_park_keys(source, park_name)
    waits = park_keys.inside(source.read_period(RAW_WAIT_TIMES, start, end))
    return build_ride_mart(waits, park_keys.table).drop("park_name")


def compute_category_distribution(waits: DataFrame) -> DataFrame:
    """Count each ride's operating snapshots per wait category and find the most frequent category.

    Ties resolve to the longer wait category.
    """
    count_cols = {
        name: f"{name.lower()}_count" for name in ("NO_DATA", *WAIT_CATEGORIES)
    }
    counts = (
        STG_WAIT_TIMES.derive(filter_with_ride_id(waits).filter(is_operating()))
        .groupBy("ride_id")
        .agg(
            *[
                count_if(col("wait_category") == name).alias(alias)
                for name, alias in count_cols.items()
            ]
        )
    )
    max_count = greatest(*[count_cols[name] for name in WAIT_CATEGORIES])
    top_category = when(max_count == 0, "NO_DATA")
    for name in reversed(WAIT_CATEGORIES):
        top_category = top_category.when(col(count_cols[name]) == max_count, name)
    return counts.withColumn("usual_category", top_category)


def wait_map(
    waits: DataFrame, locations: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate posted waits by park and grid cell, excluding rides without valid coordinates."""
    latitude = col("latitude")
    longitude = col("longitude")
    is_in_bounds = latitude.between(-90, 90) & longitude.between(-180, 180)
    ride_cells = locations.filter(
        is_in_bounds & ((latitude != 0) | (longitude != 0))
    ).select(
        "ride_id",
        floor(latitude * cells_per_degree).cast("int").alias("cell_row"),
        floor(longitude * cells_per_degree).cast("int").alias("cell_column"),
    )
    group_cols = ["park_id", "cell_row", "cell_column"]
    return (
        ride_waits(waits)
        .groupBy("park_id", "ride_id")
        .agg(*wait_totals())
        .join(ride_cells, "ride_id")
        .groupBy(*group_cols)
        .agg(count("*").alias("rides"), *merged_wait_totals())
        .withColumn("avg_wait_minutes", mean_wait())
        .select(
            *group_cols, "rides", "snapshots", "avg_wait_minutes", "max_wait_minutes"
        )
    )
