"""Aggregations of the raw tables to the grains shared across analyses.

Raw rows can have any number of duplicates, so most jobs start from one of these aggregates. Partial
aggregation collapses the duplicates of a hot ride, park or pull on the map side, before the
shuffle. At an hourly grain, the row count per ride or park is bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, pmod, unix_date, xxhash64

from ridetide.functions.clock import local_date, local_hour, utc_date, utc_hour
from ridetide.functions.measures import (
    is_finite,
    is_operating,
    mean_wait,
    merged_wait_totals,
    total,
    wait_totals,
)
from ridetide.operators.joins import union_by_name, with_park_name
from ridetide.operators.ranking import keep_max_per_key
from ridetide.operators.skew import KeySet, Transform
from ridetide.session import cached
from ridetide.sources.tables import RAW_WEATHER

SNAPSHOT_KEY = ("ride_id", "collected_at")

# When duplicates of a snapshot conflict, keep the row that sorts highest by these columns.
SNAPSHOT_ORDER = (
    "standby_wait",
    "status",
    "ride_name",
    "park_id",
    "lightning_lane_state",
    "lightning_lane_return_start",
)

ROWS_PER_FILE = 1_000_000
MAX_RIDE_DAY_ROWS = 50_000


def filter_with_ride_id(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``ride_id``."""
    return df.filter(col("ride_id").isNotNull())


def posted_waits(waits: DataFrame) -> DataFrame:
    """Return the rows where the ride is operating and has a non-null ``standby_wait``."""
    return waits.filter(is_operating() & col("standby_wait").isNotNull())


def ride_waits(waits: DataFrame) -> DataFrame:
    """Return the posted waits with a non-null ``ride_id``."""
    return filter_with_ride_id(posted_waits(waits))


def get_local_ride_waits(waits: DataFrame) -> DataFrame:
    """Return ``ride_waits`` with ``local_date`` and ``hour_of_day`` in the parks' time zone."""
    return ride_waits(waits).withColumns(
        {"local_date": local_date(), "hour_of_day": local_hour()}
    )


def repartition_by_day_and_ride(
    df: DataFrame, deduplicate: Transform, max_ride_rows: int = MAX_RIDE_DAY_ROWS
) -> DataFrame:
    """Repartition so that each ``_task`` holds about one output file of a single day's rides.

    The same shuffle serves both grouping by ``_task`` and ride, and writing by day. Rides with over
    ``max_ride_rows`` in a day first go through ``deduplicate``, then are spread across partitions.
    """
    keyed = df.withColumn("_hash", xxhash64("ride_id"))
    with cached(keyed.groupBy("_hash", utc_date().alias("day")).count()) as counts:
        hot_keys = KeySet(
            counts.filter(col("count") > max_ride_rows).select("_hash").distinct()
        )
        daily_counts = [
            count for _, count in counts.groupBy("day").sum("count").collect()
        ]
    if hot_keys:
        deduplicated = deduplicate(hot_keys.inside(keyed).drop("_hash"))
        rehashed = deduplicated.withColumn("_hash", xxhash64(*deduplicated.columns))
        keyed = union_by_name([hot_keys.outside(keyed), rehashed])
    num_buckets = max(daily_counts, default=0) // ROWS_PER_FILE + 1
    num_partitions = max(len(daily_counts), 1) * num_buckets
    day = coalesce(unix_date(utc_date()), lit(0)).cast("long")
    partition_id = pmod(
        day * num_buckets + pmod("_hash", lit(num_buckets)), lit(num_partitions)
    ).cast("int")
    return (
        keyed.withColumn("_task", partition_id)
        .drop("_hash")
        .repartitionById(num_partitions, "_task")
    )


def deduplicate_snapshots_by_order(
    waits: DataFrame,
    order: Sequence[str] = SNAPSHOT_ORDER,
    max_ride_rows: int = MAX_RIDE_DAY_ROWS,
) -> DataFrame:
    """Return the maximum ``order`` tuple per ride and pull, with the row count as ``copies``.

    A single shuffle by day and ride bucket serves both deduplication and writing by day. Only rides
    with over ``max_ride_rows`` in a day need an earlier shuffle to collapse their duplicates.
    """

    def deduplicate(df: DataFrame, *partition_cols: str) -> DataFrame:
        return keep_max_per_key(
            df, [*partition_cols, *SNAPSHOT_KEY], order, total("copies")
        )

    snapshots = filter_with_ride_id(waits).select(
        *SNAPSHOT_KEY, *order, lit(1).cast("long").alias("copies")
    )
    return deduplicate(
        repartition_by_day_and_ride(snapshots, deduplicate, max_ride_rows), "_task"
    ).drop("_task")


def ride_hours(waits: DataFrame) -> DataFrame:
    """Return the mean posted wait per ride and ``wait_hour`` as ``actual_wait``."""
    return (
        ride_waits(waits)
        .groupBy("ride_id", utc_hour().alias("wait_hour"))
        .agg(avg("standby_wait").alias("actual_wait"))
    )


def aggregate_park_hours(waits: DataFrame, parks: DataFrame) -> DataFrame:
    """Aggregate posted waits into totals and ``mean_wait`` per ``park_name`` and ``wait_hour``."""
    by_park_id = posted_waits(waits).groupBy("park_id", utc_hour().alias("wait_hour"))
    return (
        with_park_name(by_park_id.agg(*wait_totals()), parks)
        .groupBy("park_name", "wait_hour")
        .agg(*merged_wait_totals())
        .withColumn("mean_wait", mean_wait())
    )


def get_latest_hourly_weather(weather: DataFrame) -> DataFrame:
    """Return the latest reading per ``wait_hour``, breaking ties by the highest measurements."""
    hourly = weather.withColumn("wait_hour", utc_hour())
    return keep_max_per_key(hourly, ["wait_hour"], RAW_WEATHER.columns)


def get_hourly_rain_flags(weather: DataFrame) -> DataFrame:
    """Flag whether any reading in a ``wait_hour`` shows rain, omitting hours with no valid reading."""
    return (
        weather.filter(is_finite("precipitation_mm"))
        .groupBy(utc_hour().alias("wait_hour"))
        .agg((F.max("precipitation_mm") > 0).alias("is_wet"))
    )


def deduplicate_readings(weather: DataFrame) -> DataFrame:
    """Return one reading per timestamp (``weather_at``), keeping that with the highest measurements."""
    time_col, *measurement_cols = RAW_WEATHER.columns
    return keep_max_per_key(weather, [time_col], measurement_cols).withColumnRenamed(
        time_col, "weather_at"
    )
