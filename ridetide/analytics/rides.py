"""Per-ride wait statistics and outlier detection. Rides are keyed by id, not by name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    lit,
    min_by,
    percentile,
    row_number,
    stddev_pop,
    struct,
)

from ridetide.functions.clock import local_hour, weekday_sql
from ridetide.operators.grains import SNAPSHOT_KEY, get_local_ride_waits, ride_waits
from ridetide.operators.joins import join_group_aggregates
from ridetide.operators.ranking import with_descending_rank
from ridetide.operators.skew import by_key_size
from ridetide.operators.timeline import MAX_KEY_ROWS

RIDE_HOUR_OF_DAY_KEYS = ("ride_id", "hour_of_day")
PERCENTILES = {"median_wait": 0.5, "p75_wait": 0.75, "p95_wait": 0.95}


def compute_weekly_profile(waits: DataFrame) -> DataFrame:
    """Aggregate each ride's posted waits by local weekday and hour of day."""
    return (
        get_local_ride_waits(waits)
        .groupBy(
            "ride_id",
            expr(weekday_sql("local_date")).alias("day_of_week"),
            "hour_of_day",
        )
        .agg(
            F.count("*").alias("snapshots"),
            count_distinct("local_date").alias("days"),
            avg("standby_wait").alias("avg_wait_minutes"),
            stddev_pop("standby_wait").alias("stddev_wait_minutes"),
            F.max("standby_wait").alias("max_wait_minutes"),
        )
    )


def find_best_and_worst_hours(waits: DataFrame, min_days: int = 5) -> DataFrame:
    """Find the local hours with each ride's shortest and longest mean wait (earliest on ties).

    An hour must have data on at least ``min_days`` dates, which excludes sporadic night readings.
    """
    hourly_stats = (
        get_local_ride_waits(waits)
        .groupBy("ride_id", "hour_of_day")
        .agg(
            avg("standby_wait").alias("mean"),
            count_distinct("local_date").alias("days"),
        )
        .filter(col("days") >= min_days)
    )
    avg_wait = col("mean")
    return hourly_stats.groupBy("ride_id").agg(
        min_by("hour_of_day", struct(avg_wait, "hour_of_day")).alias("best_hour"),
        F.min(avg_wait).alias("best_avg_wait"),
        min_by("hour_of_day", struct(-avg_wait, "hour_of_day")).alias("worst_hour"),
        F.max(avg_wait).alias("worst_avg_wait"),
        (F.max(avg_wait) - F.min(avg_wait)).alias("minutes_saved"),
        F.count("*").cast("int").alias("hours_compared"),
    )


def daily_top_rides(waits: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` rides with the highest mean wait per park and local date.

    Spark also applies the limit before the shuffle, so no task receives all rides of a large park.
    """
    daily_stats = (
        get_local_ride_waits(waits)
        .groupBy("park_id", "local_date", "ride_id")
        .agg(
            avg("standby_wait").alias("avg_wait_minutes"),
            F.max("standby_wait").alias("max_wait_minutes"),
            F.count("*").alias("snapshots"),
        )
    )
    park_day_keys = ["park_id", "local_date"]
    rank_window = Window.partitionBy(*park_day_keys).orderBy(
        desc("avg_wait_minutes"), "ride_id"
    )
    position = row_number().over(rank_window).alias("position")
    return daily_stats.select(
        *park_day_keys,
        position,
        "ride_id",
        "avg_wait_minutes",
        "max_wait_minutes",
        "snapshots"
    ).filter(col("position") <= top_n)


def compute_wait_percentiles(waits: DataFrame) -> DataFrame:
    """Compute exact wait percentiles per park and ride, and rank rides by median within each park.

    Waits are whole minutes, so a histogram of distinct values is enough for exact percentiles.
    """
    histogram = ride_waits(waits).groupBy("park_id", "ride_id", "standby_wait").count()
    ride_stats = histogram.groupBy("park_id", "ride_id").agg(
        F.sum("count").alias("snapshots"),
        percentile("standby_wait", list(PERCENTILES.values()), col("count")).alias(
            "points"
        ),
    )
    percentile_cols = {
        name: col("points")[index] for index, name in enumerate(PERCENTILES)
    }
    ride_stats = ride_stats.withColumns(percentile_cols).drop("points")
    return with_descending_rank(ride_stats, ["park_id"], "median_wait", "park_rank")


def wait_spikes(
    waits: DataFrame,
    min_snapshots: int = 10,
    min_spread: float = 5,
    threshold: float = 5,
    max_ride_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Return outlier snapshots whose wait is far above the ride's median for that local hour.

    ``score`` is the number of median absolute deviations (MAD) above the median, so outliers cannot
    mask each other. ``min_spread`` is a lower bound on the MAD, so a ride with stable waits is not
    flagged for an increase of a few minutes.
    """
    valid_waits = ride_waits(waits)
    snapshots = by_key_size(
        valid_waits,
        ["ride_id"],
        max_ride_rows,
        _with_baseline_stats,
        _with_baseline_stats_skewed,
    )
    spread = greatest("deviation", lit(min_spread))
    score = (col("standby_wait") - col("usual_wait")) / spread
    return (
        snapshots.withColumns({"spread": spread, "score": score})
        .filter((col("size") >= min_snapshots) & (score > threshold))
        .select(*SNAPSHOT_KEY, "standby_wait", "usual_wait", "spread", "score")
    )


def _get_max_wait_per_snapshot(waits: DataFrame) -> DataFrame:
    snapshots = waits.groupBy(*SNAPSHOT_KEY).agg(
        F.max("standby_wait").alias("standby_wait")
    )
    return snapshots.withColumn("hour_of_day", local_hour())


def _with_baseline_stats(waits: DataFrame) -> DataFrame:
    """Return each snapshot with the sample size, median and MAD for its ride and hour of day."""
    wait = col("standby_wait")
    window = Window.partitionBy(*RIDE_HOUR_OF_DAY_KEYS)
    baseline_cols = {
        "usual_wait": F.median(wait).over(window),
        "size": F.count("*").over(window),
    }
    deviation = F.median(F.abs(wait - col("usual_wait"))).over(window)
    return (
        _get_max_wait_per_snapshot(waits)
        .withColumns(baseline_cols)
        .withColumn("deviation", deviation)
    )


def _with_baseline_stats_skewed(waits: DataFrame) -> DataFrame:
    """Variant of ``_with_baseline_stats`` for hot keys, where a task sees only a wait histogram."""
    snapshots = _get_max_wait_per_snapshot(waits)
    wait = col("standby_wait")
    count = col("count")
    median = percentile(wait, 0.5, count).over(
        Window.partitionBy(*RIDE_HOUR_OF_DAY_KEYS)
    )
    deviation = percentile(F.abs(wait - col("usual_wait")), 0.5, count)
    baseline_stats = (
        snapshots.groupBy(*RIDE_HOUR_OF_DAY_KEYS, wait)
        .count()
        .withColumn("usual_wait", median)
        .groupBy(*RIDE_HOUR_OF_DAY_KEYS, "usual_wait")
        .agg(F.sum(count).alias("size"), deviation.alias("deviation"))
    )
    return join_group_aggregates(snapshots, baseline_stats, RIDE_HOUR_OF_DAY_KEYS)
