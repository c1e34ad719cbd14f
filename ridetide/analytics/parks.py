"""Daily park metrics: totals, crowd levels, trends and opening hours. Dates use park local time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping_id,
    lit,
    min_by,
    rank,
    struct,
    unix_date,
    when,
)

from ridetide.functions.clock import local_date
from ridetide.functions.measures import (
    is_operating,
    mean_wait,
    merged_wait_totals,
    total,
    wait_totals,
)
from ridetide.operators.grains import (
    filter_with_ride_id,
    get_local_ride_waits,
    posted_waits,
)
from ridetide.operators.joins import union_by_name, with_park_name
from ridetide.operators.skew import by_key_size
from ridetide.operators.timeline import MAX_KEY_ROWS


def park_day_grouping_level() -> Column:
    """Return the grouping level label for an aggregation over park and day grouping sets."""
    return lit(["PARK_DAY", "PARK", "DAY", "ALL"])[grouping_id().cast("int")].alias(
        "level"
    )


def compute_wait_rollup(waits: DataFrame, parks: DataFrame) -> DataFrame:
    """Aggregate posted waits per park and day, per park, per day and overall.

    ``level`` distinguishes totals from unlisted parks, which also have a null name. Rows are
    pre-aggregated to one per ride and day before the cube expands them across grouping sets.
    """
    park_col, date_col = "park_name", "local_date"
    by_ride_day = posted_waits(waits).groupBy(
        "park_id", "ride_id", local_date().alias(date_col)
    )
    totals = (
        with_park_name(by_ride_day.agg(*wait_totals()), parks)
        .cube(park_col, date_col)
        .agg(
            park_day_grouping_level(),
            count_distinct("ride_id").alias("rides"),
            *merged_wait_totals(),
        )
    )
    # A cube over empty input has no grand total row, so union in a placeholder.
    empty_total = waits.sparkSession.sql("SELECT 'ALL' AS level")
    grouped = union_by_name([totals, empty_total]).groupBy("level", park_col, date_col)
    return grouped.agg(total("rides"), *merged_wait_totals()).select(
        "level",
        park_col,
        date_col,
        "snapshots",
        "rides",
        mean_wait().alias("avg_wait_minutes"),
        "max_wait_minutes",
        "very_long_wait_count",
    )


def compare_week_over_week(waits: DataFrame) -> DataFrame:
    """Compare each park's daily wait with a week earlier, using rides and hours common to both."""
    slot_keys = ["park_id", "ride_id", "hour_of_day"]
    grouped = get_local_ride_waits(waits).groupBy(*slot_keys, "local_date")
    hourly_waits = grouped.agg(avg("standby_wait").alias("wait"))
    prior_week_window = (
        Window.partitionBy(*slot_keys)
        .orderBy(unix_date("local_date"))
        .rangeBetween(-7, -7)
    )
    current_avg = col("avg_wait")
    previous_avg = col("previous_avg_wait")
    return (
        hourly_waits.withColumn("previous_wait", F.max("wait").over(prior_week_window))
        .dropna(subset="previous_wait")
        .groupBy("park_id", "local_date")
        .agg(
            count("*").alias("pairs"),
            count_distinct("ride_id").alias("rides"),
            avg("wait").alias("avg_wait"),
            avg("previous_wait").alias("previous_avg_wait"),
        )
        .withColumn("wait_ratio", when(previous_avg > 0, current_avg / previous_avg))
    )


def build_crowd_calendar(waits: DataFrame) -> DataFrame:
    """Compute the peak hour and crowd level (1 to 10, ranked within the park) per park and day."""
    hourly_stats = (
        get_local_ride_waits(waits)
        .groupBy("park_id", "local_date", "hour_of_day")
        .agg(*wait_totals())
        .withColumn("hour_mean", mean_wait())
    )
    peak_sort_key = struct(-col("hour_mean"), "hour_of_day")
    daily_stats = (
        hourly_stats.groupBy("park_id", "local_date")
        .agg(
            *merged_wait_totals(),
            min_by("hour_of_day", peak_sort_key).alias("peak_hour"),
            F.max("hour_mean").alias("peak_avg_wait"),
        )
        .withColumn("avg_wait_minutes", mean_wait())
    )
    park_window = Window.partitionBy("park_id")
    quieter_day_count = rank().over(park_window.orderBy("avg_wait_minutes")) - 1
    crowd_level = 1 + floor(10 * quieter_day_count / count("*").over(park_window))
    return daily_stats.withColumn("crowd_level", crowd_level.cast("int")).select(
        "park_id",
        "local_date",
        "avg_wait_minutes",
        "crowd_level",
        "peak_hour",
        "peak_avg_wait",
    )


def infer_opening_hours(waits: DataFrame) -> DataFrame:
    """Infer daily opening hours, treating a park as open while at least half its rides operate."""
    dated_waits = filter_with_ride_id(waits).withColumn("local_date", local_date())
    return by_key_size(
        dated_waits,
        ["park_id", "local_date"],
        MAX_KEY_ROWS,
        _aggregate_opening_hours,
        _aggregate_opening_hours,
    )


def _aggregate_opening_hours(rows: DataFrame) -> DataFrame:
    pull_keys = ["park_id", "local_date", "collected_at"]
    pulls = (
        rows.groupBy(*pull_keys, "ride_id")
        .agg(bool_or(is_operating()).alias("is_running"))
        .groupBy(*pull_keys)
        .agg(count("*").alias("rides"), count_if("is_running").alias("running"))
    )
    open_at = when(2 * col("running") >= col("rides"), col("collected_at"))
    return pulls.groupBy("park_id", "local_date").agg(
        count("*").alias("pulls"),
        count(open_at).alias("open_pulls"),
        F.min(open_at).alias("first_open_at"),
        F.max(open_at).alias("last_open_at"),
        F.max("running").alias("most_rides_operating"),
    )
