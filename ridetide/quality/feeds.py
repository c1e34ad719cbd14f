"""Feed health checks: collection gaps, freshness, partial loads and stuck wait times."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lead, lit, struct, when

from ridetide.functions.clock import (
    DAY,
    HOUR,
    hours_between,
    timestamp_literal,
    to_micros,
    micros_between,
    minutes_between,
    shifted,
    utc_hour,
)
from ridetide.functions.measures import posted_wait, total
from ridetide.operators.grains import filter_with_ride_id
from ridetide.operators.joins import union_by_name
from ridetide.operators.timeline import sequence_pulls, find_value_runs
from ridetide.session import materialize_to_parquet


def collection_gaps(waits: DataFrame, weather: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours with no data from a park's feed or the weather feed.

    Each feed is checked from its first hour to the latest hour across all feeds. A gap that
    extends to that latest hour is flagged as ``ongoing``.
    """
    hour = utc_hour().alias("hour")
    feeds = [
        waits.select(lit("live").alias("source"), "park_id", hour),
        weather.select(lit("weather").alias("source"), hour),
    ]
    feed_hours = materialize_to_parquet(union_by_name(feeds).distinct())
    latest_hour = feed_hours.agg(F.max("hour")).scalar()
    feed_window = Window.partitionBy("source", "park_id").orderBy("hour")
    gap_start = shifted("hour", HOUR)
    gap_end = coalesce(shifted("next_hour", -HOUR), "horizon")
    return (
        feed_hours.withColumns(
            {"next_hour": lead("hour").over(feed_window), "horizon": latest_hour}
        )
        .filter(gap_start <= gap_end)
        .select(
            "source",
            "park_id",
            gap_start.alias("first_missing_hour"),
            gap_end.alias("last_missing_hour"),
            hours_between("hour", gap_end).alias("missing_hours"),
            col("next_hour").isNull().alias("ongoing"),
        )
    )


def check_freshness(
    waits: DataFrame,
    weather: DataFrame,
    parks: DataFrame,
    clock: datetime,
    late_after: timedelta = 2 * HOUR,
    stale_after: timedelta = DAY,
) -> DataFrame:
    """Return each feed's latest pull time and its state as of ``clock``: FRESH, LATE or STALE.

    Pulls after ``clock`` are ignored. A park in ``parks`` or the weather feed is SILENT if it has
    no pulls at all, a case that gap detection cannot catch.
    """
    live_source = lit("live").alias("source")
    time_col = "collected_at"
    weather_source = lit("weather").alias("source")
    is_past = col(time_col) <= timestamp_literal(clock)
    pulls = [
        waits.filter(is_past).select(live_source, "park_id", time_col),
        parks.select(live_source, "park_id"),
        weather.filter(is_past).select(weather_source, time_col),
        weather.sparkSession.range(1).select(weather_source),
    ]
    age_micros = micros_between(F.max(time_col), timestamp_literal(clock))
    state = (
        when(age_micros.isNull(), "SILENT")
        .when(age_micros > to_micros(stale_after), "STALE")
        .when(age_micros > to_micros(late_after), "LATE")
        .otherwise("FRESH")
    )
    by_feed = union_by_name(pulls).groupBy("source", "park_id")
    return by_feed.agg(
        F.max(time_col).alias("last_collected_at"),
        minutes_between(F.max(time_col), timestamp_literal(clock)).alias(
            "minutes_behind"
        ),
        state.alias("state"),
    )


def find_partial_loads(waits: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Find park pulls that were loaded into only one of the wait and forecast tables.

    Overnight pulls have no forecasts, so forecasts are reported as missing only when the previous
    and next pulls both have them.
    """
    tagged = union_by_name(
        df.select("park_id", "collected_at", lit(is_wait).alias("is_wait"))
        for df, is_wait in ((waits, True), (forecasts, False))
    )
    pulls = tagged.groupBy("park_id", "collected_at").agg(
        count_if("is_wait").alias("wait_rows"),
        count_if(~col("is_wait")).alias("forecast_rows"),
    )
    row_counts = struct(total("wait_rows"), total("forecast_rows"))
    expects_forecast = expr(
        "previous_value.forecast_rows > 0 AND following_value.forecast_rows > 0"
    )
    problem = when(col("value.wait_rows") == 0, "WAITS_MISSING").when(
        (col("value.forecast_rows") == 0) & expects_forecast, "FORECAST_MISSING"
    )
    return (
        sequence_pulls(materialize_to_parquet(pulls), ["park_id"], row_counts)
        .select("park_id", "collected_at", problem.alias("problem"), "value.*")
        .dropna(subset="problem")
    )


def stuck_wait_feeds(waits: DataFrame, min_duration: timedelta = DAY) -> DataFrame:
    """Find periods of at least ``min_duration`` in which an operating ride's wait never changed."""
    return (
        find_value_runs(filter_with_ride_id(waits), ["ride_id"], posted_wait())
        .filter(col("value").isNotNull())
        .filter(micros_between("first_at", "last_at") >= to_micros(min_duration))
        .select(
            "ride_id",
            col("first_at").alias("started_at"),
            col("last_at").alias("ended_at"),
            col("value").alias("standby_wait"),
            "pulls",
        )
    )
