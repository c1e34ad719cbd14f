"""Streaming jobs that maintain the marts. Each micro-batch recomputes only the affected hours."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, window

from ridetide.functions.clock import utc_hour
from ridetide.functions.measures import mean_wait, merged_wait_totals, wait_totals
from ridetide.models.marts import aggregate_hourly_park_waits
from ridetide.operators.grains import posted_waits, get_latest_hourly_weather
from ridetide.operators.joins import union_by_name, with_weather
from ridetide.plans.incremental import (
    PARK_HISTORY_INPUT,
    update_park_history,
    find_renamed_park_hours,
    select_park_history_input,
)
from ridetide.session import run_concurrently
from ridetide.sources.periods import append_noting_hours
from ridetide.sources.tables import PARKS, RAW_WEATHER, Table, TableSource
from ridetide.sources.warehouse import Commit
from ridetide.streaming.job import StreamJob

PERIOD_HOURS = 24

PARK_HOUR_TOTALS = Table(
    "trailing_day_input",
    "park_id string, hour timestamp, snapshots bigint, wait_sum bigint, max_wait_minutes int, "
    "min_wait_minutes int, very_long_wait_count bigint",
    dated_by="hour",
    append_only=True,
)
TRAILING_DAY_WAITS = Table(
    "trailing_day_waits",
    "park_id string, period_end timestamp, snapshots bigint, avg_wait_minutes double, "
    "max_wait_minutes int, very_long_wait_count bigint",
    dated_by="period_end",
)

LIVE_WEATHER_WAITS = replace(PARK_HISTORY_INPUT, name="live_weather_mart_waits")
LIVE_WEATHER_READINGS = Table(
    "live_weather_mart_readings", RAW_WEATHER.schema, append_only=True
)
LIVE_WEATHER_MART = Table(
    "live_weather_mart",
    "wait_hour timestamp, park_name string, avg_wait_minutes double, max_wait_minutes int, "
    "rides_tracked bigint, weather_at timestamp, temperature_f double, precipitation_mm double, "
    "weather_code int",
    dated_by="wait_hour",
)


def park_hour_job(waits: DataFrame, parks_source: TableSource) -> StreamJob:
    """Build the job that maintains the park history mart, reloading parks for each micro-batch."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        update_park_history(commit, batch_df, parks_source.read(PARKS))

    return StreamJob("park_hour_mart", select_park_history_input(waits), process_batch)


def trailing_day_job(waits: DataFrame) -> StreamJob:
    """Build the job that maintains per-park wait metrics over a 24-hour window sliding hourly.

    Rows are pre-aggregated by hour, so only hourly totals fan out to the 24 overlapping windows.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        hourly_totals = batch_df.groupBy("park_id", utc_hour().alias("hour")).agg(
            *wait_totals()
        )
        affected_hours = append_noting_hours(
            commit, PARK_HOUR_TOTALS, hourly_totals, "hour"
        )
        period_ends = affected_hours.shifted(range(1, PERIOD_HOURS + 1))
        window_metrics = (
            period_ends.shifted(range(-PERIOD_HOURS, 0))
            .read(commit, PARK_HOUR_TOTALS)
            .groupBy("park_id", window("hour", f"{PERIOD_HOURS} hours", "1 hour"))
            .agg(*merged_wait_totals())
            .withColumns(
                {"period_end": col("window.end"), "avg_wait_minutes": mean_wait()}
            )
            .filter(period_ends.contain("period_end"))
        )
        period_ends.replace(commit, TRAILING_DAY_WAITS, window_metrics)

    stream_df = posted_waits(waits).select("park_id", "standby_wait", "collected_at")
    return StreamJob("trailing_day_waits", stream_df, process_batch)


def weather_mart_job(
    waits: DataFrame, weather: DataFrame, parks_source: TableSource
) -> StreamJob:
    """Build the job that joins hourly park waits to each hour's latest weather reading.

    Either side may arrive first. Both streams run in one query so the mart has a single writer.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        append = partial(append_noting_hours, commit)
        parks = parks_source.read(PARKS)
        renamed_park_hours = find_renamed_park_hours(commit, LIVE_WEATHER_WAITS, parks)
        wait_hours, weather_hours = run_concurrently(
            batch_df.sparkSession,
            partial(append, LIVE_WEATHER_WAITS, batch_df.filter(~col("is_reading"))),
            partial(append, LIVE_WEATHER_READINGS, batch_df.filter(col("is_reading"))),
        )
        affected_hours = wait_hours | weather_hours | renamed_park_hours
        hourly_waits = aggregate_hourly_park_waits(
            affected_hours.read(commit, LIVE_WEATHER_WAITS), parks
        )
        latest_weather = get_latest_hourly_weather(commit.read(LIVE_WEATHER_READINGS))
        latest_weather = latest_weather.withColumnRenamed("collected_at", "weather_at")
        affected_hours.replace(
            commit,
            LIVE_WEATHER_MART,
            with_weather(hourly_waits, latest_weather, "left"),
        )

    tagged_streams = [
        LIVE_WEATHER_WAITS.conform(posted_waits(waits)).withColumn(
            "is_reading", lit(False)
        ),
        LIVE_WEATHER_READINGS.conform(weather).withColumn("is_reading", lit(True)),
    ]
    return StreamJob("weather_mart", union_by_name(tagged_streams), process_batch)
