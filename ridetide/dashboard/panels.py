"""Dashboard KPIs and chart datasets, each computed from a mart."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_distinct, desc, row_number

from ridetide.functions.measures import MART_DECIMALS
from ridetide.models.marts import RIDE_MART, get_sort_order
from ridetide.models.staging import STG_WEATHER
from ridetide.operators.grains import get_latest_hourly_weather
from ridetide.operators.ranking import with_position


def compute_kpis(park_mart: DataFrame) -> DataFrame:
    """Compute a single row of KPIs. ``total_snapshots`` counts park-hours, weighted equally."""
    return park_mart.agg(
        count("*").alias("total_snapshots"),
        _mean_hourly_wait().cast("double").alias("avg_wait_minutes"),
        F.max("max_wait_minutes").alias("peak_wait_minutes"),
        count_distinct("park_name").alias("parks_tracked"),
    )


def park_ranking(park_mart: DataFrame) -> DataFrame:
    """Rank named parks by the mean of their hourly average waits, highest first."""
    avg_wait = (
        F.round(_mean_hourly_wait(), MART_DECIMALS)
        .cast("double")
        .alias("avg_wait_minutes")
    )
    park_averages = (
        park_mart.dropna(subset="park_name").groupBy("park_name").agg(avg_wait)
    )
    return with_position(park_averages, desc("avg_wait_minutes"), asc("park_name"))


def busiest_rides(ride_mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` rides with the highest average wait."""
    sort_order = get_sort_order(RIDE_MART)
    position = row_number().over(Window.orderBy(*sort_order)).alias("position")
    top_rides = ride_mart.orderBy(*sort_order).limit(top_n)
    return top_rides.select(
        position, "ride_name", "park_name", "avg_wait_minutes", "max_wait_minutes"
    )


def waits_by_hour(park_mart: DataFrame, park_names: Sequence[str]) -> DataFrame:
    """Pivot average waits to one column per given park and one row per hour, oldest first."""
    park_cols = [re.sub(r"\W+", "_", name.lower()) for name in park_names]
    return (
        park_mart.filter(col("park_name").isin(*park_names))
        .groupBy("hour_collected")
        .pivot("park_name", list(park_names))
        .agg(avg("avg_wait_minutes"))
        .toDF("hour_collected", *park_cols)
        .orderBy("hour_collected")
    )


def get_current_conditions(wait_hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the latest weather reading for the most recent ``wait_hour``.

    Weather columns are null if that hour has no reading. The result is empty if there are no hours.
    The weather mart supplies the hours but does not identify the latest reading within an hour.
    """
    latest_hour = wait_hours.agg(F.max("wait_hour").alias("wait_hour")).dropna()
    return latest_hour.join(
        STG_WEATHER.derive(get_latest_hourly_weather(weather)), "wait_hour", "left"
    ).select(
        "wait_hour",
        "temperature_f",
        "humidity_pct",
        "weather_condition",
        "precipitation_mm",
    )


def temperature_series(weather_mart: DataFrame, park_name: str) -> DataFrame:
    """Return one park's hourly average wait paired with each temperature reading in that hour."""
    park_weather = weather_mart.filter(col("park_name") == park_name)
    return park_weather.select(
        "wait_hour", "temperature_f", "avg_wait_minutes"
    ).dropna()


def _mean_hourly_wait() -> Column:
    """Average the hourly waits as decimals so that row order cannot affect rounding or ties."""
    return avg(col("avg_wait_minutes").cast("decimal(28, 16)"))
