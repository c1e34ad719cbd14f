"""Mart definitions: wait times by park and hour, by ride, and joined with weather.

Marts count every raw row, including duplicates from repeated loads. Parks are grouped by name, so
ids that share a name are merged and all parks missing from the lookup table share a null name.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    desc,
    unix_seconds,
)

from ridetide.functions.clock import DAY, as_utc, utc_hour
from ridetide.functions.measures import (
    has_status,
    is_operating,
    mart_average,
    merged_wait_totals,
    wait_totals,
)
from ridetide.models.staging import STG_WEATHER
from ridetide.operators.grains import posted_waits, get_latest_hourly_weather
from ridetide.operators.joins import with_park_name, with_weather
from ridetide.sources.tables import RAW_WAIT_TIMES, Table, TableSource

PARK_MART = Table(
    "mart_wait_times_by_park",
    "park_name string, hour_collected timestamp, total_rides bigint, avg_wait_minutes double, "
    "max_wait_minutes int, min_wait_minutes int, rides_operating bigint, rides_closed bigint",
)
RIDE_MART = Table(
    "mart_wait_times_by_ride",
    "ride_id string, ride_name string, park_name string, total_snapshots bigint, "
    "avg_wait_minutes double, max_wait_minutes int, min_wait_minutes int, "
    "very_long_wait_count bigint",
)
WEATHER_MART = Table(
    "mart_weather_vs_wait_times",
    "wait_hour timestamp, park_name string, avg_wait_minutes double, max_wait_minutes int, "
    "rides_tracked bigint, temperature_f double, humidity_pct int, precipitation_mm double, "
    "weather_condition string, temp_category string, wind_speed_kmh double",
)
MARTS = (PARK_MART, RIDE_MART, WEATHER_MART)

# Variants that are built on demand and stored alongside the hourly job's marts.
FULL_PARK_MART = replace(PARK_MART, name="park_mart_full_history")
FULL_RIDE_MART = replace(RIDE_MART, name="ride_mart_full_history")
HOURLY_WEATHER_MART = replace(WEATHER_MART, name="weather_mart_one_per_hour")

# Marts are sorted on read: the first key descending, then the others ascending, with nulls last.
MART_SORT_KEYS = {
    PARK_MART: ("hour_collected", "park_name"),
    RIDE_MART: ("avg_wait_minutes", "ride_id", "ride_name", "park_name"),
    WEATHER_MART: ("wait_hour", "park_name"),
}


def get_sort_order(mart: Table) -> list[Column]:
    """Return the sort order to apply on read. Marts are stored unsorted to avoid a shuffle."""
    leading_key, *tiebreakers = MART_SORT_KEYS[mart]
    return [desc(leading_key), *map(asc_nulls_last, tiebreakers)]


def read_recent_waits(
    source: TableSource, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Read raw waits from ``as_of - lookback`` onward, pruning older date partitions."""
    return source.read_period(RAW_WAIT_TIMES, as_utc(as_of) - lookback)


def get_latest_wait_hour(source: TableSource, as_of: datetime) -> DataFrame:
    """Return the latest ``wait_hour`` with a posted wait, or an empty DataFrame if there is none.

    The scan starts one day before ``as_of``, and the lookback grows exponentially until a match.
    """
    end, earliest = None, as_utc(datetime.min)
    for start in [*(as_utc(as_of) - DAY * 8**step for step in range(4)), earliest]:
        waits = posted_waits(source.read_period(RAW_WAIT_TIMES, start, end))
        (seconds,) = waits.agg(F.max(unix_seconds(utc_hour()))).first()
        if seconds is not None:
            return source.spark.sql(
                f"VALUES timestamp_seconds({seconds}) AS newest(wait_hour)"
            )
        end = start
    return WEATHER_MART.empty(source.spark).select("wait_hour")


def build_park_mart(waits: DataFrame, parks: DataFrame) -> DataFrame:
    """Aggregate non-null waits by park name and UTC hour, regardless of ride status.

    ``rides_operating`` and ``rides_closed`` count rows, so a ride with two snapshots in an hour is
    counted twice; ``total_rides`` counts distinct rides.
    """
    return park_figures(prepare_park_mart_input(waits, parks))


def prepare_park_mart_input(waits: DataFrame, parks: DataFrame) -> DataFrame:
    """Filter to non-null waits and add the ``park_name`` and ``hour_collected`` grouping keys."""
    enriched = with_park_name(waits.filter(col("standby_wait").isNotNull()), parks)
    return enriched.withColumn("hour_collected", utc_hour())


def park_figures(named: DataFrame) -> DataFrame:
    """Aggregate the output of ``prepare_park_mart_input`` into the park mart."""
    hourly = named.groupBy("park_name", "hour_collected").agg(
        *wait_totals(),
        count_distinct("ride_id").alias("total_rides"),
        count_if(is_operating()).alias("rides_operating"),
        count_if(has_status("CLOSED")).alias("rides_closed"),
    )
    return hourly.select("*", mart_average()).select(*PARK_MART.columns)


def build_ride_mart(waits: DataFrame, parks: DataFrame) -> DataFrame:
    """Aggregate posted waits by ride id, name and park. A renamed ride has one row per name."""
    by_park_id = (
        posted_waits(waits)
        .groupBy("ride_id", "ride_name", "park_id")
        .agg(*wait_totals())
    )
    return (
        with_park_name(by_park_id, parks)
        .groupBy("ride_id", "ride_name", "park_name")
        .agg(*merged_wait_totals())
        .select("*", mart_average(), col("snapshots").alias("total_snapshots"))
        .select(*RIDE_MART.columns)
    )


def aggregate_hourly_park_waits(waits: DataFrame, parks: DataFrame) -> DataFrame:
    """Aggregate posted waits by UTC hour and park name for the weather marts."""
    return posted_figures(enrich_posted_waits(waits, parks))


def enrich_posted_waits(waits: DataFrame, parks: DataFrame) -> DataFrame:
    """Filter to posted waits and add the ``park_name`` and ``wait_hour`` grouping keys."""
    return with_park_name(posted_waits(waits), parks).withColumn(
        "wait_hour", utc_hour()
    )


def posted_figures(named: DataFrame) -> DataFrame:
    """Aggregate the output of ``enrich_posted_waits`` by hour and park name."""
    return (
        named.groupBy("wait_hour", "park_name")
        .agg(*wait_totals(), count_distinct("ride_id").alias("rides_tracked"))
        .select(
            "wait_hour",
            "park_name",
            mart_average(),
            "max_wait_minutes",
            "rides_tracked",
        )
    )


def weather_mart(
    waits: DataFrame, weather: DataFrame, parks: DataFrame, one_per_hour: bool = False
) -> DataFrame:
    """Join hourly park waits with weather. Hours without a reading have null weather columns.

    Each park-hour has one row per weather reading in that hour. With ``one_per_hour``, only the
    latest reading is joined.
    """
    return beside_weather(
        aggregate_hourly_park_waits(waits, parks), weather, one_per_hour
    )


def beside_weather(
    hourly: DataFrame, weather: DataFrame, one_per_hour: bool = False
) -> DataFrame:
    """Left join the output of ``aggregate_hourly_park_waits`` with weather to build the mart."""
    readings = (
        get_latest_hourly_weather(weather)
        if one_per_hour
        else weather.withColumn("wait_hour", utc_hour())
    )
    return with_weather(hourly, STG_WEATHER.derive(readings), "left").select(
        *WEATHER_MART.columns
    )
