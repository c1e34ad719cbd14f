"""Dashboard queries that run against the archive or warehouse in ``data_dir``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridetide.dashboard import explore, panels
from ridetide.dashboard.refresh import read_panel, refresh_dashboard
from ridetide.defaults import (
    HISTORY_END,
    HOME_PARK,
    HOME_PARKS,
    WEEKEND_END,
    WEEKEND_START,
)
from ridetide.models.build import build_marts
from ridetide.models.marts import (
    get_latest_wait_hour,
    build_park_mart,
    read_recent_waits,
    build_ride_mart,
    weather_mart,
)
from ridetide.sources.archive import open_tables, read_tables
from ridetide.sources.tables import PARKS, RAW_WAIT_TIMES, RAW_WEATHER, RIDE_LOCATIONS
from ridetide.sources.warehouse import Warehouse


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = HISTORY_END,
    home_parks: Sequence[str] = HOME_PARKS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Materialize the marts, refresh the full dashboard from them and return its eight tiles."""
    source = open_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    build_marts(source, warehouse, clock)
    refresh_dashboard(warehouse, source.read(RAW_WEATHER), home_parks)
    return read_panel(warehouse, "tiles")


def dashboard_kpis(
    spark: SparkSession, data_dir: str, clock: datetime = HISTORY_END
) -> DataFrame:
    """Compute the four KPIs for the trailing 24 hours."""
    return panels.compute_kpis(
        build_park_mart(*_read_recent_waits_and_parks(spark, data_dir, clock))
    )


def park_wait_summary(
    spark: SparkSession, data_dir: str, clock: datetime = HISTORY_END
) -> DataFrame:
    """Rank parks by average wait over the trailing 24 hours."""
    return panels.park_ranking(
        build_park_mart(*_read_recent_waits_and_parks(spark, data_dir, clock))
    )


def top_busiest_rides(
    spark: SparkSession, data_dir: str, clock: datetime = HISTORY_END
) -> DataFrame:
    """Return the ten rides with the highest average wait over the trailing 24 hours."""
    return panels.busiest_rides(
        build_ride_mart(*_read_recent_waits_and_parks(spark, data_dir, clock))
    )


def park_hour_pivot(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = HISTORY_END,
    home_parks: Sequence[str] = HOME_PARKS,
) -> DataFrame:
    """Pivot hourly average waits for the trailing 24 hours to one column per selected park."""
    source = open_tables(spark, data_dir)
    park_keys = explore.lookup_park_keys(source, *home_parks)
    mart = build_park_mart(
        park_keys.inside(read_recent_waits(source, clock)), park_keys.table
    )
    return panels.waits_by_hour(mart, home_parks)


def current_conditions(
    spark: SparkSession, data_dir: str, clock: datetime = HISTORY_END
) -> DataFrame:
    """Return the weather for the latest hour in which any ride posted a wait.

    ``clock`` is only a hint for which time range to scan first.
    """
    (weather,) = read_tables(spark, data_dir, RAW_WEATHER)
    return panels.get_current_conditions(
        get_latest_wait_hour(open_tables(spark, data_dir), clock), weather
    )


def park_temperature_series(
    spark: SparkSession, data_dir: str, park_name: str = HOME_PARK
) -> DataFrame:
    """Return a time series of temperature and average wait for one park."""
    source = open_tables(spark, data_dir)
    park_keys = explore.lookup_park_keys(source, park_name)
    mart = weather_mart(
        park_keys.inside(source.read(RAW_WAIT_TIMES)),
        source.read(RAW_WEATHER),
        park_keys.table,
    )
    return panels.temperature_series(mart, park_name)


def park_range_drilldown(
    spark: SparkSession,
    data_dir: str,
    park_name: str = HOME_PARK,
    start: datetime = WEEKEND_START,
    end: datetime = WEEKEND_END,
) -> DataFrame:
    """Compute per-ride metrics for one park over the given time range."""
    return explore.compute_park_drilldown(
        open_tables(spark, data_dir), park_name, start, end
    )


def wait_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's wait category distribution, used to color-code the ride table."""
    return explore.compute_category_distribution(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES)
    )


def wait_map(
    spark: SparkSession, data_dir: str, clock: datetime = HISTORY_END
) -> DataFrame:
    """Aggregate waits for the trailing 24 hours by map grid cell."""
    waits = read_recent_waits(open_tables(spark, data_dir), clock)
    return explore.wait_map(waits, *read_tables(spark, data_dir, RIDE_LOCATIONS))


def _read_recent_waits_and_parks(
    spark: SparkSession, data_dir: str, clock: datetime
) -> tuple[DataFrame, DataFrame]:
    source = open_tables(spark, data_dir)
    return read_recent_waits(source, clock), source.read(PARKS)
