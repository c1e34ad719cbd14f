"""Entry points for the staging views and marts over the archive or warehouse in ``data_dir``.

Marts are written to ``warehouse_dir``, or to a temporary warehouse if it is not set.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridetide.defaults import HISTORY_END
from ridetide.models import build, marts
from ridetide.models.marts import PARK_MART, RIDE_MART, WEATHER_MART
from ridetide.models.staging import (
    STG_FORECAST,
    STG_WAIT_TIMES,
    STG_WEATHER,
    StagingView,
)
from ridetide.sources.archive import open_tables, read_tables
from ridetide.sources.tables import PARKS, RAW_WAIT_TIMES, RAW_WEATHER, Table
from ridetide.sources.warehouse import Warehouse


def stg_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of wait snapshots with their park name and wait category."""
    return _publish_and_read_view(spark, data_dir, STG_WAIT_TIMES)


def stg_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of forecasts with their park name, hour and local weekday."""
    return _publish_and_read_view(spark, data_dir, STG_FORECAST)


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of weather readings with their hour, condition and temperature category."""
    return _publish_and_read_view(spark, data_dir, STG_WEATHER)


def mart_wait_times_by_park(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = HISTORY_END,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write and return wait metrics by park and hour for the trailing 24 hours."""
    return _build_and_read_mart(
        data_dir, Warehouse.at(spark, warehouse_dir), PARK_MART, as_of
    )


def mart_wait_times_by_ride(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = HISTORY_END,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write and return wait metrics by ride for the trailing 24 hours."""
    return _build_and_read_mart(
        data_dir, Warehouse.at(spark, warehouse_dir), RIDE_MART, as_of
    )


def mart_weather_vs_wait_times(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return hourly park waits joined with every weather reading in the same hour."""
    mart = marts.weather_mart(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_WEATHER, PARKS)
    )
    stored_mart = Warehouse.at(spark, warehouse_dir).store(WEATHER_MART, mart)
    return stored_mart.orderBy(*marts.get_sort_order(WEATHER_MART))


def weather_mart_one_per_hour(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return hourly park waits joined with the latest weather reading in each hour."""
    tables = read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_WEATHER, PARKS)
    mart = marts.weather_mart(*tables, one_per_hour=True)
    return Warehouse.at(spark, warehouse_dir).store(marts.HOURLY_WEATHER_MART, mart)


def park_mart_full_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return wait metrics by park and hour for the full history."""
    mart = marts.build_park_mart(*read_tables(spark, data_dir, RAW_WAIT_TIMES, PARKS))
    return Warehouse.at(spark, warehouse_dir).store(marts.FULL_PARK_MART, mart)


def ride_mart_full_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return wait metrics by ride for the full history."""
    mart = marts.build_ride_mart(*read_tables(spark, data_dir, RAW_WAIT_TIMES, PARKS))
    return Warehouse.at(spark, warehouse_dir).store(marts.FULL_RIDE_MART, mart)


def build_models(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = HISTORY_END,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build all six models with the same ``as_of`` time and list them with their row counts."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    build.build_models(open_tables(spark, data_dir), warehouse, as_of)
    return build.get_model_inventory(warehouse)


def _publish_and_read_view(
    spark: SparkSession, data_dir: str, view: StagingView
) -> DataFrame:
    view.publish(open_tables(spark, data_dir))
    return spark.table(view.name).drop("utc_date")


def _build_and_read_mart(
    data_dir: str, warehouse: Warehouse, mart: Table, as_of: datetime
) -> DataFrame:
    build.build_marts(
        open_tables(warehouse.spark, data_dir), warehouse, as_of, only=(mart,)
    )
    return build.read_sorted_mart(warehouse, mart)
