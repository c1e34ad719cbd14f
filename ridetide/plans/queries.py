"""Run the pipeline's jobs end to end against an archive folder.

Each query stages archived documents or history in temporary folders, runs the same job that a
scheduler would, and returns the job's stored output.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ridetide.defaults import HISTORY_END, LANDING_END, LANDING_EVENING, LANDING_MIDDAY
from ridetide.functions.clock import timestamp_literal, is_within
from ridetide.models.build import build_marts, read_sorted_mart
from ridetide.models.marts import PARK_MART, RIDE_MART, WEATHER_MART
from ridetide.plans import (
    accuracy,
    directory,
    drill,
    exports,
    incremental,
    loads,
    setup,
)
from ridetide.plans.compaction import compact_raw_tables, compute_daily_park_totals
from ridetide.plans.hourly import run_hourly
from ridetide.session import run_concurrently
from ridetide.sources.archive import Archive, read_tables
from ridetide.sources.documents import parse_live, wait_rows
from ridetide.sources.landing import LIVE, SOURCES, WEATHER, Landing, Source
from ridetide.sources.tables import (
    LIVE_DOCUMENTS,
    PARKS,
    RAW_FORECAST,
    RAW_TABLES,
    RAW_WAIT_TIMES,
    RAW_WEATHER,
    Table,
)
from ridetide.sources.warehouse import Commit, Warehouse


def hourly_run(
    spark: SparkSession, data_dir: str, clock: datetime = LANDING_END
) -> DataFrame:
    """Import the history, run the hourly job, and return the resulting weather mart."""
    archive = Archive(spark, data_dir)
    landing = Landing.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        partial(setup.import_history, archive, warehouse),
        partial(_land_documents, archive, landing),
    )
    run_hourly(spark, landing.folder.location, warehouse.folder.location, clock)
    return read_sorted_mart(warehouse, WEATHER_MART)


def hourly_run_restart(
    spark: SparkSession, data_dir: str, second_run_from: datetime = LANDING_MIDDAY
) -> DataFrame:
    """Run two loads, fail the second partway, retry it, and return the control totals.

    A final load is a no-op. The totals match those of a single uninterrupted load.
    """
    archive = Archive(spark, data_dir)
    landing = Landing.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    is_early = col("landed_at") < timestamp_literal(second_run_from)
    _land_documents(archive, landing, where=is_early)
    loads.load_new_documents(landing, warehouse)
    _land_documents(archive, landing, where=~is_early)
    drill.simulate_partial_load(landing, warehouse)
    loads.load_new_documents(landing, warehouse)
    loads.load_new_documents(landing, warehouse)
    return loads.compute_control_totals(warehouse)


def ingest_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live documents, and return the wait rows appended: one per attraction."""
    return _load_documents(spark, data_dir, LIVE).written(RAW_WAIT_TIMES)


def ingest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live documents, and return the forecast rows appended: one per forecast item."""
    return _load_documents(spark, data_dir, LIVE).written(RAW_FORECAST)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather documents, and return the readings appended."""
    return _load_documents(spark, data_dir, WEATHER).written(RAW_WEATHER)


def manual_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sources without building models, and return the load counts per pull."""
    return loads.build_load_report(
        _load_documents(spark, data_dir, *SOURCES).written(loads.LOAD_LEDGER)
    )


def setup_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw history twice to exercise idempotency, and return the daily inventory."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    setup.import_history(archive, warehouse, RAW_TABLES)
    setup.import_history(archive, warehouse, RAW_TABLES)
    return setup.get_raw_inventory(warehouse)


def export_park_mart_csv(
    spark: SparkSession, data_dir: str, clock: datetime = HISTORY_END
) -> DataFrame:
    """Export the park mart as CSV, and return the records read back."""
    return _export_and_read_mart(spark, data_dir, PARK_MART, clock)


def export_ride_mart_csv(
    spark: SparkSession, data_dir: str, clock: datetime = HISTORY_END
) -> DataFrame:
    """Export the ride mart as CSV, and return the records read back."""
    return _export_and_read_mart(spark, data_dir, RIDE_MART, clock)


def incremental_park_mart(
    spark: SparkSession, data_dir: str, second_batch_from: datetime = LANDING_MIDDAY
) -> DataFrame:
    """Build the full-history park mart, apply the live documents in two batches, and return it."""
    waits, documents, parks = read_tables(
        spark, data_dir, RAW_WAIT_TIMES, LIVE_DOCUMENTS, PARKS
    )
    is_early = col("landed_at") < timestamp_literal(second_batch_from)
    batches = {
        "history": waits,
        "early": wait_rows(parse_live(documents.filter(is_early))),
        "late": wait_rows(parse_live(documents.filter(~is_early))),
    }
    warehouse = Warehouse.temporary(spark)
    for name, batch in batches.items():
        incremental.apply_batch(warehouse, name, batch, parks)
    return warehouse.read(incremental.PARK_HISTORY_MART)


def incremental_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = LANDING_MIDDAY,
    third_load_from: datetime = LANDING_EVENING,
) -> DataFrame:
    """Build the forecast accuracy mart, update it after each of three loads, and return it."""
    archive = Archive(spark, data_dir)
    landing = Landing.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    setup.import_history(archive, warehouse, [RAW_WAIT_TIMES, RAW_FORECAST])
    accuracy.update_accuracy(warehouse)
    for load_filter in _build_load_filters(second_load_from, third_load_from):
        _land_documents(archive, landing, [LIVE], load_filter)
        loads.load_new_documents(landing, warehouse, [LIVE])
        accuracy.update_accuracy(warehouse)
    return warehouse.read(accuracy.CURRENT_ACCURACY)


def compact_raw_files(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = LANDING_MIDDAY,
    third_load_from: datetime = LANDING_EVENING,
) -> DataFrame:
    """Import the history, run three loads, compact, load again, and return daily park totals."""
    archive = Archive(spark, data_dir)
    landing = Landing.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    setup.import_history(archive, warehouse, RAW_TABLES)
    for load_filter in _build_load_filters(second_load_from, third_load_from):
        _land_documents(archive, landing, where=load_filter)
        loads.load_new_documents(landing, warehouse)
    compact_raw_tables(warehouse)
    loads.load_new_documents(landing, warehouse)
    return compute_daily_park_totals(warehouse)


def onboard_unlisted_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unlisted parks from the documents to the directory, and return its coverage report."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    setup.import_history(archive, warehouse, [PARKS])
    new_parks = directory.onboard_parks(warehouse, archive.read(LIVE_DOCUMENTS))
    return directory.compute_directory_coverage(
        warehouse.read(PARKS), new_parks, archive.read(RAW_WAIT_TIMES)
    )


def _build_load_filters(
    second_load_from: datetime, third_load_from: datetime
) -> list[Column]:
    return [
        col("landed_at") < timestamp_literal(second_load_from),
        is_within("landed_at", second_load_from, third_load_from),
        is_within("landed_at", third_load_from),
    ]


def _land_documents(
    archive: Archive,
    landing: Landing,
    sources: Sequence[Source] = SOURCES,
    where: Column | str = "true",
) -> None:
    batches = {
        source: archive.read(source.documents).filter(where) for source in sources
    }
    run_concurrently(
        archive.spark, *[partial(landing.land, *item) for item in batches.items()]
    )


def _load_documents(spark: SparkSession, data_dir: str, *sources: Source) -> Commit:
    landing = Landing.temporary(spark)
    _land_documents(Archive(spark, data_dir), landing, sources)
    return loads.load_new_documents(landing, Warehouse.temporary(spark), sources)


def _export_and_read_mart(
    spark: SparkSession, data_dir: str, mart: Table, clock: datetime
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    build_marts(Archive(spark, data_dir), warehouse, clock, only=(mart,))
    exports.export_mart(warehouse, mart)
    return exports.read_export(warehouse, mart)
