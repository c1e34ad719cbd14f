"""Data quality jobs that read from the archive or warehouse in ``data_dir``.

Output tables are written to ``warehouse_dir``, or to a temporary warehouse if it is not set.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridetide.defaults import HISTORY_END
from ridetide.models.build import build_marts
from ridetide.models.marts import PARK_MART, RIDE_MART
from ridetide.quality import checks, cleaning, deliveries, feeds, runs
from ridetide.quality.reconciliation import reconcile_marts
from ridetide.sources.archive import open_tables, read_tables
from ridetide.sources.landing import SOURCES
from ridetide.sources.tables import (
    LIVE_DOCUMENTS,
    PARKS,
    RAW_FORECAST,
    RAW_WAIT_TIMES,
    RAW_WEATHER,
)
from ridetide.sources.warehouse import Warehouse


def quality_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run quality tests on the raw tables, write failing rows and return each test's result."""
    raw_tables = open_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    return checks.run_quality_tests(raw_tables, warehouse).results


def dedupe_snapshots(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate wait snapshots by ride and pull, then write and return the result."""
    (waits,) = read_tables(spark, data_dir, RAW_WAIT_TIMES)
    return cleaning.write_clean_snapshots(Warehouse.at(spark, warehouse_dir), waits)


def compact_forecast_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the forecast history with one row per revision."""
    revisions = cleaning.forecast_revisions(*read_tables(spark, data_dir, RAW_FORECAST))
    return Warehouse.at(spark, warehouse_dir).store(
        cleaning.FORECAST_REVISIONS, revisions
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of hours with no data from a park's feed or the weather feed."""
    return feeds.collection_gaps(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_WEATHER)
    )


def source_freshness(
    spark: SparkSession, data_dir: str, clock: datetime = HISTORY_END
) -> DataFrame:
    """Report each feed's freshness as of ``clock``, including known parks with no data."""
    tables = read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_WEATHER, PARKS)
    return feeds.check_freshness(*tables, clock)


def failed_pull_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each hourly run's outcome, and an alert for each source with no valid response."""
    parks, *documents = read_tables(
        spark, data_dir, PARKS, *[s.documents for s in SOURCES]
    )
    return runs.judge_runs(
        Warehouse.at(spark, warehouse_dir), dict(zip(SOURCES, documents)), parks
    )


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document landing delays per park, to help choose a grace period."""
    return deliveries.compute_landing_delays(
        *read_tables(spark, data_dir, LIVE_DOCUMENTS)
    )


def document_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each park redelivers a snapshot, and whether its content changed."""
    return deliveries.count_corrections(*read_tables(spark, data_dir, LIVE_DOCUMENTS))


def partial_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find park pulls that were loaded into only one of the wait and forecast tables."""
    return feeds.find_partial_loads(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_FORECAST)
    )


def stuck_wait_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that posted the same wait time for a day or more."""
    return feeds.stuck_wait_feeds(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def mart_reconciliation(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = HISTORY_END,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build both trailing-day marts and reconcile them against each park's raw row counts."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    raw_tables = read_tables(spark, data_dir, RAW_WAIT_TIMES, PARKS)
    build_marts(
        open_tables(spark, data_dir), warehouse, clock, only=(PARK_MART, RIDE_MART)
    )
    return reconcile_marts(
        *raw_tables, *warehouse.read_together(PARK_MART, RIDE_MART), clock
    )
