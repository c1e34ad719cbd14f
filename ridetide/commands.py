"""Warehouse operations for manual or scheduled runs, each exposed as a ``ridetide`` subcommand.

Each command returns a summary report, such as row counts. If it contains ``"passed": False``, the
process exits with a non-zero code so that a scheduler can alert on it.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from ridetide.dashboard.refresh import read_panel, refresh_dashboard
from ridetide.defaults import HOME_PARKS
from ridetide.models.build import build_models
from ridetide.models.marts import MARTS
from ridetide.plans import compaction, directory, exports, loads
from ridetide.plans.accuracy import CURRENT_ACCURACY, FINAL_PREDICTIONS
from ridetide.plans.hourly import FailedPullError, run_hourly
from ridetide.plans.setup import BASE_TABLES, create_missing_tables, import_history
from ridetide.quality.checks import run_quality_tests
from ridetide.quality.feeds import check_freshness
from ridetide.quality.runs import PULL_ALERTS, RUN_OUTCOMES
from ridetide.sources import polling
from ridetide.sources.archive import Archive
from ridetide.sources.csv_files import read_csv
from ridetide.sources.landing import LIVE, SOURCES, Landing
from ridetide.sources.tables import PARKS, RAW_WAIT_TIMES, RAW_WEATHER, RIDE_LOCATIONS
from ridetide.sources.warehouse import Warehouse
from ridetide.streaming.live import create_live_job


def setup(
    spark: SparkSession,
    warehouse_dir: str,
    history_dir: str | None = None,
    parks_csv: str | None = None,
    locations_csv: str | None = None,
) -> dict:
    """Create the raw tables and import history, parks and ride locations. Idempotent."""
    warehouse = Warehouse(spark, warehouse_dir)
    report = {}
    if history_dir:
        report |= import_history(Archive(spark, history_dir), warehouse, BASE_TABLES)
    if parks_csv:
        report["added_parks"] = directory.add_parks(
            warehouse, read_csv(spark, parks_csv, PARKS)
        )
    if locations_csv:
        locations = warehouse.store(
            RIDE_LOCATIONS, read_csv(spark, locations_csv, RIDE_LOCATIONS)
        )
        report[RIDE_LOCATIONS.name] = locations.count()
    create_missing_tables(warehouse)
    return report


def poll(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    live_url: str,
    weather_url: str,
    latitude: float,
    longitude: float,
    parks_per_task: int = polling.PollingConfig.parks_per_task,
) -> dict:
    """Poll the APIs for all listed parks and regional weather, and write to the landing zone.

    Fails if no park responds or if the weather API does not respond.
    """
    regional_weather_url = polling.weather_url(weather_url, latitude, longitude)
    config = polling.PollingConfig(
        live_url, regional_weather_url, parks_per_task=parks_per_task
    )
    parks = Warehouse(spark, warehouse_dir).read(PARKS)
    responses = polling.poll(parks, config, Landing(spark, landing_dir), _utc_now())
    summary = responses.selectExpr(
        f"count(DISTINCT source) FILTER (WHERE body_length > 0) = {len(SOURCES)} AS passed",
        "count(*) AS requests",
        "count(body_length) AS answers",
    )
    return summary.first().asDict()


def load(spark: SparkSession, landing_dir: str, warehouse_dir: str) -> dict:
    """Load the newly landed documents into the raw tables, without building models."""
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return loads.load_new_documents(landing, warehouse).row_counts


def build(
    spark: SparkSession,
    warehouse_dir: str,
    clock: datetime | None = None,
    database: str | None = None,
) -> dict:
    """Publish the staging views and rebuild the marts as of ``clock`` (default: now)."""
    warehouse = Warehouse(spark, warehouse_dir)
    create_missing_tables(warehouse)
    return build_models(warehouse, warehouse, clock or _utc_now(), database)


def hourly(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    clock: datetime | None = None,
    database: str | None = None,
) -> dict:
    """Load newly landed documents and, if both sources responded this hour, update all models.

    Fails if either source returned no usable response. To backfill, use ``load`` and ``build``.
    """
    try:
        return run_hourly(
            spark, landing_dir, warehouse_dir, clock, database, scheduled=True
        )
    except FailedPullError as exc:
        return {"passed": False, "failed_pulls": str(exc)}


def stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    job: str = "ingest",
    every: str | None = None,
) -> dict:
    """Run a streaming job on documents as they arrive in the landing zone.

    ``every`` is the trigger interval, e.g. "1 minute". If omitted, the job stops once caught up.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    query = create_live_job(job, Landing(spark, landing_dir), warehouse).start(
        warehouse, every
    )
    query.awaitTermination()
    return {
        "batches": sum(
            progress["numInputRows"] > 0 for progress in query.recentProgress
        )
    }


def onboard(spark: SparkSession, landing_dir: str, warehouse_dir: str) -> dict:
    """Add new parks found in the landed documents to the park directory."""
    documents = Landing(spark, landing_dir).read(LIVE)
    added_parks = directory.onboard_parks(Warehouse(spark, warehouse_dir), documents)
    return {"added_parks": added_parks.count()}


def export(spark: SparkSession, warehouse_dir: str) -> dict:
    """Export the park and ride marts to CSV, replacing previous exports."""
    warehouse = Warehouse(spark, warehouse_dir)
    return {
        mart.name: exports.export_mart(warehouse, mart)
        for mart in exports.EXPORTED_MARTS
    }


def dashboard(
    spark: SparkSession, warehouse_dir: str, home_parks: Sequence[str] = HOME_PARKS
) -> dict:
    """Refresh the dashboard's materialized tiles and panels from the marts."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_dashboard(warehouse, warehouse.read(RAW_WEATHER), home_parks)
    return dict(read_panel(warehouse, "tiles").collect())


def check(
    spark: SparkSession, warehouse_dir: str, clock: datetime | None = None
) -> dict:
    """Run the data quality tests, store the failing rows and check feed freshness.

    Fails if any test fails, any feed is stale or a source has no fresh feeds.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    results = run_quality_tests(warehouse, warehouse).results.collect()
    failure_counts = {
        f"{test.table_name}.{test.test_name}": test.failing_rows for test in results
    }
    freshness = check_freshness(
        *warehouse.read_together(RAW_WAIT_TIMES, RAW_WEATHER, PARKS),
        clock or _utc_now(),
    )
    outage_counts = freshness.selectExpr(
        "count_if(state = 'STALE') AS stale_feeds",
        f"{len(SOURCES)} - count(DISTINCT source) FILTER (WHERE state = 'FRESH') AS dead_sources",
    )
    failure_counts |= outage_counts.first().asDict()
    return {"passed": not any(failure_counts.values()), **failure_counts}


def compact(spark: SparkSession, warehouse_dir: str) -> dict:
    """Compact small files in the raw tables and report per-table file counts before and after."""
    return compaction.compact_raw_tables(Warehouse(spark, warehouse_dir))


def obsolete(spark: SparkSession, warehouse_dir: str) -> dict:
    """List obsolete raw table and mart folders that can be deleted once active readers finish."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = (
        *BASE_TABLES,
        *MARTS,
        CURRENT_ACCURACY,
        FINAL_PREDICTIONS,
        RUN_OUTCOMES,
        PULL_ALERTS,
    )
    return {table.name: warehouse.obsolete_folders(table) for table in tables}


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)
