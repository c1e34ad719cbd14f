"""The hourly job: load new documents, validate the run, then refresh the models."""

import logging
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from ridetide.functions.clock import HOUR, as_utc, is_within
from ridetide.models.build import build_models
from ridetide.plans.accuracy import update_accuracy
from ridetide.plans.loads import load_new_documents, read_loaded_documents
from ridetide.plans.setup import create_missing_tables
from ridetide.quality.quarantine import REJECTED_DOCUMENTS
from ridetide.quality.runs import judge_runs
from ridetide.sources.landing import SOURCES, Landing
from ridetide.sources.tables import PARKS, RAW_TABLES
from ridetide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class FailedPullError(RuntimeError):
    """Raised when a source returned no usable response in the run's hour."""


def run_hourly(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    clock: datetime | None = None,
    database: str | None = None,
    scheduled: bool = False,
) -> dict[str, int]:
    """Load new live and weather documents and, only if that succeeds, rebuild all models.

    ``clock`` is the end of the marts' trailing 24-hour window and defaults to now. ``database`` is
    where the models are persistently registered. Returns the number of rows inserted into each raw
    table and the quarantine, and the row count of each rebuilt mart. Safe to rerun after a failure.

    Unlike a backfill, a ``scheduled`` run requires a usable response from each source in the hour
    containing ``clock``. If one is missing, the run keeps the loaded data, stores an alert, leaves
    the marts unchanged and raises ``FailedPullError``. Otherwise it also updates the forecast
    accuracy mart with all rows loaded since that mart's last update.
    """
    clock = clock or datetime.now(timezone.utc)
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    commit = load_new_documents(landing, warehouse)
    inserted_counts = {
        t.name: commit.row_counts.get(t.name, 0)
        for t in (*RAW_TABLES, REJECTED_DOCUMENTS)
    }
    create_missing_tables(warehouse)
    if scheduled:
        _require_successful_pulls(landing, warehouse, clock)
        update_accuracy(warehouse)
    mart_counts = build_models(warehouse, warehouse, clock, database, carry_over=True)
    log.info("built marts: %s", mart_counts)
    return inserted_counts | mart_counts


def _require_successful_pulls(
    landing: Landing, warehouse: Warehouse, clock: datetime
) -> None:
    hour = as_utc(clock).replace(minute=0, second=0, microsecond=0)
    pull_filter = is_within("collected_at", hour, hour + HOUR)
    documents = {
        source: read_loaded_documents(landing, warehouse, source, pull_filter)
        for source in SOURCES
    }
    outcomes = judge_runs(warehouse, documents, warehouse.read(PARKS), only=hour)
    if failures := sorted(
        outcomes.filter("outcome != 'OK'").select("source", "outcome").collect()
    ):
        raise FailedPullError(
            ", ".join(f"{source}: {outcome}" for source, outcome in failures)
        )
