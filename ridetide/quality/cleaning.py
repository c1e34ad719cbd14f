"""Build deduplicated snapshots and forecast revision history without modifying the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ridetide.operators.grains import deduplicate_snapshots_by_order
from ridetide.operators.timeline import find_value_runs
from ridetide.sources.tables import RAW_WAIT_TIMES, Table
from ridetide.sources.warehouse import Warehouse

CLEAN_SNAPSHOTS = Table(
    "clean_snapshots",
    f"{RAW_WAIT_TIMES.schema}, copies bigint",
    dated_by="collected_at",
    grouped_by_day=True,
)
SNAPSHOTS_WITHOUT_RIDE = Table("snapshots_without_ride", RAW_WAIT_TIMES.schema)
FORECAST_REVISIONS = Table(
    "forecast_revisions",
    "ride_id string, forecasted_time timestamp, revision int, wait_time int, percentage double, "
    "first_collected_at timestamp, last_collected_at timestamp, pulls bigint, wait_change bigint",
)


def deduplicate_snapshots(waits: DataFrame) -> DataFrame:
    """Keep one whole row per ride and pull, with the original row count in ``copies``."""
    return deduplicate_snapshots_by_order(waits).select(*CLEAN_SNAPSHOTS.columns)


def write_clean_snapshots(warehouse: Warehouse, waits: DataFrame) -> DataFrame:
    """Write and return deduplicated snapshots, storing rows with a null ``ride_id`` separately."""
    with warehouse.commit("clean_snapshots") as commit:
        commit.write_all(
            {
                CLEAN_SNAPSHOTS: deduplicate_snapshots(waits),
                SNAPSHOTS_WITHOUT_RIDE: waits.filter(col("ride_id").isNull()),
            }
        )
    return warehouse.read(CLEAN_SNAPSHOTS)


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Collapse consecutive identical forecasts for a ride and target time into one revision."""
    key_cols = ["ride_id", "forecasted_time"]
    max_forecast = F.max(struct("wait_time", "percentage"))
    wait_change = col("value.wait_time").cast("long") - col("previous_value.wait_time")
    return find_value_runs(
        forecasts.dropna(subset=key_cols), key_cols, max_forecast
    ).select(
        *key_cols,
        col("run").alias("revision"),
        "value.*",
        col("first_at").alias("first_collected_at"),
        col("last_at").alias("last_collected_at"),
        "pulls",
        wait_change.alias("wait_change"),
    )
