"""Streaming ingestion: load documents into the raw tables and deduplicate snapshots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from ridetide.functions.measures import total
from ridetide.operators.grains import SNAPSHOT_KEY, repartition_by_day_and_ride
from ridetide.operators.joins import union_by_name
from ridetide.plans.loads import filter_unloaded, write_documents
from ridetide.sources.landing import Source
from ridetide.sources.periods import Hours
from ridetide.sources.tables import RAW_FORECAST, RAW_WAIT_TIMES, Table
from ridetide.sources.warehouse import Commit, Warehouse
from ridetide.streaming.job import StreamJob

DISTINCT_SNAPSHOTS = Table(
    "distinct_snapshots",
    RAW_WAIT_TIMES.schema,
    dated_by="collected_at",
    append_only=True,
    grouped_by_day=True,
)


def ingest_job(streams: Mapping[Source, DataFrame]) -> StreamJob:
    """Build the job that loads streams of landed documents.

    It shares the hourly batch load's ledger, so it can take over from that load. All sources run
    in one query so that the ledger and the quarantine have a single writer.
    """

    def load_batch(commit: Commit, batch_df: DataFrame) -> None:
        new_df = filter_unloaded(batch_df, commit)
        write_documents(
            commit, {s: new_df.filter(col("source") == s.name) for s in streams}
        )

    tagged_streams = (
        df.withColumn("source", lit(source.name)) for source, df in streams.items()
    )
    name = "_".join(["ingest", *(source.name for source in streams)])
    return StreamJob(
        name, union_by_name(tagged_streams), load_batch, ignores_repeats=True
    )


def compute_pull_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate the raw wait and forecast tables for each park and pull that has wait rows."""
    waits, forecasts = warehouse.read_together(RAW_WAIT_TIMES, RAW_FORECAST)
    group_keys = ["park_id", "collected_at"]
    dfs = [
        waits.selectExpr(
            *group_keys, "1 AS wait_rows", "standby_wait AS wait_sum", "ride_id"
        ),
        forecasts.selectExpr(
            *group_keys, "1 AS forecast_rows", "wait_time AS forecast_sum"
        ),
    ]
    return (
        union_by_name(dfs)
        .groupBy(*group_keys)
        .agg(
            total("wait_rows"),
            total("forecast_rows"),
            count_distinct("ride_id").alias("rides"),
            total("wait_sum"),
            total("forecast_sum"),
        )
        .filter(col("wait_rows") > 0)
    )


def dedupe_job(waits: DataFrame) -> StreamJob:
    """Build the job that deduplicates snapshot rows, no matter how late a duplicate arrives.

    Duplicates share a timestamp, so each batch is compared only with stored rows for the same hours.
    Output is sorted by ride for better compression.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(df.drop("is_stored").columns)
        return grouped.agg(F.max("is_stored").alias("is_stored"))

    def append_new_snapshots(commit: Commit, batch_df: DataFrame) -> None:
        existing_df = Hours.of(batch_df).read(commit, DISTINCT_SNAPSHOTS)
        combined_df = union_by_name(
            [batch_df, existing_df.withColumn("is_stored", lit(True))]
        )
        new_df = deduplicate(
            repartition_by_day_and_ride(combined_df, deduplicate)
        ).filter("is_stored IS NULL")
        commit.write(DISTINCT_SNAPSHOTS, new_df.sortWithinPartitions(*SNAPSHOT_KEY))

    snapshots_df = DISTINCT_SNAPSHOTS.conform(waits)
    return StreamJob(
        "dedupe_snapshots", snapshots_df, append_new_snapshots, ignores_repeats=True
    )
