"""Finalize and publish each park's hourly wait metrics after a grace period.

A document is late if and only if it landed at or after the end of its hour's grace period. Late
documents are stored in full for backfill and never change the published metrics.

The job tracks progress by the maximum ``landed_at`` seen so far, so live runs and replays behave
the same. A poll timestamps each response on arrival, but its files become visible only when it
completes. An hour therefore closes only after every poll that could contain a response from its
grace period has also completed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from ridetide.functions.clock import HOUR, shifted, utc_hour
from ridetide.functions.measures import (
    mean_wait,
    merged_wait_totals,
    total,
    wait_totals,
)
from ridetide.operators.grains import posted_waits
from ridetide.operators.joins import union_by_name
from ridetide.session import cached
from ridetide.sources.documents import is_valid_document, parse_live, snapshots
from ridetide.sources.periods import Hours
from ridetide.sources.tables import LIVE_DOCUMENTS, Table
from ridetide.sources.warehouse import Commit, Warehouse
from ridetide.streaming.job import StreamJob

PARK_HOUR_KEY = ("park_id", "hour_collected")

_HOURLY_METRICS_SCHEMA = (
    "park_id string, hour_collected timestamp, closes_at timestamp, on_time_documents bigint, "
    "snapshots bigint, wait_sum bigint, max_wait_minutes int, min_wait_minutes int, "
    "very_long_wait_count bigint"
)
OPEN_HOURS = Table("open_hours", _HOURLY_METRICS_SCHEMA)
CLOSED_HOURS = Table(
    "closed_hours", _HOURLY_METRICS_SCHEMA, dated_by="hour_collected", append_only=True
)
LATE_DOCUMENTS = Table("late_documents", LIVE_DOCUMENTS.schema, append_only=True)
CLOSING_WATERMARK = Table("closing_clock", "landed_at timestamp")


def closed_hours_job(
    documents: DataFrame,
    grace_period: timedelta = HOUR,
    max_poll_duration: timedelta = HOUR,
) -> StreamJob:
    """Build the job that finalizes hourly metrics from live documents.

    Documents should be visible within ``max_poll_duration`` of their ``landed_at``. An on-time
    document that takes longer is not lost: a supplemental row is appended for its hour.
    """
    hour_columns = {
        "hour_collected": utc_hour(),
        "closes_at": shifted(utc_hour(), HOUR + grace_period),
    }

    def update_hours(commit: Commit, batch_df: DataFrame) -> None:
        with cached(batch_df) as parsed_df:
            _process_batch(commit, parsed_df, max_poll_duration)

    return StreamJob(
        "closed_hours", parse_live(documents).withColumns(hour_columns), update_hours
    )


def close_all_hours(warehouse: Warehouse) -> None:
    """Close all remaining open hours once the stream has permanently stopped."""
    with warehouse.commit("close_all_hours") as commit:
        commit.write_all(
            {
                CLOSED_HOURS: commit.read(OPEN_HOURS),
                OPEN_HOURS: OPEN_HOURS.empty(warehouse.spark),
            }
        )


def read_published_hours(warehouse: Warehouse) -> DataFrame:
    """Return wait metrics for each closed park-hour, with on-time and late document counts."""
    closed_df, late_df = warehouse.read_together(CLOSED_HOURS, LATE_DOCUMENTS)
    late_counts_df = late_df.select(
        "park_id", utc_hour().alias("hour_collected"), lit(1).alias("late_documents")
    )
    count_columns = ["on_time_documents", "late_documents"]
    return (
        union_by_name([closed_df, late_counts_df])
        .groupBy(*PARK_HOUR_KEY)
        .agg(*map(total, count_columns), *merged_wait_totals())
        .withColumn("avg_wait_minutes", mean_wait())
        .select(
            *PARK_HOUR_KEY,
            *count_columns,
            "snapshots",
            "avg_wait_minutes",
            "max_wait_minutes"
        )
    )


def restate_hours(warehouse: Warehouse) -> DataFrame:
    """Return the published and backfilled metrics for each park-hour with late documents.

    Only late documents are parsed and only their date partitions are read. Published rows are
    left unchanged.
    """
    late_df = warehouse.read(LATE_DOCUMENTS).withColumn("hour_collected", utc_hour())
    late_counts_df = late_df.select(*PARK_HOUR_KEY, lit(1).alias("late_documents"))
    late_totals_df = (
        posted_waits(snapshots(parse_live(late_df)))
        .groupBy(*PARK_HOUR_KEY)
        .agg(*wait_totals())
    )
    published_df = warehouse.read(CLOSED_HOURS, Hours.of(late_df).days).withColumns(
        {"published_snapshots": col("snapshots"), "published_avg_wait": mean_wait()}
    )
    count_columns = ["late_documents", "published_snapshots"]
    published_avg_wait = F.max("published_avg_wait").alias("published_avg_wait")
    restated_columns = [
        "snapshots",
        mean_wait().alias("avg_wait_minutes"),
        "max_wait_minutes",
    ]
    return (
        union_by_name([published_df, late_counts_df, late_totals_df])
        .groupBy(*PARK_HOUR_KEY)
        .agg(*map(total, count_columns), published_avg_wait, *merged_wait_totals())
        .filter(col("late_documents") > 0)
        .select(*PARK_HOUR_KEY, *count_columns, "published_avg_wait", *restated_columns)
    )


def _process_batch(
    commit: Commit, parsed_df: DataFrame, max_poll_duration: timedelta
) -> None:
    """Advance the watermark, merge documents into their open hours, and close the hours now due."""
    watermark_df = commit.read(CLOSING_WATERMARK)
    valid_df = parsed_df.filter(is_valid_document())
    landing_times_df = watermark_df.union(parsed_df.select("landed_at"))
    commit.write(
        CLOSING_WATERMARK, landing_times_df.agg(F.max("landed_at").alias("landed_at"))
    )
    is_late = _is_closed(col("landed_at"))
    is_closed = _is_closed(
        shifted(_watermark_literal(commit.read(CLOSING_WATERMARK)), -max_poll_duration)
    )
    metrics_df = _merge_hourly_metrics(
        commit.read(OPEN_HOURS), valid_df.filter(~is_late)
    )
    commit.write_all(
        {
            CLOSED_HOURS: metrics_df.filter(is_closed),
            OPEN_HOURS: metrics_df.filter(~is_closed),
            LATE_DOCUMENTS: valid_df.filter(is_late),
        }
    )


def _watermark_literal(watermark_df: DataFrame) -> Column:
    """Return the watermark as a timestamp literal, or null before the first document arrives."""
    (microseconds,) = watermark_df.select(unix_micros("landed_at")).first() or [None]
    return timestamp_micros(lit(microseconds).cast("long"))


def _is_closed(as_of: Column) -> Column:
    return col("closes_at") <= as_of


def _merge_hourly_metrics(open_hours_df: DataFrame, on_time_df: DataFrame) -> DataFrame:
    """Merge a batch of parsed documents into the metrics for the open hours."""
    group_keys = [*PARK_HOUR_KEY, "closes_at"]
    document_counts_df = on_time_df.select(
        *group_keys, lit(1).alias("on_time_documents")
    )
    wait_totals_df = (
        posted_waits(snapshots(on_time_df)).groupBy(*group_keys).agg(*wait_totals())
    )
    grouped = union_by_name(
        [open_hours_df, document_counts_df, wait_totals_df]
    ).groupBy(*group_keys)
    return grouped.agg(total("on_time_documents"), *merged_wait_totals())
