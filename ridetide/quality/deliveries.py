"""Source delivery metrics: landing delays and corrections in redelivered documents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    struct,
    when,
)

from ridetide.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    minutes_between,
)
from ridetide.operators.grains import SNAPSHOT_KEY, filter_with_ride_id
from ridetide.sources.documents import parse_live, snapshots

DELAY_BOUNDS = (5 * MINUTE, HOUR, 6 * HOUR, DAY, 7 * DAY)


def compute_landing_delays(
    documents: DataFrame, bounds: tuple[timedelta, ...] = DELAY_BOUNDS
) -> DataFrame:
    """Bucket each park's documents by landing delay, using ascending, inclusive upper ``bounds``.

    ``within_minutes`` is null beyond the last bound. ``share_landed`` is the cumulative fraction of
    the park's documents available to a job that waits that long.
    """
    time_cols = "collected_at", "landed_at"
    delay = micros_between(*time_cols)
    bucket = coalesce(
        *[when(delay <= to_micros(bound), bound // MINUTE) for bound in bounds]
    )
    histogram = documents.groupBy("park_id", bucket.alias("within_minutes")).agg(
        count("*").alias("documents"),
        F.max(minutes_between(*time_cols)).alias("longest_minutes"),
    )
    park_window = Window.partitionBy("park_id")
    document_count = F.sum("documents")
    cumulative_window = park_window.orderBy(asc_nulls_last("within_minutes"))
    return histogram.withColumn(
        "share_landed",
        document_count.over(cumulative_window) / document_count.over(park_window),
    )


def count_corrections(documents: DataFrame) -> DataFrame:
    """Count total, redelivered and corrected snapshots per park.

    A snapshot is corrected if its status or wait differs between its first and last delivery. The
    marts count every delivery, so prefer the keyed snapshot table for parks with many corrections.
    As in that table, the last entry is used when a document lists a ride more than once.
    """

    def build_version(entry_order: Column) -> Column:
        return struct("landed_at", "document_id", entry_order, "status", "standby_wait")

    position = col("entry_position")
    first, last = col("first"), col("last")
    is_resent = first["document_id"] != last["document_id"]
    has_new_status = is_resent & ~first["status"].eqNullSafe(last["status"])
    has_new_wait = is_resent & ~first["standby_wait"].eqNullSafe(last["standby_wait"])
    abs_wait_change = F.abs(last["standby_wait"].cast("long") - first["standby_wait"])
    return (
        filter_with_ride_id(snapshots(parse_live(documents)))
        .groupBy("park_id", *SNAPSHOT_KEY)
        .agg(
            F.min(build_version(-position)).alias("first"),
            F.max(build_version(position)).alias("last"),
        )
        .groupBy("park_id")
        .agg(
            count("*").alias("snapshots"),
            count_if(is_resent).alias("resent"),
            count_if(has_new_status).alias("status_corrections"),
            count_if(has_new_wait).alias("wait_corrections"),
            avg(when(has_new_wait, abs_wait_change)).alias("avg_correction_minutes"),
        )
    )
