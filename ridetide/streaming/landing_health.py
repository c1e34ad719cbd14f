"""Monitor hourly landing zone health to detect a failing park feed before a mart goes stale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ridetide.functions.clock import minutes_between, utc_hour
from ridetide.functions.measures import total
from ridetide.operators.joins import union_by_name
from ridetide.session import cached
from ridetide.sources.documents import parse_live
from ridetide.sources.periods import Hours
from ridetide.sources.tables import Table
from ridetide.sources.warehouse import Commit
from ridetide.streaming.job import StreamJob

LANDING_HEALTH = Table(
    "landing_health",
    "park_id string, landing_hour timestamp, documents bigint, rejected_documents bigint, "
    "longest_delay_minutes double",
    dated_by="landing_hour",
)


def landing_health_job(documents: DataFrame) -> StreamJob:
    """Build the job that tracks document counts, rejections and max delay per park and landing hour.

    Each batch's totals are merged into the stored totals, so documents may arrive in any order.
    """

    def merge_batch(commit: Commit, batch_df: DataFrame) -> None:
        with cached(_aggregate_health_metrics(batch_df)) as batch_metrics_df:
            if hours := Hours.of(batch_metrics_df, "landing_hour"):
                merged_df = _aggregate_health_metrics(
                    union_by_name(
                        [hours.read(commit, LANDING_HEALTH), batch_metrics_df]
                    )
                )
                hours.replace(commit, LANDING_HEALTH, merged_df)

    document_metrics_df = parse_live(documents).select(
        "park_id",
        utc_hour("landed_at").alias("landing_hour"),
        lit(1).alias("documents"),
        col("reason").isNotNull().cast("int").alias("rejected_documents"),
        minutes_between("collected_at", "landed_at").alias("longest_delay_minutes"),
    )
    return StreamJob("landing_health", document_metrics_df, merge_batch)


def _aggregate_health_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("park_id", "landing_hour").agg(
        total("documents"),
        total("rejected_documents"),
        F.max("longest_delay_minutes").alias("longest_delay_minutes"),
    )
