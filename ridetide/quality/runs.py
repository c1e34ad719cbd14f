"""Evaluate each hourly run and record an alert for every source with no valid response.

A run's responses are the documents that were both collected and landed in its hour. Late-arriving
documents are still loaded, but do not change the outcome: the dashboard had no data at the time.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from ridetide.functions.clock import (
    HOUR,
    hours_between,
    timestamp_literal,
    shifted,
    utc_hour,
)
from ridetide.functions.measures import total
from ridetide.operators.joins import union_by_name
from ridetide.session import materialize_to_parquet
from ridetide.sources.documents import is_valid_document
from ridetide.sources.landing import LIVE, Source
from ridetide.sources.tables import Table
from ridetide.sources.warehouse import Warehouse

RUN_SOURCE_KEY = ["run_hour", "source"]

# Unpartitioned, since the table grows by only two rows per hour.
RUN_OUTCOMES = Table(
    "run_outcomes",
    "run_hour timestamp, source string, answers bigint, sound_answers bigint, outcome string, "
    "parks_missing bigint, failures_in_a_row bigint, run_failed boolean",
)
PULL_ALERTS = Table(
    "pull_alerts",
    "run_hour timestamp, source string, outcome string, failures_in_a_row bigint",
)


def judge_runs(
    warehouse: Warehouse,
    documents: Mapping[Source, DataFrame],
    parks: DataFrame,
    only: datetime | None = None,
) -> DataFrame:
    """Upsert and return the outcome for each run and source, and write an alert for each failure.

    Evaluates every hour from the first landing to the last, or just the hour containing ``only``
    if it is set. Re-evaluating a run replaces its outcome and alerts.
    """
    if only:
        landing_times = warehouse.spark.range(1).select(
            timestamp_literal(only).alias("landed_at")
        )
    else:
        landing_times = union_by_name(
            df.select("landed_at") for df in documents.values()
        )
    run_hours = materialize_to_parquet(_build_hour_spine(landing_times))
    with warehouse.commit("judge_runs") as commit:
        unchanged = commit.read(RUN_OUTCOMES).join(run_hours, "run_hour", "anti")
        updates = _compute_outcomes(run_hours, documents, parks)
        commit.write(
            RUN_OUTCOMES, _with_failure_streaks(union_by_name([unchanged, updates]))
        )
        commit.write(
            PULL_ALERTS, commit.written(RUN_OUTCOMES).filter("outcome != 'OK'")
        )
    return commit.written(RUN_OUTCOMES).join(run_hours, "run_hour", "semi")


def _build_hour_spine(landing_times: DataFrame) -> DataFrame:
    hour = utc_hour("landed_at")
    bounds = landing_times.agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
    offsets = bounds.withColumn(
        "step", explode(sequence(lit(0), hours_between("first", "last")))
    )
    return offsets.select(shifted("first", HOUR, col("step")).alias("run_hour"))


def _compute_outcomes(
    run_hours: DataFrame, documents: Mapping[Source, DataFrame], parks: DataFrame
) -> DataFrame:
    responses = union_by_name(
        source.parse(df.filter(utc_hour() == utc_hour("landed_at")))
        .withColumns({"run_hour": utc_hour(), "source": lit(source.name)})
        .select(*RUN_SOURCE_KEY, "park_id", "reason")
        for source, df in documents.items()
    )
    counts_by_park = (
        responses.groupBy(*RUN_SOURCE_KEY, "park_id")
        .agg(
            count("*").alias("answers"),
            count_if(is_valid_document()).alias("sound_answers"),
        )
        .join(parks, "park_id", "left")
    )
    runs = run_hours.withColumn(
        "source", explode(lit([source.name for source in documents]))
    )
    parks_reporting = count_if(
        col("park_name").isNotNull() & (col("sound_answers") > 0)
    )
    parks_missing = when(
        col("source") == LIVE.name, parks.count() - parks_reporting
    ).alias("parks_missing")
    outcome = (
        when(col("answers") == 0, "NO_ANSWER")
        .when(col("sound_answers") == 0, "ALL_REJECTED")
        .otherwise("OK")
    )
    totals = union_by_name([runs, counts_by_park]).groupBy(*RUN_SOURCE_KEY)
    totals = totals.agg(total("answers"), total("sound_answers"), parks_missing)
    return totals.withColumn("outcome", outcome)


def _with_failure_streaks(outcomes: DataFrame) -> DataFrame:
    has_failed = col("outcome") != "OK"
    window = Window.partitionBy("source").orderBy("run_hour")
    last_success = F.max(when(has_failed, 0).otherwise(col("number"))).over(window)
    return outcomes.withColumn("number", row_number().over(window)).withColumns(
        {
            "failures_in_a_row": col("number") - last_success,
            "run_failed": bool_or(has_failed).over(Window.partitionBy("run_hour")),
        }
    )
