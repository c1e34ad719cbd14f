"""Ride-level streaming jobs: the latest state of each ride, and long-wait alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, unix_micros, when

from ridetide.functions.clock import DAY, MINUTE, to_micros, micros_between
from ridetide.functions.measures import is_operating, is_very_long, total
from ridetide.operators.grains import (
    SNAPSHOT_KEY,
    SNAPSHOT_ORDER,
    filter_with_ride_id,
    ride_waits,
)
from ridetide.operators.joins import large, union_by_name
from ridetide.operators.ranking import keep_max_per_key
from ridetide.session import cached
from ridetide.sources.periods import Hours
from ridetide.sources.tables import RAW_WAIT_TIMES, Table
from ridetide.sources.warehouse import Commit, bucket_expr
from ridetide.streaming.job import StreamJob

RIDE_BOARD = Table(
    "ride_board",
    f"{RAW_WAIT_TIMES.schema}, first_seen_at timestamp, last_operating_at timestamp",
    bucketed_by="ride_id",
)

_WAIT_SESSION_SCHEMA = "ride_id string, started_at timestamp, last_seen_at timestamp, pulls bigint, peak_wait int"
LONG_WAIT_PULLS = Table(
    "long_wait_pulls",
    "ride_id string, collected_at timestamp",
    dated_by="collected_at",
    append_only=True,
)
LONG_WAIT_SESSIONS = Table(
    "long_wait_spells", _WAIT_SESSION_SCHEMA, dated_by="last_seen_at"
)
LONG_WAIT_ALERTS = Table(
    "long_wait_alerts", _WAIT_SESSION_SCHEMA, dated_by="last_seen_at"
)


def ride_board_job(waits: DataFrame) -> StreamJob:
    """Build the job that upserts each ride's latest row, touching only the affected buckets."""

    def upsert(commit: Commit, batch_df: DataFrame) -> None:
        with cached(_get_latest_ride_states(batch_df)) as updates_df:
            affected_buckets = (
                updates_df.select(bucket_expr(RIDE_BOARD)).distinct().collect()
            )
            existing_df = commit.read(
                RIDE_BOARD, [bucket for (bucket,) in affected_buckets]
            )
            commit.write(
                RIDE_BOARD,
                _get_latest_ride_states(union_by_name([existing_df, updates_df])),
            )

    event_time = col("collected_at")
    timestamp_cols = {
        "first_seen_at": event_time,
        "last_operating_at": when(is_operating(), event_time),
    }
    states = filter_with_ride_id(waits).withColumns(timestamp_cols)
    return StreamJob("ride_board", states, upsert, ignores_repeats=True)


def long_wait_alerts_job(
    waits: DataFrame,
    gap: timedelta = 90 * MINUTE,
    min_duration: timedelta = 150 * MINUTE,
) -> StreamJob:
    """Build the job that maintains one alert per long-wait session of at least ``min_duration``.

    A session continues while consecutive very long waits are less than ``gap`` apart. Shorter
    sessions are also stored, because a late-arriving row can extend one or merge two.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        affected_hours = Hours.of(batch_df)
        if not affected_hours:
            return
        seen_polls = affected_hours.read(commit, LONG_WAIT_PULLS).withColumn(
            "is_seen", lit(True)
        )
        polls = (
            batch_df.groupBy(*SNAPSHOT_KEY)
            .agg(F.max("standby_wait").alias("peak_wait"))
            .join(large(seen_polls), [*SNAPSHOT_KEY], "left")
        )
        single_poll_sessions = polls.select(
            "ride_id",
            col("collected_at").alias("started_at"),
            col("collected_at").alias("last_seen_at"),
            col("is_seen").isNull().cast("long").alias("pulls"),
            "peak_wait",
        )
        # Sessions that ended at least one gap before the batch's first day cannot change.
        days = commit.days(
            LONG_WAIT_SESSIONS, since=affected_hours.days[0] + (-gap // DAY) * DAY
        )
        sessions = _merge_sessions(
            union_by_name(
                [single_poll_sessions, commit.read(LONG_WAIT_SESSIONS, days)]
            ),
            gap,
        )
        commit.write_all(
            {
                LONG_WAIT_PULLS: polls.filter(col("is_seen").isNull()),
                LONG_WAIT_SESSIONS: sessions,
            }
        )
        is_sustained = micros_between("started_at", "last_seen_at") >= to_micros(
            min_duration
        )
        commit.write(
            LONG_WAIT_ALERTS, commit.written(LONG_WAIT_SESSIONS).filter(is_sustained)
        )
        commit.replace_days(LONG_WAIT_SESSIONS, days)
        commit.replace_days(LONG_WAIT_ALERTS, days)

    stream_df = (
        ride_waits(waits).filter(is_very_long()).select(*SNAPSHOT_KEY, "standby_wait")
    )
    return StreamJob("long_wait_alerts", stream_df, process_batch)


def _get_latest_ride_states(states: DataFrame) -> DataFrame:
    return keep_max_per_key(
        states,
        ["ride_id"],
        ["collected_at", *SNAPSHOT_ORDER],
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_operating_at").alias("last_operating_at"),
    )


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each ride's sessions that overlap or are less than ``gap`` apart.

    Sessions starting in the same ``gap``-sized time bucket always merge, so they are pre-aggregated.
    The window functions then process at most one row per bucket, however many rows the ride has.
    """
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        total("pulls"),
        F.max("peak_wait").alias("peak_wait"),
    ]
    time_bucket = floor(unix_micros("started_at") / to_micros(gap))
    ride_window = Window.partitionBy("ride_id").orderBy("started_at")
    prev_max_end = F.max("last_seen_at").over(
        ride_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("ride_id", time_bucket)
        .agg(*session_aggs)
        .withColumn(
            "after_gap", micros_between(prev_max_end, "started_at") >= to_micros(gap)
        )
        .withColumn("spell", count_if("after_gap").over(ride_window))
        .groupBy("ride_id", "spell")
        .agg(*session_aggs)
    )
