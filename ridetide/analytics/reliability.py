"""Ride reliability: downtime episodes, uptime and the effect of outages on other rides' waits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    try_divide,
    when,
)

from ridetide.functions.clock import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    minutes_between,
)
from ridetide.functions.measures import posted_wait, ride_state
from ridetide.operators.grains import filter_with_ride_id
from ridetide.operators.joins import join_group_aggregates
from ridetide.operators.timeline import sequence_pulls, find_value_runs


def downtime_episodes(waits: DataFrame) -> DataFrame:
    """Return one row per run of consecutive DOWN pulls of a ride, with its duration and outcome."""
    outcome = (
        when(col("following_at").isNull(), "ONGOING")
        .when(col("following_value") == "OPERATING", "REOPENED")
        .otherwise("NOT_REOPENED")
    )
    return (
        find_value_runs(filter_with_ride_id(waits), ["ride_id"], ride_state())
        .filter(col("value") == "DOWN")
        .select(
            "ride_id",
            col("first_at").alias("started_at"),
            col("following_at").alias("ended_at"),
            col("pulls").alias("down_pulls"),
            minutes_between("first_at", "following_at").alias("minutes_down"),
            outcome.alias("outcome"),
        )
    )


def ride_uptime(
    waits: DataFrame, max_state_duration: timedelta = 2 * HOUR
) -> DataFrame:
    """Compute each ride's reliability metrics, time-weighted so extra pulls do not bias them.

    A state lasts until the ride's next pull, capped at ``max_state_duration``.
    """
    gap_micros = coalesce(
        micros_between("collected_at", "following_collected_at"), lit(0)
    )
    duration = least(gap_micros, lit(to_micros(max_state_duration)))

    def sum_minutes_in_state(state: str) -> Column:
        return F.sum(when(col("value") == state, duration).otherwise(0)) / to_micros(
            MINUTE
        )

    uptime = sum_minutes_in_state("OPERATING")
    downtime = sum_minutes_in_state("DOWN")
    breakdowns = count_if(
        (col("previous_value") == "OPERATING") & (col("value") == "DOWN")
    )
    pulls = sequence_pulls(filter_with_ride_id(waits), ["ride_id"], ride_state())
    return pulls.groupBy("ride_id").agg(
        uptime.alias("operating_minutes"),
        downtime.alias("down_minutes"),
        try_divide(uptime, uptime + downtime).alias("uptime_share"),
        breakdowns.alias("breakdowns"),
        try_divide(uptime, breakdowns).alias("minutes_between_breakdowns"),
    )


def outage_spillover(waits: DataFrame) -> DataFrame:
    """Compare the mean wait at a park's other rides while a given ride is down versus operating.

    Subtracting the ride's own wait from the park total at each pull avoids a pairwise self-join
    of rides.
    """
    pull_keys = ["park_id", "collected_at"]
    is_down = col("is_down")
    snapshots = (
        filter_with_ride_id(waits)
        .filter(col("status").isin("DOWN", "OPERATING"))
        .groupBy(*pull_keys, "ride_id")
        .agg((ride_state() == "DOWN").alias("is_down"), posted_wait().alias("wait"))
        .withColumn("own_wait", when(~is_down, col("wait")))
    )
    park_totals = snapshots.groupBy(*pull_keys).agg(
        F.sum("own_wait").alias("park_sum"), count("own_wait").alias("park_count")
    )
    others_wait = try_divide(
        col("park_sum") - coalesce("own_wait", lit(0)),
        col("park_count") - col("own_wait").isNotNull().cast("int"),
    )
    wait_when_down = when(is_down, others_wait)
    wait_when_operating = when(~is_down, others_wait)
    return (
        join_group_aggregates(snapshots, park_totals, pull_keys)
        .groupBy("park_id", "ride_id")
        .agg(
            count(wait_when_down).alias("down_pulls"),
            count(wait_when_operating).alias("operating_pulls"),
            avg(wait_when_down).alias("others_wait_when_down"),
            avg(wait_when_operating).alias("others_wait_when_operating"),
        )
        .filter((col("down_pulls") > 0) & (col("operating_pulls") > 0))
    )
