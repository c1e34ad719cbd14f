"""Availability, sellout and value metrics for Lightning Lane, the return-time queue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from ridetide.functions.clock import local_date, minutes_between, utc_hour
from ridetide.operators.grains import filter_with_ride_id, ride_waits
from ridetide.operators.joins import with_park_name
from ridetide.operators.timeline import sequence_pulls

AVAILABLE, FINISHED = "AVAILABLE", "FINISHED"


def compute_availability(waits: DataFrame, parks: DataFrame) -> DataFrame:
    """Compute the share of rows with a return time and its mean lead time by park name and hour."""
    is_available = col("lightning_lane_state") == AVAILABLE
    lead_minutes = when(
        is_available, minutes_between("collected_at", "lightning_lane_return_start")
    )
    hourly_totals = (
        waits.filter(col("lightning_lane_state").isNotNull())
        .groupBy("park_id", utc_hour().alias("hour_collected"))
        .agg(
            count("*").alias("rows"),
            count_if(is_available).alias("available"),
            F.sum(lead_minutes).alias("lead_sum"),
            count(lead_minutes).alias("lead_count"),
        )
    )
    return (
        with_park_name(hourly_totals, parks)
        .groupBy("park_name", "hour_collected")
        .agg(
            F.sum("rows").alias("snapshots"),
            F.sum("available").alias("available_snapshots"),
            (F.sum("available") / F.sum("rows")).alias("available_share"),
            try_divide(F.sum("lead_sum"), F.sum("lead_count")).alias(
                "avg_return_minutes"
            ),
        )
    )


def compute_sellouts(waits: DataFrame) -> DataFrame:
    """Compute the availability period and sellout time for each ride and local date with offers.

    ``sold_out_at`` is the first FINISHED pull after the day's last AVAILABLE pull.
    """
    state = col("lightning_lane_state")
    ride_day_keys = ["ride_id", "local_date"]
    return_start = when(state == AVAILABLE, col("lightning_lane_return_start"))
    offer = struct(
        bool_or(state == AVAILABLE).alias("is_made"), F.max(return_start).alias("start")
    )
    lane_rows = filter_with_ride_id(waits).filter(state.isin(AVAILABLE, FINISHED))
    return (
        sequence_pulls(
            lane_rows.withColumn("local_date", local_date()), ride_day_keys, offer
        )
        .filter("value.is_made")
        .groupBy(*ride_day_keys)
        .agg(
            count("*").alias("available_pulls"),
            F.min("collected_at").alias("first_available_at"),
            F.max("collected_at").alias("last_available_at"),
            max_by("following_collected_at", "collected_at").alias("sold_out_at"),
            F.max("value.start").alias("last_return_start"),
        )
    )


def compute_value_by_ride(waits: DataFrame) -> DataFrame:
    """Compare standby time saved with return delay per ride, over rows that offer both queues.

    The time saved is the posted wait. The delay is the time until the return window starts, clamped
    at zero. ``sooner_share`` is the share of offers whose delay is shorter than the standby wait.
    """
    wait = col("standby_wait")
    delay = col("delay")
    minutes_to_return = minutes_between("collected_at", "lightning_lane_return_start")
    return (
        ride_waits(waits)
        .filter(
            (col("lightning_lane_state") == AVAILABLE) & minutes_to_return.isNotNull()
        )
        .withColumn("delay", greatest(minutes_to_return, lit(0.0)))
        .groupBy("ride_id")
        .agg(
            count("*").alias("offers"),
            avg(wait).alias("avg_minutes_saved"),
            avg(delay).alias("avg_return_minutes"),
            avg((delay < wait).cast("int")).alias("sooner_share"),
        )
    )
