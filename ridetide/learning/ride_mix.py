"""Adjust a park's hourly wait for the mix of operating rides, using two-way fixed effects.

The mean wait of each ride-hour (a cell) is decomposed into a ride effect and an hour effect by
fitting them alternately. An hour's adjusted wait is its effect plus the park's mean ride effect,
so the closure of a popular ride is not mistaken for low demand.

A ride's cells are packed into one row and a park's hour effects into another, both bounded by the
number of hours in the data. Rides are partitioned once into groups of bounded size; each iteration
shuffles only the hour effects and partial sums.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from ridetide.functions.clock import utc_hour
from ridetide.operators.grains import ride_waits
from ridetide.operators.joins import join_group_aggregates, large
from ridetide.session import cached, materialize_to_parquet

PARK_HOUR = ["park_id", "wait_hour"]
RIDE_GROUP = ["park_id", "ride_group"]
ITERATIONS_PER_CHECKPOINT = 3


def compute_mix_adjusted_waits(
    waits: DataFrame, num_iterations: int = 10, rides_per_group: int = 500
) -> DataFrame:
    """Return the ``rides`` count, ``plain_wait`` and ``adjusted_wait`` for each park-hour."""
    by_ride_hour = ride_waits(waits).groupBy(
        "park_id", "ride_id", utc_hour().alias("wait_hour")
    )
    cells = materialize_to_parquet(by_ride_hour.agg(avg("standby_wait").alias("wait")))
    park_hours = materialize_to_parquet(_index_park_hours(cells, rides_per_group))
    with cached(_pack_rides(cells, park_hours)) as rides:
        ride_effects = rides.withColumn("ride_effect", col("mean_wait"))
        for iteration in range(1, num_iterations):
            hour_effects = _fit_hour_effects(ride_effects)
            if iteration % ITERATIONS_PER_CHECKPOINT == 0:
                hour_effects = materialize_to_parquet(hour_effects)
            ride_effects = _fit_ride_effects(rides, hour_effects)
        mean_ride_effects = ride_effects.groupBy("park_id").agg(
            avg("ride_effect").alias("average")
        )
        hour_effects = materialize_to_parquet(
            join_group_aggregates(
                _fit_hour_effects(ride_effects), mean_ride_effects, ["park_id"]
            )
        )
    adjusted_wait = (col("hour_effect") + col("average")).alias("adjusted_wait")
    with_effects = park_hours.join(large(hour_effects), ["park_id", "slot"])
    return with_effects.select(*PARK_HOUR, "rides", "plain_wait", adjusted_wait)


def _index_park_hours(cells: DataFrame, rides_per_group: int) -> DataFrame:
    """Aggregate to park-hours, adding a per-park index (``slot``) and the ``ride_groups`` count."""
    park_hours = cells.groupBy(*PARK_HOUR).agg(
        count("*").alias("rides"), avg("wait").alias("plain_wait")
    )
    num_groups = ceil(count_distinct("ride_id") / rides_per_group).alias("ride_groups")
    hour_index = (
        row_number().over(Window.partitionBy("park_id").orderBy("wait_hour")) - 1
    )
    group_counts = cells.groupBy("park_id").agg(num_groups)
    return park_hours.withColumn("slot", hour_index).join(
        large(group_counts), "park_id"
    )


def _pack_rides(cells: DataFrame, park_hours: DataFrame) -> DataFrame:
    return (
        cells.join(park_hours.select(*PARK_HOUR, "slot", "ride_groups"), PARK_HOUR)
        .withColumn("ride_group", pmod(xxhash64("ride_id"), col("ride_groups")))
        .repartition(*RIDE_GROUP)
        .groupBy(*RIDE_GROUP, "ride_groups", "ride_id")
        .agg(
            expr("collect_list(struct(slot, wait)) AS cells"),
            avg("wait").alias("mean_wait"),
        )
        .sortWithinPartitions(*RIDE_GROUP)
    )


def _fit_hour_effects(ride_effects: DataFrame) -> DataFrame:
    cells = ride_effects.select(
        "park_id", "ride_groups", "ride_effect", inline("cells")
    )
    residual = col("wait") - col("ride_effect")
    return cells.groupBy("park_id", "ride_groups", "slot").agg(
        avg(residual).alias("hour_effect")
    )


def _fit_ride_effects(rides: DataFrame, hour_effects: DataFrame) -> DataFrame:
    effects_by_slot = sort_array(collect_list(struct("slot", "hour_effect")))[
        "hour_effect"
    ]
    ride_group = explode(expr("sequence(0L, ride_groups - 1)")).alias("ride_group")
    effects_by_park = hour_effects.groupBy("park_id", "ride_groups").agg(
        effects_by_slot.alias("effects")
    )
    mean_hour_effect = expr(
        "aggregate(cells, 0D, (sum, cell) -> sum + effects[cell.slot]) / size(cells)"
    )
    with_effects = rides.join(
        large(effects_by_park.select("park_id", ride_group, "effects")), RIDE_GROUP
    )
    return with_effects.withColumn("ride_effect", col("mean_wait") - mean_hour_effect)
