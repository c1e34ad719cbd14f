"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from ridetide.analytics.parks import park_day_grouping_level
from ridetide.functions.clock import utc_date
from ridetide.functions.measures import is_operating
from ridetide.operators.grains import filter_with_ride_id, posted_waits
from ridetide.sources.tables import Table

RIDE_SKETCHES = Table(
    "ride_sketches",
    "park_id string, collected_date date, snapshots bigint, rides binary",
)

# A sketch retains about 2**14 hashes. Counts are exact up to that cardinality, with a standard
# error of 0.8% above it.
SKETCH_BITS = 14

QUANTILES = {"p50_wait": 0.5, "p90_wait": 0.9, "p99_wait": 0.99}


def ride_sketches(waits: DataFrame) -> DataFrame:
    """Count operating rows and build a theta sketch of their ride IDs per park and UTC date.

    Theta sketch unions depend only on the set of rides, so ordering and duplicates have no effect.
    """
    group_cols = ["park_id", "collected_date"]
    operating_waits = (
        filter_with_ride_id(waits)
        .filter(is_operating())
        .withColumn("collected_date", utc_date())
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("ride_id"), SKETCH_BITS)
    return (
        operating_waits.groupBy(*group_cols, "ride_id")
        .count()
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("snapshots"), sketch.alias("rides"))
    )


def estimate_distinct_rides(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct rides per park and day, per park, per day and overall."""
    return (
        sketches.cube("park_id", "collected_date")
        .agg(
            park_day_grouping_level(),
            F.sum("snapshots").alias("snapshots"),
            theta_sketch_estimate(theta_union_agg("rides", SKETCH_BITS)).alias(
                "approx_rides"
            ),
        )
        .select("level", "park_id", "collected_date", "snapshots", "approx_rides")
    )


def estimate_wait_quantiles(waits: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 wait times per park and overall (null ``park_id``).

    The relative rank error is 1 / ``accuracy``.
    """
    quantiles = percentile_approx("standby_wait", list(QUANTILES.values()), accuracy)
    return (
        posted_waits(waits)
        .rollup("park_id")
        .agg(
            count("*").alias("snapshots"),
            F.min("standby_wait").alias("min_wait"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("standby_wait").alias("max_wait"),
        )
    )
