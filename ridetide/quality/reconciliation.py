"""Reconcile raw wait row counts with the two trailing-day marts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from ridetide.functions.clock import DAY, as_utc, timestamp_literal
from ridetide.functions.measures import total
from ridetide.operators.joins import union_by_name, with_park_name

EXCLUSION_COLUMNS = ("too_old_rows", "no_wait_rows", "not_operating_rows")
MART_TOTAL_COLUMNS = ("park_mart_operating", "ride_mart_snapshots")


def reconcile_marts(
    waits: DataFrame,
    parks: DataFrame,
    park_mart: DataFrame,
    ride_mart: DataFrame,
    clock: datetime,
) -> DataFrame:
    """Return the raw row count, exclusion counts by reason and mart totals per park name.

    A park is ``balanced`` if both mart totals equal the raw row count minus the exclusions.
    """
    exclusion_reason = (
        when(
            col("collected_at") < timestamp_literal(as_utc(clock) - DAY), "too_old_rows"
        )
        .when(col("standby_wait").isNull(), "no_wait_rows")
        .when(~col("status").eqNullSafe("OPERATING"), "not_operating_rows")
    )
    raw_counts = waits.groupBy("park_id").agg(
        count("*").alias("raw_rows"),
        *[count_if(exclusion_reason == name).alias(name) for name in EXCLUSION_COLUMNS],
    )
    count_dfs = [
        with_park_name(raw_counts, parks),
        park_mart.select(
            "park_name", col("rides_operating").alias("park_mart_operating")
        ),
        ride_mart.select(
            "park_name", col("total_snapshots").alias("ride_mart_snapshots")
        ),
    ]
    expected = col("raw_rows") - sum(map(col, EXCLUSION_COLUMNS))
    park_mart_total, ride_mart_total = map(col, MART_TOTAL_COLUMNS)
    return (
        union_by_name(count_dfs)
        .groupBy("park_name")
        .agg(*map(total, ("raw_rows", *EXCLUSION_COLUMNS, *MART_TOTAL_COLUMNS)))
        .withColumn(
            "balanced", (park_mart_total == expected) & (ride_mart_total == expected)
        )
    )
