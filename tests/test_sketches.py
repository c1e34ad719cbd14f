"""Tests that compare sketch estimates with exact results."""

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from ridetide.analytics import queries, sketches
from ridetide.equivalent_sql import get_equivalent_sql
from tests.support import assert_same_rows, collect_records, run_sql, values

EXACT_DISTINCT_RIDES_SQL = """
    WITH operating AS (
        SELECT *, collected_at::DATE AS collected_date
        FROM raw_wait_times
        WHERE status = 'OPERATING' AND ride_id IS NOT NULL
    )
    SELECT ['PARK_DAY', 'PARK', 'DAY', 'ALL'][grouping(park_id, collected_date) + 1] AS level,
           park_id, collected_date, count(*) AS snapshots, count(DISTINCT ride_id) AS approx_rides
    FROM operating
    GROUP BY CUBE (park_id, collected_date)
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_count_is_exact_at_low_cardinality(spark, data_dir):
    assert_same_rows(
        queries.approx_distinct_rides(spark, data_dir),
        run_sql(data_dir, EXACT_DISTINCT_RIDES_SQL),
    )


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    def collect_estimates(waits):
        estimates_df = sketches.estimate_distinct_rides(sketches.ride_sketches(waits))
        return values(estimates_df, "level", "approx_rides")

    waits = spark.range(200_000).select(
        col("id").cast("string").alias("ride_id"),
        (col("id") % 2).cast("string").alias("park_id"),
        lit("OPERATING").alias("status"),
        timestamp_seconds(lit(0)).alias("collected_at"),
    )
    baseline = collect_estimates(waits)
    for level, ride_count in baseline:
        assert ride_count == pytest.approx(
            100_000 if "PARK" in level else 200_000, rel=0.05
        )
    assert collect_estimates(waits.union(waits).repartition(3)) == baseline


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    posted_waits = run_sql(data_dir, get_equivalent_sql("posted_waits")).to_pandas()
    waits_by_park = dict(list(posted_waits.groupby("park_id").standby_wait)) | {
        None: posted_waits.standby_wait
    }
    for row in collect_records(queries.approx_wait_quantiles(spark, data_dir)):
        waits = waits_by_park.pop(row["park_id"])
        exact_stats = row["snapshots"], row["min_wait"], row["max_wait"]
        assert exact_stats == (len(waits), waits.min(), waits.max())
        for name, probability in sketches.QUANTILES.items():
            assert (waits == row[name]).any()
            assert (waits < row[name]).mean() <= probability + 0.005
            assert (waits <= row[name]).mean() >= probability - 0.005
    assert not waits_by_park
