"""Tests for query plan properties that affect scalability but are not visible in results."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

import ridetide
from ridetide.catalog import discover_queries
from ridetide.models.marts import aggregate_hourly_park_waits, get_latest_wait_hour
from ridetide.models.staging import STG_WAIT_TIMES
from ridetide.operators.grains import deduplicate_snapshots_by_order
from ridetide.operators.joins import join_group_aggregates
from ridetide.quality.checks import run_quality_tests
from ridetide.session import session_settings
from ridetide.sources.archive import Archive, read_tables
from ridetide.sources.periods import Hours
from ridetide.sources.tables import PARKS, RAW_WAIT_TIMES
from tests.support import assert_same_rows, at, make_dataframe, values, wait

QUERIES = discover_queries()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", ["dashboard_kpis", "park_range_drilldown", "wait_map"])
def test_time_filter_is_pushed_down_and_columns_are_pruned(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(collected_at", plan)
    assert "lightning_lane" not in plan


@pytest.mark.parametrize(
    "name", ["park_hour_pivot", "park_temperature_series", "park_range_drilldown"]
)
def test_park_filter_is_pushed_down(plan_of, name):
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(park_id", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "downtime_episodes",
        "lightning_lane_sellout",
        "ride_uptime",
        "rolling_ride_wait",
        "stuck_wait_feeds",
        "wait_spikes",
    ],
)
def test_non_skewed_rides_are_shuffled_and_sorted_once(plan_of, name):
    assert re.findall(r"\(\d+\) (Exchange|Sort)\n", plan_of(name)) == [
        "Exchange",
        "Sort",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_nearest_weather",
        "stg_wait_times",
        "outage_spillover",
        "collection_gaps",
    ],
)
def test_joins_require_no_broadcast_or_cartesian_product(spark, plan_of, name):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not re.search("Broadcast|Cartesian", plan_of(name))


@pytest.mark.parametrize("size", [10, 10**12])
def test_group_aggregates_use_sort_merge_join_at_any_size(spark, capsys, size):
    join_group_aggregates(
        spark.range(size), spark.range(size).groupBy("id").count(), ["id"]
    ).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_skew_join_splits_hot_park_when_parks_table_is_not_broadcast(spark, capsys):
    waits = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, string(id), 'hot') AS park_id",
        "string(id) AS ride_id",
        "'OPERATING' AS status",
        "int(id) AS standby_wait",
        "timestamp_seconds(id) AS collected_at",
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        parks = make_dataframe(spark, PARKS, [{"park_id": "hot", "park_name": "Hot"}])
        mart = aggregate_hourly_park_waits(waits, parks)
        mart.collect()
        mart.explain()
    assert "skew=true" in capsys.readouterr().out


def test_date_filter_on_warehouse_view_prunes_partitions(spark, warehouse, capsys):
    warehouse.store(PARKS, PARKS.empty(spark))
    rows = [wait("2025-11-01"), wait("2025-11-02")]
    warehouse.store(RAW_WAIT_TIMES, make_dataframe(spark, RAW_WAIT_TIMES, rows))
    STG_WAIT_TIMES.publish(warehouse)
    filtered_df = spark.table(STG_WAIT_TIMES.name).filter("utc_date = '2025-11-02'")
    filtered_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*utc_date#\d+ = 2025-11-02", capsys.readouterr().out
    )
    assert values(filtered_df, "collected_at") == [(at("2025-11-02"),)]


def test_non_contiguous_hours_push_down_range_filter(spark, sample_dir, capsys):
    (waits,) = read_tables(spark, sample_dir, RAW_WAIT_TIMES)
    waits.filter(Hours(frozenset(range(0, 60, 2))).contain("collected_at")).explain(
        "formatted"
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(collected_at", capsys.readouterr().out
    )


def test_latest_hour_is_found_at_any_age_without_scanning_older_partitions(
    spark, warehouse
):
    rows = [
        wait("2025-01-01"),
        wait("2025-11-05 10:30"),
        wait("2025-11-10", status="CLOSED"),
    ]
    warehouse.store(RAW_WAIT_TIMES, make_dataframe(spark, RAW_WAIT_TIMES, rows))
    expected = [(at("2025-11-05 10:00"),)]
    assert values(get_latest_wait_hour(warehouse, at("2050-01-01")), "*") == expected
    (old_file,) = warehouse.folder.find(
        f"{RAW_WAIT_TIMES.name}/*2025-01-01/*/*.parquet"
    )
    warehouse.folder.write_text(
        old_file, "spoilt on purpose, so that reading it would fail"
    )
    assert values(get_latest_wait_hour(warehouse, at("2025-11-10")), "*") == expected


def test_deduplication_shuffles_once_unless_ride_is_skewed(spark, awkward_dir, capsys):
    (waits,) = read_tables(spark, awkward_dir, RAW_WAIT_TIMES)
    deduplicate_snapshots_by_order(waits).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        deduplicate_snapshots_by_order(waits, max_ride_rows=5),
        deduplicate_snapshots_by_order(waits),
    )


def test_quality_tests_read_each_raw_row_once(spark, awkward_dir, warehouse):
    class CountingArchive(Archive):
        def read(self, table):
            df = super().read(table)
            return df.filter(count_rows_udf()) if table == RAW_WAIT_TIMES else df

    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    run_quality_tests(CountingArchive(spark, awkward_dir), warehouse).results.collect()
    assert rows_read.value == Archive(spark, awkward_dir).read(RAW_WAIT_TIMES).count()


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_busiest_rides")
    assert "row_number(), 3, Partial" in plan_of("daily_top_rides")


@pytest.mark.parametrize("name", ["forecast_local_clock"])
def test_json_body_is_parsed_once_without_python_udf(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_no_forced_broadcast_in_ride_jobs_and_no_single_executor_dependency():
    root = Path(ridetide.__file__).parent
    for module in root.rglob("*.py"):
        code = module.read_text(encoding="utf-8")
        assert not re.search(r"\.(local[A-Z]\w+|cross[A-Z]\w+|_jdf)\b", code), module
        # The corpus operators are exempt: they only broadcast size-checked models and tables.
        assert ".broadcast(" not in code or module.parent == root / "llm", module
