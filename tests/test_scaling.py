"""Tests for shuffle counts, recomputation scope and task sizes, using synthetic rows."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from ridetide.analytics import forecasts
from ridetide.catalog import discover_queries
from ridetide.learning import breakdowns
from ridetide.models import carry_over, marts
from ridetide.operators import grains, skew
from ridetide.plans import accuracy, compaction, incremental, loads, setup
from ridetide.quality import checks
from ridetide.session import OPEN_FILES_SETTING, unsorted_writes
from ridetide.sources import warehouse as storage
from ridetide.sources.archive import Archive, read_tables
from ridetide.sources.landing import LIVE
from ridetide.sources.tables import (
    LIVE_DOCUMENTS,
    PARKS,
    RAW_FORECAST,
    RAW_WAIT_TIMES,
    RAW_WEATHER,
)
from ridetide.streaming import forecast_error
from tests.support import (
    assert_same_rows,
    attraction,
    make_document_row,
    forecast,
    make_dataframe,
    values,
    wait,
    write_archive,
)

POLL_TIME = "2025-11-09 15:00"


def make_single_poll_rows(num_rides):
    return [
        wait(POLL_TIME, ride=f"r{n}", lightning_lane_state="AVAILABLE")
        for n in range(num_rides)
    ]


def spy_on_row_counts(monkeypatch, module, function_name, arg_index):
    """Patch a function and return a list that records one argument's row count on each call."""
    original_function = getattr(module, function_name)
    row_counts = []

    def spy(*args):
        row_counts.append(args[arg_index].count())
        return original_function(*args)

    monkeypatch.setattr(module, function_name, spy)
    return row_counts


def test_quality_tests_limit_full_row_comparison_to_suspect_rows(
    spark, warehouse, monkeypatch
):
    warehouse.store(
        PARKS, make_dataframe(spark, PARKS, [{"park_id": "p1", "park_name": "Park"}])
    )
    warehouse.store(
        RAW_WAIT_TIMES,
        make_dataframe(
            spark, RAW_WAIT_TIMES, [*make_single_poll_rows(1000), wait(POLL_TIME, 5)]
        ),
    )
    compared_counts = spy_on_row_counts(monkeypatch, checks, "_suspects", 1)
    failed_df = checks.run_quality_tests(warehouse, warehouse).results.filter(
        "NOT passed"
    )
    assert values(failed_df, "test_name", "failing_rows", "total_rows") == [
        ("repeated_key", 1, 1001)
    ]
    assert sum(compared_counts) < 50


def test_late_wait_recomputes_affected_ride_instead_of_whole_hour(
    spark, warehouse, monkeypatch
):
    forecast_rows = [forecast("2025-11-09", POLL_TIME, 30, f"r{n}") for n in range(500)]
    warehouse.store(RAW_FORECAST, make_dataframe(spark, RAW_FORECAST, forecast_rows))
    warehouse.store(
        RAW_WAIT_TIMES,
        make_dataframe(spark, RAW_WAIT_TIMES, make_single_poll_rows(500)),
    )
    accuracy.update_accuracy(warehouse)
    warehouse.store(
        RAW_WAIT_TIMES, make_dataframe(spark, RAW_WAIT_TIMES, [wait(POLL_TIME, 40)])
    )
    recomputed_counts = spy_on_row_counts(monkeypatch, accuracy, "with_errors", 1)
    accuracy.update_accuracy(warehouse)
    errors = values(warehouse.read(accuracy.CURRENT_ACCURACY), "error_minutes")
    assert errors == [(5,)] + [(20,)] * 499
    assert sum(recomputed_counts) < 25


@pytest.fixture
def plan_of(capsys):
    def explain_dataframe(df):
        df.explain()
        return capsys.readouterr().out

    return explain_dataframe


@pytest.fixture
def write_plans(monkeypatch, plan_of):
    """Return a function that lists the plans of writes so far to a named date-partitioned table."""
    original_write, writes = storage.write_counted, []

    def record_write(df, path, **options):
        writes.append((path, df))
        return original_write(df, path, **options)

    monkeypatch.setattr(storage, "write_counted", record_write)
    return lambda table_name: [
        plan_of(df) for path, df in writes if path.endswith(f"/{table_name}")
    ]


def test_distinct_snapshots_are_shuffled_once_and_sorted_by_ride(
    spark, tmp_path, write_plans
):
    archive = write_archive(tmp_path, {RAW_WAIT_TIMES: make_single_poll_rows(100) * 2})
    stored_df = discover_queries()["stream_dedupe_snapshots"](spark, archive)
    assert stored_df.count() == 100
    assert {plan.count("Exchange") for plan in write_plans("distinct_snapshots")} == {1}
    for file in stored_df.inputFiles():
        ride_ids = (
            pq.ParquetFile(file.removeprefix("file://")).read()["ride_id"].to_pylist()
        )
        assert ride_ids == sorted(ride_ids)


@pytest.mark.parametrize("max_ride_rows", [10, 1000])
def test_splitting_large_day_keeps_duplicates_in_same_partition(
    spark, monkeypatch, max_ride_rows
):
    monkeypatch.setattr(grains, "ROWS_PER_FILE", 100)
    null_ride_rows = [wait(POLL_TIME, minutes, None) for minutes in range(50)]
    df = make_dataframe(
        spark, RAW_WAIT_TIMES, [*make_single_poll_rows(200), *null_ride_rows] * 2
    )
    repartitioned_df = grains.repartition_by_day_and_ride(
        df, lambda skewed_df: skewed_df.distinct(), max_ride_rows
    )
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == 6
    assert_same_rows(repartitioned_df.distinct().drop("_task"), df.distinct())


def test_overlapping_writes_restore_session_config(spark):
    session = spark.newSession()
    with unsorted_writes(session):
        with unsorted_writes(session):
            pass
        assert int(session.conf.get(OPEN_FILES_SETTING)) > 0
    assert session.conf.get(OPEN_FILES_SETTING) == "0"


@pytest.mark.parametrize(
    "name",
    [
        "downtime_episodes",
        "ride_uptime",
        "rolling_ride_wait",
        "stuck_wait_feeds",
        "lightning_lane_sellout",
        "park_opening_hours",
        "forecast_error_by_lead",
        "wait_spikes",
        "hourly_wait_grid",
    ],
)
def test_partition_count_scales_with_rows_without_changing_result(
    spark, tmp_path, monkeypatch, plan_of, name
):
    minutes_by_time = {f"2025-11-{day:02} 15:00": 10 for day in range(10, 22)} | {
        "2025-11-22 15:00": 90
    }
    history = [
        *map(wait, minutes_by_time, minutes_by_time.values()),
        wait("2025-11-23", status="DOWN"),
    ]
    forecast_rows = [forecast("2025-11-09", POLL_TIME, 30)]
    tables = {
        RAW_WAIT_TIMES: [*make_single_poll_rows(400), *history],
        RAW_FORECAST: forecast_rows,
    }
    query = discover_queries()[name]
    archive = write_archive(tmp_path, tables)
    expected = query(spark, archive).toArrow()
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    actual = query(spark, archive)
    partition_counts = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_of(actual))
    assert len(expected) and partition_counts and min(map(int, partition_counts)) >= 20
    assert_same_rows(actual, expected)


def test_breakdown_examples_use_join_only_for_skewed_rides(
    spark, awkward_dir, monkeypatch, plan_of
):
    tables = read_tables(spark, awkward_dir, RAW_WAIT_TIMES, RAW_WEATHER)
    examples = breakdowns.build_breakdown_examples(*tables)
    assert "Join" not in plan_of(examples)
    monkeypatch.setattr(breakdowns, "MAX_KEY_ROWS", 0)
    assert_same_rows(breakdowns.build_breakdown_examples(*tables), examples)


def test_compaction_merges_files_per_day_without_shuffle(
    spark, warehouse, monkeypatch, write_plans
):
    monkeypatch.setattr(compaction, "DAYS_PER_WRITE", 2)
    df = make_dataframe(
        spark, RAW_WAIT_TIMES, [wait(f"2025-11-0{day}", day) for day in (1, 2, 3)]
    )
    for _ in range(2):
        warehouse.store(RAW_WAIT_TIMES, df)
    assert compaction.compact_raw_tables(warehouse)["raw_wait_times"] == {
        "before": 6,
        "after": 3,
    }
    assert {plan.count("Exchange") for plan in write_plans("raw_wait_times")[2:]} == {0}
    assert_same_rows(warehouse.read(RAW_WAIT_TIMES), df.union(df))


def test_history_with_few_rows_per_day_is_repartitioned_by_day(
    spark, warehouse, tmp_path, write_plans
):
    history = Archive(
        spark, write_archive(tmp_path, {RAW_WAIT_TIMES: make_single_poll_rows(5)})
    )
    setup.import_history(history, warehouse, [RAW_WAIT_TIMES])
    assert [plan.count("Exchange") for plan in write_plans("raw_wait_times")] == [1]


def test_forecast_error_uses_join_only_for_skewed_rides(
    spark, awkward_dir, monkeypatch, write_plans
):
    query = discover_queries()["stream_forecast_error"]
    errors = query(spark, awkward_dir)
    assert {plan.count("Join") for plan in write_plans("forecast_error")} == {0}
    monkeypatch.setattr(forecast_error, "MAX_KEY_ROWS", 0)
    assert_same_rows(query(spark, awkward_dir), errors)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("hourly_run", "raw_wait_times"),
        ("setup_raw_tables", "raw_wait_times"),
        ("stream_park_hour_mart", "mart_park_history_input"),
        ("incremental_park_mart", "mart_park_history_input"),
    ],
)
def test_time_ordered_history_is_written_without_shuffle(
    spark, tmp_path, write_plans, name, table
):
    archive = write_archive(
        tmp_path, {RAW_WAIT_TIMES: make_single_poll_rows(100) * 600}
    )
    assert discover_queries()[name](spark, archive).count() == 1
    assert "Exchange" not in write_plans(table)[0]


def test_skew_handling_preserves_errors_by_lead_time(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, RAW_WAIT_TIMES, RAW_FORECAST)
    all_skewed_df = forecasts.compute_error_by_lead_time(*tables, max_ride_rows=0)
    assert_same_rows(all_skewed_df, forecasts.compute_error_by_lead_time(*tables))


def test_landing_files_are_compressed_and_bounded_in_size(spark, landing, tmp_path):
    responses = [
        make_document_row(number, POLL_TIME, [attraction()]) for number in range(6000)
    ]
    documents = make_dataframe(spark, LIVE_DOCUMENTS, responses).coalesce(1)
    landing.land(LIVE, documents)
    file_sizes = [file.stat().st_size for file in tmp_path.rglob("part-*")]
    assert (
        len(file_sizes) == 2
        and sum(file_sizes) < sum(len(response["body"]) for response in responses) / 4
    )
    assert_same_rows(landing.read(LIVE).drop("landed_file"), documents)


def test_loading_empty_batch_creates_no_commit(spark, landing, warehouse):
    landing.land(LIVE, LIVE_DOCUMENTS.empty(spark))
    loads.load_new_documents(landing, warehouse)
    assert not warehouse.commit_ids()


def test_hourly_job_counts_rides_in_one_shuffle(spark, warehouse, monkeypatch, plan_of):
    parks = make_dataframe(spark, PARKS, [{"park_id": "p1", "park_name": "Park"}])
    warehouse.store(PARKS, parks)
    warehouse.store(
        RAW_WAIT_TIMES,
        make_dataframe(spark, RAW_WAIT_TIMES, make_single_poll_rows(200) * 2),
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    plans = []

    def record_plan(hourly_waits, weather):
        plans.append(plan_of(hourly_waits))
        return marts.beside_weather(hourly_waits, weather)

    monkeypatch.setattr(carry_over, "beside_weather", record_plan)
    with warehouse.commit("marts") as commit:
        carry_over.write_weather_mart(warehouse, commit)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plans[0]
    )
    assert len(partition_counts) == 1 and int(partition_counts[0]) >= 20
    mart = warehouse.read(marts.WEATHER_MART)
    assert values(mart, "park_name", "rides_tracked") == [("Park", 200)]


def test_skewed_park_hours_produce_same_weather_mart(
    spark, awkward_dir, warehouse, monkeypatch
):
    tables = [RAW_WAIT_TIMES, RAW_WEATHER, PARKS]
    setup.import_history(Archive(spark, awkward_dir), warehouse, tables)
    monkeypatch.setattr(carry_over, "MAX_KEY_ROWS", 2)
    with warehouse.commit("marts") as commit:
        carry_over.write_weather_mart(warehouse, commit)
    expected = marts.weather_mart(*read_tables(spark, awkward_dir, *tables))
    assert_same_rows(warehouse.read(marts.WEATHER_MART), expected)


@pytest.mark.parametrize("max_key_rows", [2, 1000])
def test_late_wait_recomputes_only_parks_with_same_name(
    spark, warehouse, monkeypatch, max_key_rows
):
    monkeypatch.setattr(incremental, "MAX_KEY_ROWS", max_key_rows)
    park_names = {f"p{n}": f"Park {n}" for n in range(500)} | {"twin": "Park 1"}
    parks = make_dataframe(
        spark,
        PARKS,
        [
            {"park_id": park_id, "park_name": park_names[park_id]}
            for park_id in park_names
        ],
    )
    history = [
        wait(POLL_TIME, ride=park_id, park_id=park_id)
        for park_id in [*park_names, "unlisted"]
    ]
    late_rows = [
        wait(POLL_TIME, 40, "p1"),
        wait(POLL_TIME, 70, park_id="also unlisted"),
    ]
    incremental.apply_batch(
        warehouse, "history", make_dataframe(spark, RAW_WAIT_TIMES, history), parks
    )
    recomputed_counts = spy_on_row_counts(monkeypatch, incremental, "by_key_size", 0)
    incremental.apply_batch(
        warehouse, "late", make_dataframe(spark, RAW_WAIT_TIMES, late_rows), parks
    )
    expected = marts.build_park_mart(
        make_dataframe(spark, RAW_WAIT_TIMES, history + late_rows), parks
    )
    assert_same_rows(warehouse.read(incremental.PARK_HISTORY_MART), expected)
    assert 5 <= sum(recomputed_counts) < 25
