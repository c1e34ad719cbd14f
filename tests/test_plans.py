"""Test batch jobs under reruns, failures and out-of-order data. All documents are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from ridetide.models.build import build_marts
from ridetide.models.marts import PARK_MART, RIDE_MART, WEATHER_MART, weather_mart
from ridetide.plans import (
    accuracy,
    directory,
    drill,
    exports,
    incremental,
    loads,
    setup,
)
from ridetide.plans.compaction import compact_raw_tables
from ridetide.plans.hourly import FailedPullError, run_hourly
from ridetide.quality.runs import PULL_ALERTS, RUN_OUTCOMES
from ridetide.sources.archive import Archive
from ridetide.sources.documents import WEATHER_KEYS
from ridetide.sources.landing import LIVE, WEATHER
from ridetide.sources.tables import (
    LIVE_DOCUMENTS,
    PARKS,
    RAW_FORECAST,
    RAW_WAIT_TIMES,
    RAW_WEATHER,
)
from tests.support import (
    assert_same_rows,
    at,
    attraction,
    make_document_row,
    forecast,
    make_dataframe,
    values,
    wait,
    write_archive,
)

PULL = "2025-11-10 15:00:07.000001"
CLOCK = at("2025-11-11")
FORECAST = [{"time": "2025-11-10T16:00:00Z", "waitTime": 25, "percentage": 50}]
ERROR_PAGE = "<html>\n502 \\ \U0001f3a2</html>"
PARK_ROWS = [{"park_id": "p1", "park_name": "Park"}]


def land(landing, *document_rows):
    landing.land(LIVE, make_dataframe(landing.spark, LIVE_DOCUMENTS, document_rows))


def to_local_path(location):
    return Path(location.removeprefix("file:"))


def test_load_is_atomic_and_retry_is_idempotent(landing, warehouse):
    def get_row_counts():
        return [
            df.count() for df in warehouse.read_together(RAW_WAIT_TIMES, RAW_FORECAST)
        ]

    land(landing, make_document_row(1, PULL, [attraction(forecast=FORECAST * 2)]))
    drill.simulate_partial_load(landing, warehouse)
    assert warehouse.folder.find(f"{RAW_WAIT_TIMES.name}/*/*/*.parquet")
    assert get_row_counts() == [0, 0]
    loads.load_new_documents(landing, warehouse)
    commits = warehouse.commit_ids()
    loads.load_new_documents(landing, warehouse)
    assert (get_row_counts(), warehouse.commit_ids()) == ([1, 2], commits)


def test_incremental_weather_mart_matches_full_rebuild(spark, warehouse):
    readings = [
        {"collected_at": at(PULL), "temperature_f": temperature}
        for temperature in (70, 70, 80)
    ]
    batches = [
        {
            RAW_WAIT_TIMES: [
                wait("2025-11-01 08:00"),
                wait(PULL),
                wait(PULL, 5, park_id="p2"),
            ]
        },
        {RAW_WEATHER: readings},
        {RAW_WAIT_TIMES: [wait("2025-11-01 08:30", 30), wait("2025-11-10 16:00")]},
        {PARKS: PARK_ROWS},
        {},
    ]
    for batch in batches:
        for table, rows in batch.items():
            warehouse.store(table, make_dataframe(spark, table, rows))
        build_marts(warehouse, warehouse, CLOCK, only=(WEATHER_MART,), carry_over=True)
        full_rebuild_df = weather_mart(
            *warehouse.read_together(RAW_WAIT_TIMES, RAW_WEATHER, PARKS)
        )
        assert_same_rows(warehouse.read(WEATHER_MART), full_rebuild_df)


def test_incremental_build_does_not_read_unchanged_partitions(spark, warehouse):
    def append_and_build(time):
        warehouse.store(
            RAW_WAIT_TIMES, make_dataframe(spark, RAW_WAIT_TIMES, [wait(time)])
        )
        return build_marts(warehouse, warehouse, CLOCK, carry_over=True)[
            WEATHER_MART.name
        ]

    assert append_and_build("2025-11-01") == 1
    (old_file,) = warehouse.folder.find(f"{RAW_WAIT_TIMES.name}/*/*/*.parquet")
    warehouse.folder.write_text(
        old_file, "spoilt on purpose, so that reading it would fail"
    )
    assert append_and_build(PULL) == 2


def test_no_model_is_built_after_a_failed_load(spark, landing, warehouse, monkeypatch):
    land(landing, make_document_row(1, PULL, [attraction()]))
    failing_warehouse = drill.FailingWarehouse(warehouse, RAW_FORECAST)
    monkeypatch.setattr("ridetide.plans.hourly.Warehouse", lambda *_: failing_warehouse)
    with pytest.raises(drill.InjectedFailureError):
        run_hourly(spark, landing.folder.location, warehouse.folder.location, CLOCK)
    assert not warehouse.exists(PARK_MART) and not warehouse.exists(RAW_WAIT_TIMES)


def test_run_without_weather_loads_waits_and_skips_mart_refresh(
    spark, landing, warehouse
):
    def run_scheduled(run_time):
        run_hourly(
            spark,
            landing.folder.location,
            warehouse.folder.location,
            run_time,
            scheduled=True,
        )

    weather_body = {"current": dict.fromkeys(WEATHER_KEYS, 1)}
    next_poll = "2025-11-10 16:00"
    weather_rows = [
        make_document_row(1, PULL, weather_body),
        make_document_row(2, PULL, weather_body, landed=next_poll),
    ]
    landing.land(WEATHER, make_dataframe(spark, WEATHER.documents, weather_rows))
    land(landing, make_document_row(1, PULL, [attraction(forecast=FORECAST)]))
    run_scheduled(at(PULL))
    land(landing, make_document_row(2, next_poll, [attraction()]))
    for _ in range(2):
        with pytest.raises(FailedPullError, match="^weather: NO_ANSWER$"):
            run_scheduled(at(next_poll))
    table_dfs = warehouse.read_together(RAW_WAIT_TIMES, PARK_MART, RUN_OUTCOMES)
    assert [df.count() for df in table_dfs] == [2, 1, 4]
    assert values(warehouse.read(PULL_ALERTS), "*") == [
        (at(next_poll), "weather", "NO_ANSWER", 1)
    ]
    assert warehouse.read(accuracy.CURRENT_ACCURACY).isEmpty()

    landing.land(
        WEATHER,
        make_dataframe(
            spark, WEATHER.documents, [make_document_row(3, next_poll, weather_body)]
        ),
    )
    run_scheduled(at(next_poll))
    assert warehouse.read(PULL_ALERTS).isEmpty()
    assert values(warehouse.read(accuracy.CURRENT_ACCURACY), "error_minutes") == [(15,)]


def test_accuracy_mart_applies_late_data_to_affected_partitions_only(spark, warehouse):
    def append_and_refresh(table, *rows):
        warehouse.store(table, make_dataframe(spark, table, rows))
        accuracy.update_accuracy(warehouse)
        return warehouse.read(accuracy.CURRENT_ACCURACY)

    days = "2025-11-05 12:00", "2025-11-09 12:00"
    assert append_and_refresh(
        RAW_FORECAST, *(forecast("2025-11-02", day, 30) for day in days)
    ).isEmpty()
    before_df = append_and_refresh(RAW_WAIT_TIMES, *(wait(day, 10) for day in days))
    append_and_refresh(RAW_FORECAST, forecast("2025-11-01", days[0], 99))
    append_and_refresh(RAW_FORECAST, forecast("2025-11-02", days[0], 20))
    after_df = append_and_refresh(RAW_WAIT_TIMES, wait(days[0], 50))
    metrics = values(after_df, "predicted_wait", "actual_wait", "error_minutes")
    assert metrics == [(25, 30, -5), (30, 10, 20)]
    assert any(
        "2025-11-09" in file
        for file in set(before_df.inputFiles()) & set(after_df.inputFiles())
    )
    assert accuracy.update_accuracy(warehouse) == 0
    compact_raw_tables(warehouse)
    assert_same_rows(append_and_refresh(RAW_WEATHER), after_df)


def test_readers_see_each_row_once_before_during_and_after_compaction(spark, warehouse):
    def append(time, minutes):
        warehouse.store(
            RAW_WAIT_TIMES, make_dataframe(spark, RAW_WAIT_TIMES, [wait(time, minutes)])
        )
        warehouse.store(
            RAW_WEATHER, make_dataframe(spark, RAW_WEATHER, [{"humidity_pct": minutes}])
        )

    def assert_readers_see(*expected):
        for table, column in (
            (RAW_WAIT_TIMES, "standby_wait"),
            (RAW_WEATHER, "humidity_pct"),
        ):
            for df in (warehouse.read(table), spark.sql(warehouse.relation_sql(table))):
                assert values(df, column) == [(value,) for value in expected]

    for row in (("2025-11-01", 1), (PULL, 2), (PULL, 2)):
        append(*row)
    with pytest.raises(drill.InjectedFailureError):
        compact_raw_tables(drill.FailingWarehouse(warehouse, RAW_WEATHER))
    assert_readers_see(1, 2, 2)
    assert compact_raw_tables(warehouse)[RAW_WAIT_TIMES.name] == {
        "before": 3,
        "after": 2,
    }
    assert not any(
        "2025-11-01" in folder for folder in warehouse.obsolete_folders(RAW_WAIT_TIMES)
    )
    commits = warehouse.commit_ids()
    assert compact_raw_tables(warehouse)[RAW_WEATHER.name] == {"before": 1, "after": 1}
    assert warehouse.commit_ids() == commits
    append(PULL, 3)
    assert_readers_see(1, 2, 2, 3)
    assert len(warehouse.obsolete_folders(RAW_WAIT_TIMES)) == 3


def test_history_import_into_existing_tables_is_idempotent(spark, warehouse, tmp_path):
    archive = Archive(
        spark, write_archive(tmp_path, {RAW_WAIT_TIMES: [wait(PULL)] * 2})
    )
    setup.create_missing_tables(warehouse)
    imported_counts = [
        setup.import_history(archive, warehouse)[RAW_WAIT_TIMES.name] for _ in range(2)
    ]
    assert (imported_counts, warehouse.read(RAW_WAIT_TIMES).count()) == ([2, 0], 2)


def test_apply_batch_is_idempotent_and_updates_only_affected_hours(spark, warehouse):
    def apply_and_read(batch_name, *rows):
        waits_df = make_dataframe(spark, RAW_WAIT_TIMES, rows)
        parks_df = make_dataframe(spark, PARKS, PARK_ROWS)
        incremental.apply_batch(warehouse, batch_name, waits_df, parks_df)
        return warehouse.read(incremental.PARK_HISTORY_MART)

    before_df = apply_and_read(
        "history", wait("2025-11-01"), wait("2025-11-10 14:00"), wait(PULL)
    )
    apply_and_read("late", wait(PULL, 30))
    after_df = apply_and_read("late", wait(PULL, 30))
    metrics = values(after_df, "avg_wait_minutes", "total_rides", "rides_operating")
    assert metrics == [(10, 1, 1), (10, 1, 1), (20, 1, 2)]
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "2025-11-01" in unchanged_file


def test_park_name_is_backfilled_when_park_is_added_to_directory(spark, warehouse):
    batches = [
        [wait("2025-11-01"), wait("2025-11-01", 30, park_id="p2")],
        [wait(PULL, 50)],
    ]
    for batch_id, (wait_rows, park_rows) in enumerate(zip(batches, ([], PARK_ROWS))):
        input_dfs = make_dataframe(spark, RAW_WAIT_TIMES, wait_rows), make_dataframe(
            spark, PARKS, park_rows
        )
        incremental.apply_batch(warehouse, str(batch_id), *input_dfs)
    mart_df = warehouse.read(incremental.PARK_HISTORY_MART)
    assert values(mart_df, "park_name", "avg_wait_minutes") == [
        (None, 30),
        ("Park", 10),
        ("Park", 50),
    ]


def test_onboarding_inserts_new_parks_once_and_preserves_existing_names(
    spark, warehouse
):
    warehouse.store(PARKS, make_dataframe(spark, PARKS, PARK_ROWS))
    document_rows = [
        make_document_row(1, PULL, {"name": "Renamed"}),
        make_document_row(2, PULL, {"name": "New"}, park_id="p2"),
        make_document_row(3, "2025-11-01", {"name": "Old"}, park_id="p2"),
        make_document_row(4, PULL, {"name": ""}, park_id="p3"),
    ]
    documents_df = make_dataframe(spark, LIVE_DOCUMENTS, document_rows)
    assert [
        directory.onboard_parks(warehouse, documents_df).count() for _ in range(2)
    ] == [1, 0]
    assert values(warehouse.read(PARKS), "*") == [("p1", "Park"), ("p2", "New")]


def test_export_replaces_previous_export_and_is_standard_csv(spark, warehouse):
    def export_and_read(mart):
        row_count = exports.export_mart(warehouse, mart)
        export_dir = to_local_path(
            warehouse.folder.read_text(f"exports/{mart.name}/LATEST")
        )
        (csv_path,) = export_dir.glob("*.csv")
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert (header, len(records)) == (
            [name.upper() for name in mart.columns],
            row_count,
        )
        return records

    build_marts(warehouse, warehouse, CLOCK)
    assert export_and_read(RIDE_MART) == []
    names = [' "Loop", the\\', "two\nlines\r", "Café™ ", "#1", ""]
    wait_rows = [
        wait(PULL, 50 - index, ride_name=name) for index, name in enumerate(names)
    ]
    warehouse.store(RAW_WAIT_TIMES, make_dataframe(spark, RAW_WAIT_TIMES, wait_rows))
    build_marts(warehouse, warehouse, CLOCK)
    assert [record[1] for record in export_and_read(RIDE_MART)] == names
    (park_hour,) = export_and_read(PARK_MART)
    assert park_hour == [
        "",
        "2025-11-10 15:00:00+00:00",
        "1",
        "48.0",
        "50",
        "46",
        "5",
        "0",
    ]
