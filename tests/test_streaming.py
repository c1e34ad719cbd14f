"""Tests for late data, crashes and restarts across micro-batches, using synthetic input."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from ridetide.plans.incremental import PARK_HISTORY_MART
from ridetide.plans.loads import load_new_documents
from ridetide.sources.landing import LIVE
from ridetide.sources.tables import (
    LIVE_DOCUMENTS,
    PARKS,
    RAW_FORECAST,
    RAW_WAIT_TIMES,
    RAW_WEATHER,
)
from ridetide.streaming import closed_hours, forecast_error, ingestion, marts, rides
from ridetide.streaming.job import CheckpointMismatchError
from ridetide.streaming.landing_health import LANDING_HEALTH, landing_health_job
from ridetide.streaming.live import create_live_job
from tests.support import (
    at,
    attraction,
    make_document_row,
    make_dataframe,
    values,
    wait,
)

NOON = "2025-11-10 12:00"


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, parent_dir, table):
        self._spark = spark
        self._table = table
        self._folder = parent_dir / table.name
        self._folder.mkdir()
        self.stream = spark.readStream.schema(table.schema).parquet(str(self._folder))

    def add(self, *rows):
        make_dataframe(self._spark, self._table, rows).write.parquet(
            str(self._folder), mode="append"
        )


@pytest.fixture
def waits(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, RAW_WAIT_TIMES)


def run_job_with_crash(job, warehouse, after_commit):
    """Run a job and inject a crash before Spark checkpoints the micro-batch as complete."""

    def apply_and_crash(commit, batch):
        job.apply(commit, batch)
        if after_commit:
            commit.publish()
        raise InterruptedError("planned crash")

    with pytest.raises(StreamingQueryException, match="planned crash"):
        replace(job, apply=apply_and_crash).catch_up(warehouse)


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_applied_exactly_once_after_crash(waits, warehouse, after_commit):
    job = marts.trailing_day_job(waits.stream)
    waits.add(wait(NOON))
    run_job_with_crash(job, warehouse, after_commit)
    job.catch_up(warehouse)
    assert values(warehouse.read(marts.TRAILING_DAY_WAITS), "snapshots") == [(1,)] * 24


def test_ride_board_keeps_latest_state_after_crash_and_late_rows(waits, warehouse):
    job = rides.ride_board_job(waits.stream)
    waits.add(wait(NOON, None, status="DOWN"), wait(NOON, 5, "r2"))
    run_job_with_crash(job, warehouse, after_commit=True)
    waits.add(wait("2025-10-01", 99))
    job.catch_up(warehouse)
    board = warehouse.read(rides.RIDE_BOARD)
    assert values(board, "ride_id", "status", "standby_wait", "last_operating_at") == [
        ("r1", "DOWN", None, at("2025-10-01")),
        ("r2", "OPERATING", 5, at(NOON)),
    ]


def test_late_row_merges_two_alerts_across_midnight(waits, warehouse):
    def run_and_collect_alerts(*rows):
        waits.add(*rows)
        rides.long_wait_alerts_job(waits.stream).catch_up(warehouse)
        return values(
            warehouse.read(rides.LONG_WAIT_ALERTS), "started_at", "pulls", "peak_wait"
        )

    evening_rows = [wait(f"2025-11-09 {hour}:00", 70) for hour in range(20, 24)]
    night_rows = [wait(f"2025-11-10 0{hour}:00", 80) for hour in range(1, 5)]
    start = at("2025-11-09 20:00")
    assert run_and_collect_alerts(*evening_rows, *night_rows) == [
        (start, 4, 70),
        (at("2025-11-10 01:00"), 4, 80),
    ]
    assert run_and_collect_alerts(
        wait("2025-11-10", 61), wait("2025-11-10 01:00", 95)
    ) == [(start, 9, 95)]


def test_deduplication_drops_late_duplicates_and_keeps_new_late_rows(waits, warehouse):
    existing_row = wait("2025-01-01", None, None)
    new_row = wait("2025-01-01", 1, None)
    for batch in ([existing_row, wait(NOON)], [existing_row, new_row, new_row]):
        waits.add(*batch)
        ingestion.dedupe_job(waits.stream).catch_up(warehouse)
    stored_df = warehouse.read(ingestion.DISTINCT_SNAPSHOTS)
    assert values(stored_df, "standby_wait") == [(None,), (1,), (10,)]


def test_either_stream_updates_weather_mart_independently(
    spark, tmp_path, waits, warehouse
):
    def run_and_collect_mart(source, row):
        source.add(row)
        marts.weather_mart_job(waits.stream, weather.stream, warehouse).catch_up(
            warehouse
        )
        return values(
            warehouse.read(marts.LIVE_WEATHER_MART), "max_wait_minutes", "temperature_f"
        )

    weather = FileStreamSource(spark, tmp_path, RAW_WEATHER)
    later_time = at("2025-11-10 12:30")
    assert (
        run_and_collect_mart(weather, {"collected_at": at(NOON), "temperature_f": 70.0})
        == []
    )
    assert run_and_collect_mart(waits, wait(NOON)) == [(10, 70)]
    assert run_and_collect_mart(
        weather, {"collected_at": later_time, "temperature_f": 60.0}
    ) == [(10, 60)]


def test_forecasts_join_to_previously_ingested_waits(spark, tmp_path, waits, warehouse):
    forecasts = FileStreamSource(spark, tmp_path, RAW_FORECAST)
    job = forecast_error.forecast_error_job(waits.stream, forecasts.stream)
    waits.add(wait(NOON, 10), wait(NOON, 30))
    job.catch_up(warehouse)
    for collected_at, minutes in {"08:59": 500, "09:00": 25, "12:00": 500}.items():
        timestamps = {
            "collected_at": at(f"2025-11-10 {collected_at}"),
            "forecasted_time": at(NOON),
        }
        forecasts.add({"ride_id": "r1", "wait_time": minutes} | timestamps)
    job.catch_up(warehouse)
    errors = warehouse.read(forecast_error.FORECAST_ERROR)
    assert values(errors, "pairs", "bias", "mean_absolute_error") == [(2, 5, 10)]


def test_closed_hour_ignores_late_waits_until_restated_by_backfill(
    spark, tmp_path, warehouse
):
    def run_and_collect_published_hours(number, event_time, minutes, landed_at):
        documents.add(
            make_document_row(
                number,
                event_time,
                [attraction(minutes=minutes)],
                f"2025-11-10 {landed_at}",
            )
        )
        closed_hours.closed_hours_job(documents.stream).catch_up(warehouse)
        hours = closed_hours.read_published_hours(warehouse)
        return values(hours, "on_time_documents", "late_documents", "avg_wait_minutes")

    documents = FileStreamSource(spark, tmp_path, LIVE_DOCUMENTS)
    assert run_and_collect_published_hours(1, NOON, 10, "13:59:59.999999") == []
    assert run_and_collect_published_hours(2, "2025-11-10 15:00", 5, "15:00") == [
        (1, 0, 10)
    ]
    assert run_and_collect_published_hours(3, NOON, 90, "14:00") == [(1, 1, 10)]
    restated_df = closed_hours.restate_hours(warehouse)
    assert values(restated_df, "published_avg_wait", "avg_wait_minutes") == [(10, 50)]


@pytest.mark.parametrize("overtaken_by", ["03:01", "23:00"])
def test_document_lateness_is_independent_of_processing_order(
    spark, tmp_path, warehouse, overtaken_by
):
    documents = FileStreamSource(spark, tmp_path, LIVE_DOCUMENTS)
    for minutes, landed_at in ((90, overtaken_by), (10, "02:59")):
        body = [attraction(minutes=minutes)]
        documents.add(
            make_document_row(
                minutes, "2025-11-10 01:00", body, f"2025-11-10 {landed_at}"
            )
        )
        closed_hours.closed_hours_job(documents.stream).catch_up(warehouse)
    assert warehouse.read(closed_hours.OPEN_HOURS).count() == (overtaken_by == "03:01")
    closed_hours.close_all_hours(warehouse)
    hours = closed_hours.read_published_hours(warehouse)
    assert values(hours, "on_time_documents", "late_documents", "avg_wait_minutes") == [
        (1, 1, 10)
    ]


def test_landing_health_counts_out_of_order_documents(spark, tmp_path, warehouse):
    documents = FileStreamSource(spark, tmp_path, LIVE_DOCUMENTS)
    for document_row in (
        make_document_row(1, NOON, []),
        make_document_row(2, NOON, [], "2030-01-01"),
        make_document_row(3, "2025-10-01", [], park_id="p2"),
        make_document_row(4, NOON, "broken", "2025-11-10 12:30"),
    ):
        documents.add(document_row)
        landing_health_job(documents.stream).catch_up(warehouse)
    assert values(
        warehouse.read(LANDING_HEALTH).filter("year(landing_hour) = 2025"), "*"
    ) == [
        ("p1", at(NOON), 2, 1, 30),
        ("p2", at("2025-10-01"), 1, 0, 0),
    ]


def test_job_with_new_checkpoint_loads_exactly_once_or_raises(
    spark, landing, warehouse, monkeypatch
):
    def land_document(number):
        document_row = make_document_row(number, NOON, [attraction(minutes=number)])
        landing.land(LIVE, make_dataframe(spark, LIVE_DOCUMENTS, [document_row]))

    land_document(1)
    ingest_job, health_job = (
        create_live_job(name, landing, warehouse)
        for name in ("ingest", "landing_health")
    )
    ingest_job.catch_up(warehouse)
    health_job.catch_up(warehouse)
    monkeypatch.setattr("ridetide.streaming.job.CHECKPOINTS", "_other_checkpoints")
    land_document(2)
    ingest_job.catch_up(warehouse)
    assert values(warehouse.read(RAW_WAIT_TIMES), "standby_wait") == [(1,), (2,)]
    with pytest.raises(CheckpointMismatchError):
        health_job.catch_up(warehouse)


@pytest.mark.parametrize("mart", [PARK_HISTORY_MART, marts.LIVE_WEATHER_MART])
def test_onboarded_park_name_is_backfilled_into_earlier_hours(
    spark, tmp_path, waits, warehouse, mart
):
    weather = FileStreamSource(spark, tmp_path, RAW_WEATHER)
    job = {
        PARK_HISTORY_MART: marts.park_hour_job(waits.stream, warehouse),
        marts.LIVE_WEATHER_MART: marts.weather_mart_job(
            waits.stream, weather.stream, warehouse
        ),
    }[mart]
    waits.add(wait("2025-11-01", 10), wait("2025-11-01", 30, park_id="p2"))
    job.catch_up(warehouse)
    warehouse.store(
        PARKS, make_dataframe(spark, PARKS, [{"park_id": "p1", "park_name": "Pier"}])
    )
    waits.add(wait(NOON, 50))
    job.catch_up(warehouse)
    actual = values(warehouse.read(mart), "park_name", "avg_wait_minutes")
    assert actual == [(None, 30), ("Pier", 10), ("Pier", 50)]


def test_batch_rewrites_only_affected_ride_board_buckets(waits, warehouse):
    def run_and_list_files(*rows):
        waits.add(*rows)
        rides.ride_board_job(waits.stream).catch_up(warehouse)
        return set(warehouse.read(rides.RIDE_BOARD).inputFiles())

    initial_files = run_and_list_files(
        *(wait(NOON, 5, f"r{number}") for number in range(20))
    )
    assert (
        len(initial_files) > 10
        and len(initial_files - run_and_list_files(wait(NOON, 9))) == 1
    )
    assert values(warehouse.read(rides.RIDE_BOARD), "standby_wait") == [(5,)] * 19 + [
        (9,)
    ]


def test_alternating_batch_and_streaming_loads_ingest_exactly_once(
    spark, landing, warehouse
):
    def run_streaming_load():
        ingestion.ingest_job({LIVE: landing.stream(LIVE)}).catch_up(warehouse)

    def run_batch_load():
        load_new_documents(landing, warehouse)

    for number, run_load in enumerate(
        [run_batch_load, run_streaming_load, run_batch_load]
    ):
        document_row = make_document_row(number, NOON, [attraction(minutes=number)])
        landing.land(LIVE, make_dataframe(spark, LIVE_DOCUMENTS, [document_row]))
        run_load()
    assert values(warehouse.read(RAW_WAIT_TIMES), "standby_wait") == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    ("name", "table", "rows"),
    [
        ("ingest", RAW_WAIT_TIMES, 5),
        ("dedupe_snapshots", ingestion.DISTINCT_SNAPSHOTS, 4),
        ("park_hour_mart", PARK_HISTORY_MART, 4),
        ("trailing_day_waits", marts.TRAILING_DAY_WAITS, 27),
        ("weather_mart", marts.LIVE_WEATHER_MART, 4),
        ("closed_hours", closed_hours.CLOSED_HOURS, 1),
        ("ride_board", rides.RIDE_BOARD, 1),
        ("long_wait_alerts", rides.LONG_WAIT_ALERTS, 1),
        ("forecast_error", forecast_error.FORECAST_ERROR, 1),
        ("landing_health", LANDING_HEALTH, 4),
    ],
)
def test_every_job_runs_on_landing_folder(spark, landing, warehouse, name, table, rows):
    forecast = [{"time": "2025-11-10T15:00:00Z", "waitTime": 60, "percentage": 80}]
    document_rows = [
        make_document_row(
            number, f"2025-11-10 {hour}:00", [attraction(minutes=70, forecast=forecast)]
        )
        for number, hour in enumerate([12, 13, 14, 15, 15])
    ]
    landing.land(LIVE, make_dataframe(spark, LIVE_DOCUMENTS, document_rows))
    create_live_job(name, landing, warehouse).catch_up(warehouse)
    assert warehouse.read(table).count() == rows
