"""Test the staging views, marts and dashboard against hand-calculated results."""

import pytest

from ridetide.dashboard import panels
from ridetide.dashboard.refresh import read_panel, refresh_dashboard
from ridetide.dashboard.tiles import tiles
from ridetide.models import build, marts
from ridetide.models.staging import STG_FORECAST, STG_WAIT_TIMES, STG_WEATHER
from ridetide.sources.archive import Archive
from ridetide.sources.tables import PARKS, RAW_WAIT_TIMES, RAW_WEATHER
from ridetide.sources.warehouse import Warehouse
from tests.support import (
    at,
    make_dataframe,
    collect_records,
    values,
    wait,
    write_archive,
)

CLOCK = at("2025-11-10")
NOON = at("2025-11-09 12:00")
ONE = at("2025-11-09 13:00")
TABLES = {
    PARKS: [
        {"park_id": "p1", "park_name": "Twin Park"},
        {"park_id": "p2", "park_name": "Twin Park"},
        {"park_id": "p3", "park_name": "Pier"},
    ],
    RAW_WAIT_TIMES: [
        wait("2025-11-08 23:59:59.999999", 500),
        wait("2025-11-09 00:00", 5, "r3", park_id="p3"),
        wait("2025-11-09 12:00", 10),
        wait("2025-11-09 12:30", 61, park_id="p2", ride_name="Renamed"),
        wait("2025-11-09 12:00", 0, "r2", status="CLOSED"),
        wait("2025-11-09 12:00", None, "r4", status="CLOSED"),
        wait("2025-11-09 13:00", 20, "r5", park_id="unlisted"),
        wait("2025-11-09 13:00", 40, "r3", park_id="p3"),
    ],
    RAW_WEATHER: [
        {"collected_at": at("2025-11-09 12:10"), "temperature_f": 70.0},
        {"collected_at": at("2025-11-09 12:50"), "temperature_f": 80.0},
    ],
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    archive = Archive(spark, write_archive(tmp_path_factory.mktemp("by_hand"), TABLES))
    warehouse = Warehouse.temporary(spark)
    build.build_models(archive, warehouse, CLOCK)
    refresh_dashboard(warehouse, archive.read(RAW_WEATHER), ["Twin Park", "No Data"])
    return warehouse


def derived(spark, view, rows, column):
    return [
        row[column]
        for row in collect_records(view.derive(make_dataframe(spark, view.table, rows)))
    ]


def collect_mart_rows(warehouse, mart):
    return [
        tuple(row.values())
        for row in collect_records(build.read_sorted_mart(warehouse, mart))
    ]


def test_wait_category_upper_bounds_are_inclusive(spark):
    cases = {None: "NO_DATA", -1: "SHORT", 15: "SHORT", 16: "MODERATE", 30: "MODERATE"}
    cases |= {31: "LONG", 60: "LONG", 61: "VERY_LONG"}
    rows = [{"standby_wait": minutes} for minutes in cases]
    assert derived(spark, STG_WAIT_TIMES, rows, "wait_category") == list(cases.values())


def test_precipitation_takes_precedence_over_weather_code(spark):
    cases = {
        (0.1, 95): "RAINY",
        (0, 95): "STORMY",
        (0, 94): "DRIZZLE",
        (0, 61): "DRIZZLE",
    }
    cases |= {
        (0, 60): "CLOUDY",
        (0, 3): "CLOUDY",
        (0, 2): "CLEAR",
        (None, None): "CLEAR",
    }
    rows = [{"precipitation_mm": rain, "weather_code": code} for rain, code in cases]
    assert derived(spark, STG_WEATHER, rows, "weather_condition") == list(
        cases.values()
    )


def test_temperature_category_lower_bounds_are_inclusive(spark):
    cases = {
        95: "VERY_HOT",
        94.9: "HOT",
        85: "HOT",
        75: "WARM",
        65: "MILD",
        64.9: "COOL",
    }
    cases |= {None: "COOL", float("nan"): "VERY_HOT"}
    rows = [{"temperature_f": temperature} for temperature in cases]
    assert derived(spark, STG_WEATHER, rows, "temp_category") == list(cases.values())


def test_forecasts_use_park_timezone_across_dst_transition(spark):
    times = [
        "2025-11-02 03:59",
        "2025-11-02 05:30",
        "2025-11-02 06:30",
        "2025-11-03 04:59",
    ]
    rows = [{"forecasted_time": at(time)} for time in times] + [{}]
    assert derived(spark, STG_FORECAST, rows, "hour_of_day") == [23, 1, 1, 23, None]
    assert derived(spark, STG_FORECAST, rows, "day_of_week") == [
        "Sat",
        "Sun",
        "Sun",
        "Sun",
        None,
    ]


def test_park_mart_counts_distinct_rides_and_rows_per_status(built):
    assert collect_mart_rows(built, marts.PARK_MART) == [
        ("Pier", ONE, 1, 40, 40, 40, 1, 0),
        (None, ONE, 1, 20, 20, 20, 1, 0),
        ("Twin Park", NOON, 2, 23.666667, 61, 0, 2, 1),
        ("Pier", at("2025-11-09"), 1, 5, 5, 5, 1, 0),
    ]


def test_ride_mart_has_one_row_per_name_for_renamed_ride(built):
    assert collect_mart_rows(built, marts.RIDE_MART) == [
        ("r1", "Renamed", "Twin Park", 1, 61, 61, 61, 1),
        ("r3", "Ride r3", "Pier", 2, 22.5, 40, 5, 0),
        ("r5", "Ride r5", None, 1, 20, 20, 20, 0),
        ("r1", "Ride r1", "Twin Park", 1, 10, 10, 10, 0),
    ]


def test_weather_mart_keeps_all_hours_with_one_row_per_reading(built):
    mart_df = built.read(marts.WEATHER_MART).filter("park_name = 'Twin Park'")
    assert values(mart_df, "avg_wait_minutes", "temperature_f", "temp_category") == [
        (35.5, 70, "MILD"),
        (35.5, 80, "WARM"),
        (500, None, None),
    ]


def test_dashboard_refresh_stores_every_panel(built):
    assert dict(values(read_panel(built, "tiles"), "*")) == {
        "total_snapshots": "4",
        "avg_wait": "22 min",
        "peak_wait": "61 min",
        "parks_tracked": "2",
        **dict.fromkeys(["temperature", "humidity", "conditions", "precipitation"]),
    }
    ranking = values(
        read_panel(built, "park_ranking"), "position", "park_name", "avg_wait_minutes"
    )
    assert ranking == [(1, "Twin Park", 23.666667), (2, "Pier", 22.5)]
    assert values(read_panel(built, "busiest_rides"), "position", "ride_name")[0] == (
        1,
        "Renamed",
    )
    hourly_df = read_panel(built, "waits_by_hour")
    assert values(hourly_df, "hour_collected", "twin_park", "no_data") == [
        (NOON, 23.666667, None)
    ]
    series = values(read_panel(built, "temperature_series"), "*")
    assert series == [(NOON, 70, 35.5), (NOON, 80, 35.5)]


def test_tiles_round_half_to_even(spark):
    park_hours = [
        {"park_name": "P", "avg_wait_minutes": 1200.5, "max_wait_minutes": 1300}
    ] * 1234
    reading = {"temperature_f": 81.5, "humidity_pct": 67, "precipitation_mm": 0.25}
    weather_df = make_dataframe(spark, RAW_WEATHER, [reading | {"collected_at": NOON}])
    weather_mart_df = make_dataframe(spark, marts.WEATHER_MART, [{"wait_hour": NOON}])
    kpis_df = panels.compute_kpis(make_dataframe(spark, marts.PARK_MART, park_hours))
    assert dict(
        values(
            tiles(kpis_df, panels.get_current_conditions(weather_mart_df, weather_df)),
            "*",
        )
    ) == {
        "total_snapshots": "1,234",
        "avg_wait": "1200 min",
        "peak_wait": "1300 min",
        "parks_tracked": "1",
        "temperature": "82°F",
        "humidity": "67%",
        "conditions": "RAINY",
        "precipitation": "0.2mm",
    }
