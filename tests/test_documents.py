"""Tests for parsing API responses. All bodies, including the malformed ones, are synthetic."""

import json

from ridetide.sources import documents
from ridetide.sources.tables import LIVE_DOCUMENTS, WEATHER_DOCUMENTS
from tests.support import at, attraction, make_document_row, make_dataframe, values

POLL_TIME = "2025-11-10 15:00:07"
FORECAST_ITEM = {"time": "2025-11-10T21:15:00-05:00", "waitTime": 25, "percentage": 50}
CURRENT_WEATHER = dict(zip(documents.WEATHER_KEYS, [81.5, 67, 0.0, 3, 12.5]))


def parse_live_bodies(spark, bodies):
    rows = [
        make_document_row(index, POLL_TIME, body) for index, body in enumerate(bodies)
    ]
    return documents.parse_live(make_dataframe(spark, LIVE_DOCUMENTS, rows))


def collect_in_document_order(df, column):
    return [value for _, value in values(df, "document_id", column)]


def drop_key(mapping, key):
    return {name: value for name, value in mapping.items() if name != key}


def test_parse_live_reports_first_validation_error(spark):
    cases = [
        (None, "NOT_JSON"),
        ("", "NOT_JSON"),
        ('{"liveData": [', "NOT_JSON"),
        ('{"liveData": []} and more', "NOT_JSON"),
        ('{"liveData": []}, {"liveData": []}', "NOT_JSON"),
        ('{"liveData": []}]}', "NOT_JSON"),
        ('[{"liveData": []}]', "NOT_JSON"),
        ('{"liveData": []}],"x":[1', "NOT_JSON"),
        ('1],"values":[{"liveData": []}', "NOT_JSON"),
        ('{"liveData": []},{"seal":"guessed"}]', "NOT_JSON"),
        ({"error": "busy"}, "NO_PAYLOAD"),
        ({"liveData": None}, "NO_PAYLOAD"),
        ({"livedata": []}, "NO_PAYLOAD"),
        ([drop_key(attraction(), "entityType")], "MISSING_KEY"),
        ([attraction(), drop_key(attraction(), "name")], "MISSING_KEY"),
        (
            [
                attraction(
                    forecast=[FORECAST_ITEM, drop_key(FORECAST_ITEM, "percentage")]
                )
            ],
            "MISSING_KEY",
        ),
        ([], None),
        ([{"entityType": "SHOW", "forecast": [{}]}], None),
        ([attraction(None, name=None, forecast=[dict.fromkeys(FORECAST_ITEM)])], None),
        ('{"liveData": 1, "liveData": []}', None),
    ]
    bodies, reasons = zip(*cases)
    assert collect_in_document_order(
        parse_live_bodies(spark, bodies), "reason"
    ) == list(reasons)


def test_wait_rows_include_only_attractions_from_valid_documents(spark):
    valid_entries = [
        attraction("kept"),
        attraction("kept"),
        attraction("show", entityType="SHOW"),
    ]
    invalid_entries = [attraction("lost"), drop_key(attraction(), "id")]
    waits_df = documents.wait_rows(
        parse_live_bodies(spark, [valid_entries, invalid_entries])
    )
    assert (
        values(waits_df, "ride_id", "park_id", "collected_at")
        == [("kept", "p1", at(POLL_TIME))] * 2
    )


def test_wait_time_parses_to_integer_or_null(spark):
    cases = [
        (5, 5),
        ("25", 25),
        (-1, -1),
        (30.0, 30),
        (2.5, None),
        ("n/a", None),
        (True, None),
    ]
    cases += [(2**31, None), ("1d", None), ([5], None), (None, None)]
    snapshots_df = documents.snapshots(
        parse_live_bodies(spark, [[attraction(minutes=raw)] for raw, _ in cases])
    )
    assert collect_in_document_order(snapshots_df, "standby_wait") == [
        expected for _, expected in cases
    ]


def test_missing_queue_fields_yield_null_wait(spark):
    queues = [
        None,
        {},
        "closed",
        {"STANDBY": None},
        {"STANDBY": []},
        {"standby": {"waitTime": 5}},
    ]
    entries = [
        drop_key(attraction(), "queue"),
        *[attraction(queue=queue) for queue in queues],
    ]
    waits_df = documents.wait_rows(parse_live_bodies(spark, [entries]))
    assert values(waits_df, "ride_id", "standby_wait") == [("r1", None)] * len(entries)


def test_forecast_timestamp_requires_utc_offset(spark):
    cases = {
        "2025-11-10T21:15:00-05:00": at("2025-11-11 02:15"),
        "2025-11-10T21:15Z": at("2025-11-10 21:15"),
        "2025-11-10T09:00:00.000001+05:30": at("2025-11-10 03:30:00.000001"),
        "2025-11-10T21:15:00": None,
        "2025-02-30T00:00:00Z": None,
        "now": None,
    }
    bodies = [[attraction(forecast=[FORECAST_ITEM | {"time": time}])] for time in cases]
    items_df = documents.explode_forecast_items(parse_live_bodies(spark, bodies))
    assert collect_in_document_order(items_df, "forecasted_time") == list(
        cases.values()
    )


def test_ride_name_is_unaffected_by_json_formatting_and_escaping(spark):
    name = ' "Café", \\ \n\U0001f3a2 '
    payload = {"liveData": [attraction(name=name)]}
    bodies = [json.dumps(payload), json.dumps(payload, indent=2, ensure_ascii=False)]
    assert (
        values(documents.wait_rows(parse_live_bodies(spark, bodies)), "ride_name")
        == [(name,)] * 2
    )


def test_weather_requires_all_keys_but_allows_null_values(spark):
    bodies = [
        CURRENT_WEATHER,
        CURRENT_WEATHER | {"temperature_2m": None},
        drop_key(CURRENT_WEATHER, "precipitation"),
        7,
    ]
    rows = [
        make_document_row(index, POLL_TIME, {"current": body})
        for index, body in enumerate(bodies)
    ]
    weather_df = documents.parse_weather(make_dataframe(spark, WEATHER_DOCUMENTS, rows))
    assert collect_in_document_order(weather_df, "reason") == [
        None,
        None,
        "MISSING_KEY",
        "NO_PAYLOAD",
    ]
    assert values(documents.weather_rows(weather_df), "*") == [
        (at(POLL_TIME), None, 67, 0.0, 3, 12.5),
        (at(POLL_TIME), 81.5, 67, 0.0, 3, 12.5),
    ]
