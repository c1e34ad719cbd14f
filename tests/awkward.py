"""Generate a small archive of edge cases: ties, boundary values, nulls and malformed documents.

All data is synthetic, including the corrupted bodies.
"""

import json
import random
from datetime import datetime, timedelta

from ridetide.defaults import HOME_PARKS
from ridetide.sources.tables import (
    LIVE_DOCUMENTS,
    PARKS,
    RAW_FORECAST,
    RAW_WAIT_TIMES,
    RAW_WEATHER,
    RIDE_LOCATIONS,
    WEATHER_DOCUMENTS,
    Table,
)
from tests.support import at

NAN, INFINITY = float("nan"), float("inf")
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
TICK = timedelta(microseconds=1)

# Two IDs share a name, one park has no data, and two parks are missing from the parks table.
PARK_NAMES_BY_ID = {
    "a": HOME_PARKS[0],
    "b": HOME_PARKS[0],
    "c": HOME_PARKS[1],
    "d": ' "D", \n',
    "e": "E",
}
PARK_IDS = ["a", "a", "b", "c", "d", "x", "y"]

# The last two IDs sort differently by code point than by UTF-16 code unit.
RIDE_IDS = [
    None,
    "",
    "r1",
    "R1",
    "r1 ",
    "r2",
    "r3",
    "r4",
    "r5",
    "#6",
    "～",
    "\U0001f3a2",
]
RIDE_NAMES = [
    *[None, "", "  ", "Loop", " loop ", "LOOP\t", "Café", "Café", "～", "\U0001f3a2"],
    *['Say "hi", twice', "back\\slash\\", 'a\\"b', "two\nlines", "cr\rlf\r\n"],
    *['"', "NULL", "x" * 5000],
]
STATUSES = [
    *["OPERATING"] * 14,
    "DOWN",
    "DOWN",
    "DOWN",
    "CLOSED",
    "operating",
    "OPERATING ",
    None,
]
WAIT_MINUTES = [None, -5, 0, 5, 5, 10, 10, 15, 15, 16, 30, 31, 60, 61, 75, 90, 1440]
LANE_STATES = [None, "AVAILABLE", "AVAILABLE", "FINISHED", "TEMP_FULL", "available"]
OFFSETS_WITHIN_HOUR = [
    timedelta(0),
    timedelta(0),
    timedelta(0),
    TICK,
    30 * MINUTE,
    HOUR - TICK,
]

JSON_NUMBERS = [
    5,
    20,
    70,
    70,
    -1,
    "25",
    "2.5",
    2.5,
    30.0,
    "n/a",
    "",
    "NaN",
    True,
    None,
    [1],
    2**40,
]
JSON_TIMES = [
    *[
        "2025-11-10T21:15:00-05:00",
        "2025-11-11T02:15:00Z",
        "2025-11-10T09:00:00.123456+05:30",
    ],
    *[
        "2025-11-10T21:15:00",
        "2025-11-10",
        "2025-13-40T00:00:00Z",
        "soon",
        1762800000,
        None,
    ],
]
MALFORMED_BODIES = [
    *[
        None,
        "",
        "null",
        "[]",
        "7",
        "<html>502</html>",
        '{"liveData": [{"id"',
        "{'liveData': []}",
    ],
    *[
        '{"liveData": []} trailing',
        '[{"liveData": []}]',
        '{"error": true}',
        '{"LiveData": []}',
    ],
    *[
        '{"name": "Only Named", "liveData": {}, "current": []}',
        '{"liveData": "[]", "current": 1}',
    ],
    *['{"liveData": [null], "current": {}}', '{"liveData": [{"entitytype": "SHOW"}]}'],
]


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    """Return the generated rows for each archive table."""
    draw = random.Random(seed)
    hours = [at("2025-10-25") + offset * HOUR for offset in range(16 * 24 + 3)]
    poll_times = _generate_poll_times(draw, hours)
    document_poll_times = draw.sample(poll_times, 10) + _generate_poll_times(
        draw, hours[-8:]
    )
    document_poll_times.append(at("2025-11-10 11:00"))
    return {
        PARKS: [
            {"park_id": park_id, "park_name": name}
            for park_id, name in PARK_NAMES_BY_ID.items()
        ],
        RAW_WAIT_TIMES: _simulate_late_and_duplicate_rows(
            draw, _generate_wait_rows(draw, poll_times)
        ),
        RAW_FORECAST: _simulate_late_and_duplicate_rows(
            draw, _generate_forecast_rows(draw, poll_times)
        ),
        RAW_WEATHER: _simulate_late_and_duplicate_rows(
            draw, _generate_weather_rows(draw, _generate_poll_times(draw, hours))
        ),
        RIDE_LOCATIONS: _generate_location_rows(draw),
        LIVE_DOCUMENTS: _generate_document_rows(
            draw, document_poll_times * 8, _generate_live_body
        ),
        WEATHER_DOCUMENTS: _generate_document_rows(
            draw, document_poll_times * 3, _generate_weather_body
        ),
    }


def _generate_poll_times(draw: random.Random, hours: list[datetime]) -> list[datetime]:
    counts = draw.choices([0, 1, 2], [2, 7, 1], k=len(hours))
    return sorted(
        {
            h + draw.choice(OFFSETS_WITHIN_HOUR)
            for h, n in zip(hours, counts)
            for _ in range(n)
        }
    )


def _simulate_late_and_duplicate_rows(
    draw: random.Random, rows: list[dict]
) -> list[dict]:
    rows = rows + draw.choices(rows, k=len(rows) // 10)
    delays = draw.choices([0, 200], [4, 1], k=len(rows))
    arrival_times = [
        row["collected_at"] + delay * HOUR for row, delay in zip(rows, delays)
    ]
    return [
        row for _, row in sorted(zip(arrival_times, rows), key=lambda pair: pair[0])
    ]


def _generate_wait_rows(draw: random.Random, poll_times: list[datetime]) -> list[dict]:
    column_specs = {
        "ride_name": (RIDE_NAMES, 0.005),
        "status": (STATUSES, 0.4),
        "standby_wait": (WAIT_MINUTES, 0.5),
        "lightning_lane_state": (LANE_STATES, 0.3),
    }
    rows = []
    for index, ride_id in enumerate(RIDE_IDS):
        row = {
            "ride_id": ride_id,
            "park_id": PARK_IDS[index % len(PARK_IDS)],
            "status": "OPERATING",
        }
        row |= {"ride_name": f"Ride {index}", "standby_wait": 65}
        change_rate_factor = 0.05 if index % 5 == 3 else 1
        for poll_time in poll_times:
            for column, (values, change_rate) in column_specs.items():
                if draw.random() < change_rate * change_rate_factor:
                    row[column] = draw.choice(values)
            row["collected_at"] = poll_time
            return_times = [None, poll_time - HOUR, poll_time + 95 * MINUTE]
            row["lightning_lane_return_start"] = draw.choice(return_times)
            if draw.random() < 0.9:
                rows.append(dict(row))
            if draw.random() < 0.1 * change_rate_factor:
                column = draw.choice(
                    ["status", "standby_wait", "lightning_lane_state", "park_id"]
                )
                rows.append(
                    row | {column: draw.choice(column_specs.get(column, [PARK_IDS])[0])}
                )
    last_snapshot = {
        "status": "OPERATING",
        "standby_wait": 90,
        "collected_at": poll_times[-1],
        "park_id": "d",
    }
    return rows + [
        last_snapshot | {"ride_id": draw.choice(RIDE_IDS), "ride_name": name}
        for name in RIDE_NAMES
    ]


def _generate_forecast_rows(
    draw: random.Random, poll_times: list[datetime]
) -> list[dict]:
    return [
        {
            "ride_id": ride_id,
            "ride_name": draw.choice(RIDE_NAMES[:4]),
            "park_id": park_id,
            "forecasted_time": draw.choice(
                [target_hour] * 8 + [target_hour + 30 * MINUTE, None]
            ),
            "wait_time": draw.choice([target_hour.hour * 3] * 20 + WAIT_MINUTES),
            "percentage": draw.choice([50.0] * 6 + [NAN, NAN, None, 120.5]),
            "collected_at": poll_time,
        }
        for poll_time in poll_times
        for ride_id, park_id in list(zip(RIDE_IDS, PARK_IDS))[:5]
        if draw.random() < 0.8
        for target_hour in [
            poll_time.replace(minute=0, second=0, microsecond=0) + n * HOUR
            for n in range(5)
        ]
    ]


def _generate_weather_rows(
    draw: random.Random, poll_times: list[datetime]
) -> list[dict]:
    temperatures = [64.9, 65.0, 74.9, 75.0, 80.5, 85.0, 94.9, 95.0]
    return [
        {
            "collected_at": poll_time,
            "temperature_f": draw.choice([*temperatures * 2, None, NAN, INFINITY]),
            "humidity_pct": draw.choice([40, 40, 55, 70, 100, None]),
            "precipitation_mm": draw.choice([*[0.0] * 8, 0.25, 3.0, -1.0, None, NAN]),
            "weather_code": draw.choice([0, 2, 3, 60, 61, 94, 95, None]),
            "wind_speed_kmh": draw.choice([0.0, 4.5, 12.0, 12.0, 30.0, None]),
        }
        for poll_time in poll_times + draw.sample(poll_times, len(poll_times) // 3)
    ]


def _generate_location_rows(draw: random.Random) -> list[dict]:
    coords = [
        (28.5, -81.5),
        (28.5001, -81.4999),
        (-90.0, 180.0),
        (0.0, -0.001),
        (-33.3, 0.0),
    ]
    coords += [(0.0, 0.0), (None, 1.0), (NAN, 1.0), (90.1, 0.0), (1.0, -180.5)]
    ride_ids = draw.sample(RIDE_IDS[1:], len(coords))
    return [
        {"ride_id": ride_id, "latitude": lat, "longitude": lon}
        for ride_id, (lat, lon) in zip(ride_ids, coords)
    ]


def _generate_document_rows(
    draw: random.Random, poll_times: list[datetime], make_body
) -> list[dict]:
    def generate_body(ensure_ascii: bool) -> str | None:
        if draw.random() < 0.3:
            return draw.choice(MALFORMED_BODIES)
        return json.dumps(
            make_body(draw), indent=draw.choice([None, 2]), ensure_ascii=ensure_ascii
        )

    delays = [MINUTE, MINUTE, HOUR, 2 * HOUR - TICK, 2 * HOUR, 20 * HOUR]
    return [
        {
            "document_id": document_id,
            "park_id": draw.choice(PARK_IDS),
            "collected_at": poll_time,
            "landed_at": poll_time + draw.choice(delays),
            "body": generate_body(ensure_ascii=document_id < 50),
        }
        for document_id, poll_time in enumerate(poll_times)
    ]


def _drop_random_keys(draw: random.Random, drop_rate: float, **fields: object) -> dict:
    return {key: value for key, value in fields.items() if draw.random() >= drop_rate}


def _generate_live_body(draw: random.Random) -> dict:
    def maybe_corrupt(value: object) -> object:
        return draw.choice([*[value] * 8, None, "n/a", {}, []])

    def generate_forecast_item() -> dict:
        minutes, percentage = draw.choices(JSON_NUMBERS, k=2)
        time = draw.choice(JSON_TIMES)
        return _drop_random_keys(
            draw, 0.005, time=time, waitTime=minutes, percentage=percentage
        )

    def generate_entry() -> dict:
        lane = {
            "state": draw.choice([*LANE_STATES, 1]),
            "returnStart": draw.choice(JSON_TIMES),
        }
        standby = {"waitTime": draw.choice(JSON_NUMBERS)}
        queue = _drop_random_keys(
            draw,
            0.2,
            STANDBY=maybe_corrupt(standby),
            RETURN_TIME=maybe_corrupt(lane),
            standby=None,
        )
        entity_type = draw.choice([*["ATTRACTION"] * 8, "SHOW", "attraction", None])
        name = draw.choice([*RIDE_NAMES, {"en": "Loop"}])
        status = draw.choice([*STATUSES, False])
        required_fields = _drop_random_keys(
            draw, 0.01, id=draw.choice(RIDE_IDS), name=name, entityType=entity_type
        )
        forecast = maybe_corrupt([generate_forecast_item(), generate_forecast_item()])
        return required_fields | _drop_random_keys(
            draw, 0.1, status=status, queue=maybe_corrupt(queue), forecast=forecast
        )

    entries = [generate_entry() for _ in range(draw.randrange(7))]
    return {
        "name": draw.choice(["Old Name", " New Name ", "", None, 5]),
        "liveData": entries,
    }


def _generate_weather_body(draw: random.Random) -> dict:
    keys = ["temperature_2m", "relative_humidity_2m", "precipitation", "weather_code"]
    current = {
        key: draw.choice(JSON_NUMBERS) for key in [*keys, "wind_speed_10m", "interval"]
    }
    return {"timezone": "GMT", "current": _drop_random_keys(draw, 0.03, **current)}
