"""Test polling without network access. All URLs and responses are synthetic."""

import io
import urllib.request
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from ridetide.sources import polling
from ridetide.sources.landing import LIVE, WEATHER
from ridetide.sources.tables import PARKS
from tests.support import at, make_dataframe, values

POLL_TIME = at("2025-11-10 15:00:07.000001")
URL = "https://waits.example"


def test_poll_lands_one_document_per_park_even_without_response(spark, landing):
    responses = {
        f"{URL}/p1": "first",
        f"{URL}/a%20b%2Fc": "second",
        f"{URL}/weather": "sunny",
    }
    config = polling.PollingConfig(
        URL + "/{park_id}", f"{URL}/weather", responses.get, parks_per_task=2
    )
    parks_df = make_dataframe(
        spark, PARKS, [{"park_id": park_id} for park_id in ("p1", "a b/c", "silent")]
    )
    landed_df = polling.poll(parks_df, config, landing, POLL_TIME)
    assert len(set(values(landed_df, "document_id"))) == 4
    assert values(landing.read(LIVE), "park_id", "collected_at", "body") == [
        ("a b/c", POLL_TIME, "second"),
        ("p1", POLL_TIME, "first"),
        ("silent", POLL_TIME, None),
    ]
    assert values(landing.read(WEATHER), "collected_at", "body") == [
        (POLL_TIME, "sunny")
    ]


def test_poll_scales_tasks_with_park_count_and_supports_url_override(spark, landing):
    parks_df = spark.range(120).selectExpr(
        "string(id) AS park_id", "IF(id = 7, 'own', NULL) AS url"
    )
    polling.poll(
        parks_df,
        polling.PollingConfig("{park_id}", "", str, parks_per_task=40),
        landing,
        POLL_TIME,
    )
    landed_df = landing.read(LIVE)
    assert landed_df.count() == 120 and len(set(values(landed_df, "landed_file"))) == 3
    assert values(landed_df.filter("body != park_id"), "park_id", "body") == [
        ("7", "own")
    ]


@pytest.mark.parametrize(
    ("statuses", "body"),
    [
        ([200], "answer 200"),
        ([404], "answer 404"),
        ([None, 503, 200], "answer 200"),
        ([429, 503, None], "answer 503"),
        ([None, None, None], None),
    ],
)
def test_http_get_retries_only_transient_errors(monkeypatch, statuses, body):
    def fake_urlopen(url, timeout):
        status = remaining_statuses.pop(0)
        content = io.BytesIO(f"answer {status}".encode())
        if status == 200:
            return addinfourl(content, {}, url, status)
        raise (
            HTTPError(url, status, "fault", {}, content)
            if status
            else URLError("no answer")
        )

    remaining_statuses = list(statuses)
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (polling.http_get(URL, pause=0), remaining_statuses) == (body, [])


def test_weather_url_requests_required_fields():
    assert polling.weather_url(URL, 28.5, -81.4) == (
        f"{URL}?latitude=28.5&longitude=-81.4&current=temperature_2m,relative_humidity_2m,"
        "precipitation,weather_code,wind_speed_10m&temperature_unit=fahrenheit"
    )
