"""End-to-end CLI tests, from an empty warehouse to its reports. API responses are synthetic."""

import json
import re
import time

import pytest
from ridetide.cli import main
from ridetide.sources.documents import WEATHER_KEYS
from ridetide.sources.polling import weather_url
from ridetide.sources.tables import PARKS, RAW_WAIT_TIMES, RAW_WEATHER
from tests.support import at, make_dataframe, values, wait

COORDINATES = 28.5, -81.4


@pytest.fixture
def run(spark, capsys, monkeypatch):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    monkeypatch.setattr("ridetide.cli.build_session", lambda: spark)
    return run_command


def test_commands_exit_nonzero_on_feed_outage(spark, run, warehouse, landing):
    collected_at = "2025-11-10 12:00"
    folders = (landing.folder.location, warehouse.folder.location)
    warehouse.store(
        PARKS, make_dataframe(spark, PARKS, [{"park_id": "p1", "park_name": "Pier"}])
    )
    warehouse.store(
        RAW_WAIT_TIMES, make_dataframe(spark, RAW_WAIT_TIMES, [wait(collected_at)])
    )
    warehouse.store(
        RAW_WEATHER,
        make_dataframe(spark, RAW_WEATHER, [{"collected_at": at(collected_at)}]),
    )
    assert run("check", folders[1], "--clock", "2025-11-10T13:00")["passed"]
    assert (
        run("check", folders[1], "--clock", "2025-11-12", status=1)["stale_feeds"] == 2
    )
    assert (
        run("poll", *folders, "dead:{park_id}", "dead:weather", *COORDINATES, status=1)[
            "answers"
        ]
        == 0
    )
    report = run("hourly", *folders, "--clock", "2025-11-12", status=1)
    assert report["failed_pulls"] == "live: NO_ANSWER, weather: NO_ANSWER"


def test_help_lists_the_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "best_hour_to_ride" in capsys.readouterr().out
