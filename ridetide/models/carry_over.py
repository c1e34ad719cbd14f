"""Refresh the weather mart incrementally, without rescanning the full history.

The mart covers all hours, but each load affects only a few. Each version therefore records the
latest source write ids as watermarks, and the next build reuses the wait aggregates of every hour
unaffected by later writes. The result is identical to a full rebuild.
"""

import json

from pyspark.sql import DataFrame

from ridetide.models.marts import (
    WEATHER_MART,
    beside_weather,
    enrich_posted_waits,
    posted_figures,
)
from ridetide.operators.skew import by_key_size
from ridetide.operators.timeline import MAX_KEY_ROWS
from ridetide.sources.periods import Hours
from ridetide.sources.tables import PARKS, RAW_WAIT_TIMES, RAW_WEATHER
from ridetide.sources.warehouse import Commit, Warehouse

BUILD_METADATA_FILE = "_built_from.json"


def write_weather_mart(warehouse: Warehouse, commit: Commit) -> None:
    """Replace the weather mart from the warehouse's own raw tables."""
    watermarks = {
        table.name: max((part.write_id for part in commit.parts(table)), default="")
        for table in (RAW_WAIT_TIMES, PARKS)
    }
    previous_watermarks = _read_build_metadata(warehouse, commit)
    # A new park requires a full rebuild: its rows leave the null park_name group in every hour.
    if previous_watermarks.get(PARKS.name) == watermarks[PARKS.name]:
        hourly = _refresh_hourly_waits(
            warehouse, commit, previous_watermarks[RAW_WAIT_TIMES.name]
        )
    else:
        hourly = _aggregate_hourly_waits(
            commit.read(RAW_WAIT_TIMES), commit.read(PARKS)
        )
    commit.write(WEATHER_MART, beside_weather(hourly, commit.read(RAW_WEATHER)))
    (mart_part,) = commit.parts(WEATHER_MART)
    warehouse.folder.write_text(
        f"{mart_part.name}/{BUILD_METADATA_FILE}", json.dumps(watermarks)
    )


def _read_build_metadata(warehouse: Warehouse, commit: Commit) -> dict[str, str]:
    """Return the last build's watermarks, or {} if the mart is absent or was built without them."""
    for part in commit.parts(WEATHER_MART):
        if warehouse.folder.exists(f"{part.name}/{BUILD_METADATA_FILE}"):
            return json.loads(
                warehouse.folder.read_text(f"{part.name}/{BUILD_METADATA_FILE}")
            )
    return {}


def _refresh_hourly_waits(
    warehouse: Warehouse, commit: Commit, watermark: str
) -> DataFrame:
    new_parts = [
        part for part in commit.parts(RAW_WAIT_TIMES) if part.write_id > watermark
    ]
    hours = Hours.of(warehouse.scan(RAW_WAIT_TIMES, new_parts))
    recomputed = _aggregate_hourly_waits(
        hours.read(commit, RAW_WAIT_TIMES), commit.read(PARKS)
    )
    unchanged = commit.read(WEATHER_MART).filter(~hours.contain("wait_hour"))
    return recomputed.unionByName(unchanged.select(recomputed.columns).distinct())


def _aggregate_hourly_waits(waits: DataFrame, parks: DataFrame) -> DataFrame:
    """Aggregate posted waits by hour and park name.

    Partitioning by these keys avoids an extra shuffle for the distinct ride count.
    """
    enriched = enrich_posted_waits(waits, parks)
    group_keys = ["wait_hour", "park_name"]
    return by_key_size(
        enriched, group_keys, MAX_KEY_ROWS, posted_figures, posted_figures
    )
