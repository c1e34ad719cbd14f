"""Incrementally update the forecast accuracy mart by recomputing only the affected ride-hours.

Raw forecasts are partitioned by collection date, and any earlier pull may contain a forecast for a
given hour. The latest forecast per ride-hour is therefore kept in a separate table, partitioned by
target date.
"""

import json
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, xxhash64

from ridetide.analytics.forecasts import (
    ACCURACY_MART,
    RIDE_HOUR_KEYS,
    final_predictions,
    with_errors,
)
from ridetide.functions.clock import utc_hour
from ridetide.operators.grains import ride_waits
from ridetide.operators.joins import union_by_name
from ridetide.operators.sieve import may_be_among
from ridetide.session import run_concurrently
from ridetide.sources.files import Folder
from ridetide.sources.periods import Hours
from ridetide.sources.tables import RAW_FORECAST, RAW_WAIT_TIMES, Table
from ridetide.sources.warehouse import Commit, Warehouse

CURRENT_ACCURACY = replace(
    ACCURACY_MART, name="mart_current_accuracy", dated_by="wait_hour"
)
FINAL_PREDICTIONS = Table(
    "final_predictions",
    "ride_id string, wait_hour timestamp, predicted_at timestamp, predicted_wait double",
    dated_by="wait_hour",
)

# Watermarks: the latest processed write ID for each raw table.
PROGRESS = Table("forecast_accuracy_progress", schema="")
NOTE = "newest_writes.json"


def update_accuracy(warehouse: Warehouse) -> int:
    """Process raw rows written since the last update and return the number of hours recomputed."""
    with warehouse.commit("forecast_accuracy") as commit:
        watermarks = _read_watermarks(warehouse, commit)
        new_watermarks = {}
        new_rows = {}
        for table in (RAW_WAIT_TIMES, RAW_FORECAST):
            parts = commit.parts(table)
            new_watermarks[table.name] = max(
                (part.write_id for part in parts), default=""
            )
            new_parts = [
                part for part in parts if part.write_id > watermarks[table.name]
            ]
            new_rows[table] = warehouse.scan(table, new_parts)
        if new_watermarks == watermarks:
            return 0
        future_forecasts = new_rows[RAW_FORECAST].filter(
            "forecasted_time > collected_at"
        )
        wait_hours, pull_hours, target_hours = run_concurrently(
            warehouse.spark,
            partial(Hours.of, new_rows[RAW_WAIT_TIMES]),
            partial(Hours.of, future_forecasts),
            partial(Hours.of, future_forecasts, "forecasted_time"),
        )
        is_first_build = not any(watermarks.values())
        is_affected = (
            lit(True)
            if is_first_build
            else _affected_ride_hours_filter(new_rows[RAW_WAIT_TIMES], future_forecasts)
        )
        _update_predictions(commit, pull_hours, target_hours, is_affected)
        hours = wait_hours | target_hours
        predictions = hours.read(commit, FINAL_PREDICTIONS).filter(is_affected)
        waits = _with_wait_hour(
            hours.read(commit, RAW_WAIT_TIMES), "collected_at"
        ).filter(is_affected)
        hours.replace(
            commit, CURRENT_ACCURACY, with_errors(predictions, waits), is_affected
        )
        progress_folder = Folder(warehouse.spark, commit.new_folder(PROGRESS.name))
        progress_folder.write_text(NOTE, json.dumps(new_watermarks))
    return len(hours.numbers)


def _read_watermarks(warehouse: Warehouse, commit: Commit) -> dict[str, str]:
    for part in commit.parts(PROGRESS):
        return json.loads(warehouse.folder.read_text(f"{part.name}/{NOTE}"))
    return {RAW_WAIT_TIMES.name: "", RAW_FORECAST.name: ""}


def _with_wait_hour(df: DataFrame, time: str) -> DataFrame:
    return df.withColumn("wait_hour", utc_hour(time))


def _affected_ride_hours_filter(waits: DataFrame, forecasts: DataFrame) -> Column:
    """Build a filter matching the ride-hours of the new rows.

    False positives are harmless, as they recompute to the same values. Filtering by hour alone
    prunes little, because with many parks nearly every hour has a late-arriving document.
    """
    new_dfs = [
        _with_wait_hour(ride_waits(waits), "collected_at"),
        _with_wait_hour(forecasts, "forecasted_time"),
    ]
    ride_hour_hash = xxhash64(*RIDE_HOUR_KEYS)
    return may_be_among(ride_hour_hash, union_by_name(new_dfs).select(ride_hour_hash))


def _update_predictions(
    commit: Commit, pull_hours: Hours, hours: Hours, is_affected: Column
) -> None:
    """Upsert forecasts collected in ``pull_hours`` for the affected ride-hours within ``hours``.

    Pulls are re-read from the raw table, so a pull's recomputed mean replaces its stored mean.
    """
    forecasts = pull_hours.read(commit, RAW_FORECAST).filter(
        hours.contain("forecasted_time")
    )
    incoming = final_predictions(
        _with_wait_hour(forecasts, "forecasted_time").filter(is_affected)
    )
    existing = hours.read(commit, FINAL_PREDICTIONS).filter(is_affected)
    combined = union_by_name([existing, incoming.withColumn("is_new", lit(1))])
    recency = expr("2 * unix_micros(predicted_at) + nvl(is_new, 0)")
    latest = combined.groupBy(*RIDE_HOUR_KEYS).agg(
        F.max("predicted_at").alias("predicted_at"),
        max_by("predicted_wait", recency).alias("predicted_wait"),
    )
    hours.replace(commit, FINAL_PREDICTIONS, latest, is_affected)
