"""Incrementally update the full-history park mart by recomputing only the affected park-hours.

Distinct ride counts are not additive across batches, so the mart's five input columns are kept in
a separate table, partitioned by day. Each batch reads only the affected partitions and shuffles
only the wait rows of the affected park-hours.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from ridetide.models.marts import PARK_MART, prepare_park_mart_input, park_figures
from ridetide.operators.sieve import may_be_among
from ridetide.operators.skew import KeySet, by_key_size
from ridetide.operators.timeline import MAX_KEY_ROWS
from ridetide.sources.periods import Hours, append_noting_hours
from ridetide.sources.tables import PARKS, Table
from ridetide.sources.warehouse import Commit, Warehouse, tune_write_layout

PARK_HOUR_KEY = ("park_name", "hour_collected")

PARK_HISTORY_MART = Table(
    "mart_park_history", PARK_MART.schema, dated_by="hour_collected"
)
PARK_HISTORY_INPUT = Table(
    "mart_park_history_input",
    "park_id string, ride_id string, status string, standby_wait int, collected_at timestamp",
    dated_by="collected_at",
    append_only=True,
)


def select_park_history_input(waits: DataFrame) -> DataFrame:
    """Select the mart's input columns from raw wait rows with a non-null standby wait."""
    return waits.filter(col("standby_wait").isNotNull()).select(
        *PARK_HISTORY_INPUT.columns
    )


def find_renamed_park_hours(
    commit: Commit, waits_table: Table, parks: DataFrame
) -> Hours:
    """Return the hours in ``waits_table`` for parks whose name changed since the last call.

    Adding a park to the directory moves its entire history out of the null-name group, so marts
    grouped by park name must recompute those hours. A snapshot of the directory is saved in the
    commit for the next call.
    """
    snapshot_table = replace(PARKS, name=f"{waits_table.name}_parks", append_only=False)
    previous_parks = commit.read(snapshot_table)
    current_parks = PARKS.conform(parks)
    entry_counts = previous_parks.union(current_parks).groupBy(*PARKS.columns).count()
    renamed_park_ids = KeySet(entry_counts.filter("count = 1").select("park_id"))
    if not renamed_park_ids:
        return Hours()
    commit.write(snapshot_table, current_parks)
    return Hours.of(renamed_park_ids.inside(commit.read(waits_table)))


def update_park_history(commit: Commit, waits: DataFrame, parks: DataFrame) -> None:
    """Append raw wait rows, including late arrivals, and recompute the affected park-hours.

    Hours affected by changes to the park directory are also recomputed.
    """
    renamed_hours = find_renamed_park_hours(commit, PARK_HISTORY_INPUT, parks)
    new_waits = select_park_history_input(waits)
    hours = renamed_hours | append_noting_hours(
        commit, tune_write_layout(PARK_HISTORY_INPUT, new_waits), new_waits
    )
    is_affected = renamed_hours.contain("hour_collected") | _affected_park_hours_filter(
        commit, hours, parks
    )
    mart_input = prepare_park_mart_input(
        hours.read(commit, PARK_HISTORY_INPUT), parks
    ).filter(is_affected)
    # With each park-hour in one partition, the distinct ride count needs no additional shuffle.
    recomputed = by_key_size(
        mart_input, PARK_HOUR_KEY, MAX_KEY_ROWS, park_figures, park_figures
    )
    hours.replace(commit, PARK_HISTORY_MART, recomputed, is_affected)


def apply_batch(
    warehouse: Warehouse, batch_name: str, waits: DataFrame, parks: DataFrame
) -> None:
    """Apply a batch of raw wait rows to the mart, unless ``batch_name`` was already applied."""
    with warehouse.commit(f"park_history.{batch_name}") as commit:
        if not commit.is_repeat:
            update_park_history(commit, waits, parks)


def _affected_park_hours_filter(
    commit: Commit, hours: Hours, parks: DataFrame
) -> Column:
    """Build a filter matching the park-hours with new rows in this commit.

    False positives are harmless, as they recompute to the same values. Filtering by hour alone
    prunes little, because with many parks nearly every hour has a late-arriving document.
    """
    if not commit.parts(PARK_HISTORY_MART, hours.days):
        return lit(True)
    new_waits = prepare_park_mart_input(
        commit.written(PARK_HISTORY_INPUT, hours.days), parks
    )
    park_hour_hash = xxhash64(*PARK_HOUR_KEY)
    return may_be_among(park_hour_hash, new_waits.select(park_hour_hash))
