"""Compact the small files that hourly loads create in the raw tables.

Each date partition with multiple writes is rewritten in full. Readers switch to the new files on
commit, so they see every row exactly once even if the job fails partway. The load ledger is not
modified. Replaced folders may still have active readers, so they are left in place for ``obsolete``
to list.
"""

from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from ridetide.functions.clock import utc_date
from ridetide.functions.measures import total
from ridetide.operators.joins import union_by_name
from ridetide.plans.loads import read_control_values
from ridetide.session import run_concurrently
from ridetide.sources.tables import RAW_TABLES, Table
from ridetide.sources.warehouse import COMPACTION, Commit, Part, Warehouse

ROWS_PER_MERGED_FILE = 4_000_000

# Each day is a separate scan, so this limits the size of the query plan.
DAYS_PER_WRITE = 64


def compact_raw_tables(warehouse: Warehouse) -> dict[str, dict[str, int]]:
    """Compact all raw tables in one commit and return their ``before``/``after`` file counts."""
    with warehouse.commit(COMPACTION) as commit:
        files_before = {
            table: len(commit.read(table).inputFiles()) for table in RAW_TABLES
        }
        tasks = []
        for table in RAW_TABLES:
            parts = commit.parts(table)
            write_counts = Counter(part.partition for part in parts)
            if parts_to_compact := [
                part for part in parts if write_counts[part.partition] > 1
            ]:
                tasks.append(
                    partial(_compact_parts, warehouse, commit, table, parts_to_compact)
                )
                commit.note_compacted(parts_to_compact)
        run_concurrently(warehouse.spark, *tasks)
    return {
        table.name: {"before": num_files, "after": len(commit.read(table).inputFiles())}
        for table, num_files in files_before.items()
    }


def _compact_parts(
    warehouse: Warehouse, commit: Commit, table: Table, parts: list[Part]
) -> None:
    """Rewrite ``parts`` into fewer files. Date partitions are coalesced to avoid a shuffle."""
    df = warehouse.scan(table, parts)
    if not table.dated_by:
        commit.write(table, df.hint("rebalance"))
        return
    row_counts = dict(df.groupBy(utc_date(table.dated_by)).count().collect())
    daily_dfs = []
    for day, day_parts in groupby(parts, key=lambda part: part.partition):
        day_df = warehouse.scan(table, list(day_parts))
        num_files = min(
            row_counts.get(day, 0) // ROWS_PER_MERGED_FILE + 1,
            len(day_df.inputFiles()) - 1,
        )
        daily_dfs.append(day_df.coalesce(max(num_files, 1)))
    prepartitioned_table = replace(table, grouped_by_day=True)
    for start in range(0, len(daily_dfs), DAYS_PER_WRITE):
        commit.write(
            prepartitioned_table,
            union_by_name(daily_dfs[start : start + DAYS_PER_WRITE]),
        )


def compute_daily_park_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, pull count and control total per raw table, park and UTC date."""
    control_values = read_control_values(warehouse).withColumn(
        "collected_date", utc_date()
    )
    return control_values.groupBy("table_name", "park_id", "collected_date").agg(
        count("*").alias("row_count"),
        count_distinct("collected_at").alias("pulls"),
        total("value_sum"),
    )
