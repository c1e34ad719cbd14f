"""Create the raw tables and import historical data. Both steps are idempotent."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from ridetide.functions.clock import utc_date
from ridetide.operators.joins import union_by_name
from ridetide.session import run_concurrently
from ridetide.sources.tables import PARKS, RAW_TABLES, Table, TableSource
from ridetide.sources.warehouse import Warehouse, tune_write_layout

BASE_TABLES = (*RAW_TABLES, PARKS)


def create_missing_tables(
    warehouse: Warehouse, tables: Sequence[Table] = BASE_TABLES
) -> None:
    """Create an empty table for each of ``tables`` that does not exist yet."""
    with warehouse.commit("create") as commit:
        missing = [table for table in tables if not warehouse.exists(table)]
        commit.write_all({table: table.empty(warehouse.spark) for table in missing})


def import_history(
    history: TableSource, warehouse: Warehouse, tables: Sequence[Table] = BASE_TABLES
) -> dict[str, int]:
    """Copy each table's history unchanged and return the number of rows copied per table.

    Each table is committed separately and skipped if already imported, so an interrupted import
    resumes where it left off.
    """

    def import_table(table: Table) -> int:
        with warehouse.commit(f"history.{table.name}") as commit:
            if not commit.is_repeat:
                df = history.read(table)
                commit.write(
                    tune_write_layout(table, df) if table.dated_by else table, df
                )
        return commit.row_counts.get(table.name, 0)

    row_counts = run_concurrently(
        warehouse.spark, *[partial(import_table, table) for table in tables]
    )
    return {table.name: row_count for table, row_count in zip(tables, row_counts)}


def get_raw_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count, pull count and collection time range per raw table and UTC date."""
    timestamps = union_by_name(
        df.select(lit(table.name).alias("table_name"), "collected_at")
        for table, df in zip(RAW_TABLES, warehouse.read_together(*RAW_TABLES))
    )
    return timestamps.groupBy("table_name", utc_date().alias("collected_date")).agg(
        count("*").alias("row_count"),
        count_distinct("collected_at").alias("pulls"),
        F.min("collected_at").alias("first_collected_at"),
        F.max("collected_at").alias("last_collected_at"),
    )
