"""The read-only historical archive, and helpers to read tables from an archive or a warehouse."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridetide.functions.clock import is_within
from ridetide.sources.tables import Table, TableSource
from ridetide.sources.warehouse import COMMITS, Warehouse


@dataclass(frozen=True)
class Archive:
    """A folder with one ``<table>.parquet`` file or folder per table."""

    spark: SparkSession
    location: str

    def read(self, table: Table) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(table.schema).parquet(self._path(table))

    def read_period(
        self, table: Table, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Read rows from ``start`` up to ``end``. Predicate pushdown skips other row groups."""
        return self.read(table).filter(is_within(table.dated_by, start, end))

    def relation_sql(self, table: Table) -> str:
        """Return SQL for a FROM clause that refreshes the table's file listing on every query."""
        return f"parquet.`{self._path(table)}`"

    def _path(self, table: Table) -> str:
        return f"{self.location}/{table.name}.parquet"


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Open ``location`` as a warehouse if it has a commit log, otherwise as an archive."""
    warehouse = Warehouse(spark, location)
    return warehouse if warehouse.folder.exists(COMMITS) else Archive(spark, location)


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read tables from an archive or warehouse, in the order given. All tables must exist."""
    source = open_tables(spark, location)
    if isinstance(source, Archive):
        return [source.read(table) for table in tables]
    missing_tables = [
        table.name for table in tables if not source.folder.exists(table.name)
    ]
    if missing_tables:
        raise FileNotFoundError(
            f"the warehouse at {location} has no {', '.join(missing_tables)}"
        )
    return source.read_together(*tables)
