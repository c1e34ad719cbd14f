"""Parquet table storage with atomic multi-table commits.

Plain Parquet has no transactions, so each write goes to its own ``write_id`` partition and becomes
visible only once a commit marker with that ID exists::

    <location>/<table>/[utc_date=<date>/ or bucket=<n>/]write_id=<id>/part-*.parquet
    <location>/commit_log/<id>

A job that fails midway leaves no marker, so readers still see the previous version. Files are never
modified or deleted. If two jobs write to the same table concurrently, only the first commits.
"""

import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, spark_partition_id

from ridetide.functions.clock import as_utc, is_within, utc_date
from ridetide.session import run_concurrently, create_scratch_folder, unsorted_writes
from ridetide.sources.files import PARQUET_WRITE_OPTIONS, Folder, write_counted
from ridetide.sources.tables import Table

COMMITS, CLAIMS = "commit_log", "commit_claims"
NUM_BUCKETS = 32
MIN_ROWS_PER_FILE = 20_000

# A write with this label supersedes earlier writes to the same partition, even in an append-only
# table.
COMPACTION = "compaction"

# A partition value: a date for date-partitioned tables, or a bucket number for bucketed tables.
Partition = date | int

# Placeholder partition that preserves the schema of a date-partitioned table created with no rows.
PLACEHOLDER_DAY = date(1970, 1, 1)

# Every write targets new partitions, so nothing is overwritten. Dynamic overwrite gives each write
# its own staging folder; concurrent appends would share one, and the first to finish would clear it.
STAGING_WRITE_OPTIONS = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to the same table first. The job is safe to retry."""


class Part(NamedTuple):
    """The output folder of a single write to a table or to one of its partitions."""

    partition: Partition | None
    write_id: str
    name: str


class Warehouse:
    """A collection of tables stored under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> "Warehouse":
        """Open the warehouse at ``location``, or a temporary one if no location is given."""
        return cls(spark, location) if location else cls.temporary(spark)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder for a one-off run."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def read(
        self, table: Table, only: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table's committed rows, optionally limited to the partitions in ``only``."""
        return self.scan(table, self.parts(table, self.commit_ids(), only))

    def read_period(
        self, table: Table, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Read rows in ``[start, end)``, pruning other date partitions before listing files."""
        days = self.days(
            table, as_utc(start).date(), as_utc(end).date() if end else date.max
        )
        return self.read(table, days).filter(is_within(table.dated_by, start, end))

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read several tables as of the same commit, even while another job is writing."""
        committed_ids = self.commit_ids()
        return [self.scan(table, self.parts(table, committed_ids)) for table in tables]

    def relation_sql(self, table: Table) -> str:
        """Return a SQL subquery that reads an append-only table's committed rows at query time."""
        table_path = self.folder.path(table.name)
        log_path = self.folder.path(COMMITS)
        join_keys = ["utc_date", "write_id"] if table.dated_by else ["write_id"]
        key_exprs = ", ".join(
            f"str_to_map(value, '/', '=')['{key}'] AS {key}" for key in join_keys
        )
        return f"""(
            SELECT * FROM parquet.`{table_path}`
            SEMI JOIN (SELECT _metadata.file_name AS write_id FROM text.`{log_path}`) USING (write_id)
            ANTI JOIN (SELECT {key_exprs} FROM text.`{log_path}` WHERE startswith(value, '{table.name}/'))
                USING ({", ".join(join_keys)}))"""

    def exists(self, table: Table) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self.parts(table, self.commit_ids()))

    def days(
        self, table: Table, since: date = date.min, until: date = date.max
    ) -> list[date]:
        """List the table's partition dates from ``since`` to ``until``, inclusive."""
        partition_dates = (
            _parse_partition(name)
            for name in self.folder.find(f"{table.name}/utc_date=*")
        )
        return [day for day in partition_dates if since <= day <= until]

    def commit_ids(self) -> set[str]:
        """Return all commit IDs, as ``<sequence>-<label>-<token>``. Later IDs sort higher."""
        return {
            name.rpartition("/")[2] for name in self.folder.find(f"{COMMITS}/[0-9]*")
        }

    def labels(self) -> set[str]:
        """Return the labels of all commits."""
        return set(map(_parse_commit_label, self.commit_ids()))

    @contextmanager
    def commit(self, label: str) -> Iterator["Commit"]:
        """Open a transaction and publish its writes if the block exits without an error."""
        commit = Commit(self, label)
        yield commit
        commit.publish()

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Commit a single write and return the updated table."""
        with self.commit(table.name) as commit:
            commit.write(table, df)
        return self.read(table)

    def current_folder(self, name: str) -> str:
        """Return the latest committed folder of a non-table artifact. See ``Commit.new_folder``."""
        parts = self.parts(Table(name, schema=""), self.commit_ids())
        if not parts:
            raise FileNotFoundError(f"nothing is stored in {self.folder.path(name)}")
        return self.folder.path(parts[0].name)

    def obsolete_folders(self, table: Table) -> list[str]:
        """List folders that new readers will not open: superseded, or orphaned by failed jobs.

        Writes newer than the last commit are excluded because they may still be in progress.
        """
        active_parts = set(self.parts(table, self.commit_ids()))
        latest_write_id = max((part.write_id for part in active_parts), default="")
        inactive_parts = set(self._all_parts(table)) - active_parts
        return sorted(
            self.folder.path(part.name)
            for part in inactive_parts
            if part.write_id < latest_write_id
        )

    def parts(
        self,
        table: Table,
        write_ids: Collection[str],
        only: Collection[Partition] | None = None,
    ) -> list[Part]:
        """List the parts that make up a table after the given writes."""
        parts = [
            part for part in self._all_parts(table, only) if part.write_id in write_ids
        ]
        min_active_write_ids = {
            part.partition: part.write_id
            for part in parts
            if not table.append_only or _parse_commit_label(part.write_id) == COMPACTION
        }
        return [
            part
            for part in parts
            if part.write_id >= min_active_write_ids.get(part.partition, "")
        ]

    def scan(self, table: Table, parts: list[Part]) -> DataFrame:
        """Read the given parts of a table."""
        if not parts:
            return table.empty(self.spark)
        paths = [self.folder.path(part.name) for part in parts]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def write_files(self, table: Table, df: DataFrame, write_id: str) -> int:
        """Write ``df`` under ``write_id`` and return the row count, collected during the write."""
        df = table.conform(df)
        if table.bucketed_by:
            partition_col = "bucket"
            df = df.withColumn(partition_col, bucket_expr(table)).hint(
                "rebalance", partition_col
            )
        elif table.dated_by:
            partition_col = "utc_date"
            df = df.withColumn(partition_col, utc_date(table.dated_by))
            # Without a shuffle, a few late rows make every task write small files to many partitions.
            df = df if table.grouped_by_day else df.hint("rebalance", partition_col)
        else:
            return write_counted(
                df, self.folder.path(_get_part_path(table, None, write_id))
            )
        df = df.withColumn("write_id", lit(write_id))
        path = self.folder.path(table.name)
        options = STAGING_WRITE_OPTIONS | PARQUET_WRITE_OPTIONS
        with unsorted_writes(df.sparkSession):
            return write_counted(
                df, path, partitionBy=[partition_col, "write_id"], **options
            )

    def _all_parts(
        self, table: Table, only: Collection[Partition] | None = None
    ) -> list[Part]:
        if only is not None and not only:
            return []
        pattern = "*" if only is None else "{" + ",".join(map(str, set(only))) + "}"
        names = self.folder.find(_get_part_path(table, pattern, "*"))
        return sorted(
            Part(_parse_partition(name), name.rpartition("=")[2], name)
            for name in names
        )


class Commit:
    """A set of writes published atomically. ``row_counts`` tracks the rows written per table."""

    def __init__(self, warehouse: Warehouse, label: str):
        if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        self._warehouse, self._label = warehouse, label
        self._earlier = warehouse.commit_ids()
        self._names: set[str] = set()
        self.id = f"{len(self._earlier) + 1:010d}-{label}-{uuid.uuid4().hex[:12]}"
        self.row_counts: dict[str, int] = {}

    @property
    def is_repeat(self) -> bool:
        """Whether a commit with the same label already exists, so this one can be skipped."""
        return any(
            _parse_commit_label(commit_id) == self._label for commit_id in self._earlier
        )

    def read(
        self, table: Table, only: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the table as of the start of this commit, including the commit's pending writes."""
        return self._warehouse.scan(table, self.parts(table, only))

    def parts(
        self, table: Table, only: Collection[Partition] | None = None
    ) -> list[Part]:
        """List the parts that ``read`` scans."""
        return self._warehouse.parts(table, self._earlier | {self.id}, only)

    def written(
        self, table: Table, only: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the rows this commit wrote, optionally limited to the partitions in ``only``."""
        return self._warehouse.scan(
            table, self._warehouse.parts(table, {self.id}, only)
        )

    def days(self, table: Table, since: date) -> list[date]:
        """List the table's partition dates on or after ``since``."""
        return self._warehouse.days(table, since)

    def write(self, table: Table, df: DataFrame) -> None:
        """Append to or overwrite a table, according to its definition.

        A commit may write to each table once, or once per partition for a date-partitioned table.
        """
        warehouse = self._warehouse
        self._names.add(table.name)
        row_count = warehouse.write_files(table, df, self.id)
        self.row_counts[table.name] = self.row_counts.get(table.name, 0) + row_count
        if (
            table.dated_by
            and not self.row_counts[table.name]
            and not warehouse.exists(table)
        ):
            placeholder_path = warehouse.folder.path(
                _get_part_path(table, PLACEHOLDER_DAY, self.id)
            )
            table.empty(warehouse.spark).write.mode("append").parquet(placeholder_path)

    def write_all(self, outputs: Mapping[Table, DataFrame]) -> None:
        """Write to several tables concurrently."""
        writes = [partial(self.write, table, df) for table, df in outputs.items()]
        run_concurrently(self._warehouse.spark, *writes)

    def replace_days(self, table: Table, days: Collection[date]) -> None:
        """Overwrite the given date partitions, even if this commit writes no rows to them."""
        self._names.add(table.name)
        for day in days:
            self._warehouse.folder.make(_get_part_path(table, day, self.id))

    def note_compacted(self, parts: Collection[Part]) -> None:
        """Record the compacted parts in the commit marker so that views can exclude them."""
        self._names.update(part.name for part in parts)

    def new_folder(self, name: str) -> str:
        """Return the path for the next version of a non-table artifact, such as an export."""
        self._names.add(name)
        return self._warehouse.folder.path(name, f"write_id={self.id}")

    def publish(self) -> None:
        """Make the writes visible, or raise if a concurrent commit changed the same tables."""
        if not self._names:
            return
        folder = self._warehouse.folder
        folder.write_text(f"{COMMITS}/_{self.id}", "\n".join(sorted(self._names)))
        claim_owner = None
        while claim_owner != self.id:
            committed_ids = self._warehouse.commit_ids()
            self._check_against(committed_ids - self._earlier)
            # Only one job can claim the next log position, preventing a race after the conflict check.
            claim_owner = folder.claim(
                f"{CLAIMS}/{len(committed_ids) + 1:010d}", self.id
            )
            # The owner has written all its data, but may have failed before renaming its marker.
            folder.ensure_moved(f"{COMMITS}/_{claim_owner}", f"{COMMITS}/{claim_owner}")

    def _check_against(self, concurrent_ids: set[str]) -> None:
        for commit_id in concurrent_ids:
            names = self._warehouse.folder.read_text(f"{COMMITS}/{commit_id}").split(
                "\n"
            )
            if conflicts := self._names.intersection(names):
                raise ConcurrentWriteError(
                    f"commit {commit_id} changed {', '.join(sorted(conflicts))}"
                )


def tune_write_layout(table: Table, df: DataFrame) -> Table:
    """Return the date-partitioned table, set to skip the shuffle if files would be large enough.

    This is the case for history that is roughly sorted by time. The check scans the timestamp column.
    """
    file_keys_df = df.select(
        spark_partition_id().alias("task"), utc_date(table.dated_by).alias("day")
    )
    (avg_rows_per_file,) = (
        file_keys_df.groupBy("task", "day").count().agg(avg("count")).first()
    )
    return replace(table, grouped_by_day=(avg_rows_per_file or 0) >= MIN_ROWS_PER_FILE)


def bucket_expr(table: Table) -> Column:
    """Return the expression that assigns each row of a bucketed table to its bucket."""
    return pmod(F.hash(table.bucketed_by), lit(NUM_BUCKETS))


def _get_part_path(
    table: Table, partition: Partition | str | None, write_id: str
) -> str:
    partition_col = (
        "bucket" if table.bucketed_by else "utc_date" if table.dated_by else None
    )
    folder = (
        f"{table.name}/{partition_col}={partition}" if partition_col else table.name
    )
    return f"{folder}/write_id={write_id}"


def _parse_partition(name: str) -> Partition | None:
    if match := re.search(r"/bucket=(\d+)", name):
        return int(match[1])
    match = re.search(r"/utc_date=([^/]+)", name)
    return date.fromisoformat(match[1]) if match else None


def _parse_commit_label(commit_id: str) -> str:
    return commit_id.partition("-")[2].rpartition("-")[0]
