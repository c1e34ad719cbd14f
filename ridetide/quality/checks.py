"""Run data quality tests on the raw wait and forecast tables and store the failing rows."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from ridetide.operators.joins import (
    join_group_aggregates,
    join_skew_aware,
    union_by_name,
    with_park_name,
)
from ridetide.operators.sieve import may_be_among
from ridetide.operators.skew import by_key_size
from ridetide.operators.timeline import MAX_KEY_ROWS
from ridetide.session import run_concurrently, temporary_folder, materialize_to_parquet
from ridetide.sources.files import PARQUET_WRITE_OPTIONS, write_counted
from ridetide.sources.tables import (
    PARKS,
    RAW_FORECAST,
    RAW_WAIT_TIMES,
    Table,
    TableSource,
)
from ridetide.sources.warehouse import Warehouse

TEST_NAMES = ("null_ride_id", "negative_wait", "unlisted_park", "repeated_key")


@dataclass(frozen=True)
class CheckedTable:
    """A raw table to test, with its wait time column (in minutes) and expected unique key."""

    table: Table
    minutes: str
    key: tuple[str, ...]

    @property
    def failures(self) -> Table:
        """The table of failing rows, where each row represents ``copies`` identical raw rows."""
        schema = f"test_name string, copies bigint, {self.table.schema}"
        return Table(f"{self.table.name}_failures", schema)


CHECKED_TABLES = (
    CheckedTable(RAW_WAIT_TIMES, "standby_wait", ("ride_id", "collected_at")),
    CheckedTable(
        RAW_FORECAST, "wait_time", ("ride_id", "collected_at", "forecasted_time")
    ),
)


@dataclass(frozen=True)
class QualityReport:
    """The outcome of a data quality run: ``results`` has one row per table and test."""

    results: DataFrame

    @property
    def passed(self) -> bool:
        """Whether all tests passed."""
        return self.results.filter(~col("passed")).isEmpty()


def run_quality_tests(source: TableSource, warehouse: Warehouse) -> QualityReport:
    """Run all tests with a single scan of each table, and overwrite the stored failing rows.

    Each table is staged as a compressed temporary copy, and only candidate failures are shuffled.
    """
    with warehouse.commit("quality") as commit:

        def validate_table(spec: CheckedTable) -> DataFrame:
            table, parks = spec.table, source.read(PARKS)
            with temporary_folder(source.spark, "quality") as folder:
                total_rows = write_counted(
                    source.read(table), f"{folder}/rows", **PARQUET_WRITE_OPTIONS
                )
                df = source.spark.read.schema(table.schema).parquet(f"{folder}/rows")
                candidates = df.filter(_candidate_failure_filter(spec, df, parks))
                candidate_counts = materialize_to_parquet(
                    candidates.groupBy(*table.columns).count()
                )
            flagged = materialize_to_parquet(_suspects(spec, candidate_counts, parks))
            commit.write(spec.failures, _failures(spec, flagged))
            return _summarize_failures(spec, total_rows, commit.written(spec.failures))

        summaries = run_concurrently(
            source.spark, *[partial(validate_table, spec) for spec in CHECKED_TABLES]
        )
    return QualityReport(union_by_name(summaries))


def _candidate_failure_filter(
    spec: CheckedTable, df: DataFrame, parks: DataFrame
) -> Column:
    """Build a filter matching all failing and duplicate-key rows, allowing false positives."""

    def find_duplicates(hashes: DataFrame) -> DataFrame:
        return hashes.groupBy("ride", "key").count().filter("count > 1").select("key")

    key_hash = xxhash64(*spec.key)
    park_hash = xxhash64("park_id")
    keyed_df = df.dropna(subset=list(spec.key))
    hashes = keyed_df.select(F.hash("ride_id").alias("ride"), key_hash.alias("key"))
    duplicate_hashes = by_key_size(
        hashes, ["ride"], MAX_KEY_ROWS, find_duplicates, find_duplicates
    )
    unlisted_parks = with_park_name(df.select("park_id").distinct(), parks).filter(
        "park_name IS NULL"
    )
    return (
        col("ride_id").isNull()
        | (col(spec.minutes) < 0)
        | may_be_among(park_hash, unlisted_parks.select(park_hash))
        | may_be_among(key_hash, duplicate_hashes)
    )


def _suspects(
    spec: CheckedTable, candidate_counts: DataFrame, parks: DataFrame
) -> DataFrame:
    """Return the distinct rows flagged by any test, with their ``count`` and one flag per test."""
    key_cols = list(spec.key)
    key_counts = (
        candidate_counts.dropna(subset=key_cols)
        .groupBy(key_cols)
        .agg(F.sum("count").alias("key_rows"))
    )
    duplicate_keys = materialize_to_parquet(key_counts.filter("key_rows > 1"))
    flags = {
        "null_ride_id": col("ride_id").isNull(),
        "negative_wait": col(spec.minutes) < 0,
        "unlisted_park": col("park_name").isNull(),
        "repeated_key": col("key_rows").isNotNull(),
    }
    enriched = with_park_name(candidate_counts, parks)
    flagged = join_skew_aware(enriched, duplicate_keys, key_cols, "left").withColumns(
        flags
    )
    return flagged.filter(" OR ".join(TEST_NAMES)).select(
        *candidate_counts.columns, *TEST_NAMES
    )


def _failures(spec: CheckedTable, flagged: DataFrame) -> DataFrame:
    """Unpivot flagged rows into one row per failed test.

    For each duplicate key, one row is treated as canonical and passes the uniqueness test.
    """
    row_struct = struct(*spec.table.columns)
    by_duplicate_key = flagged.filter("repeated_key").groupBy(*spec.key)
    canonical_rows = by_duplicate_key.agg(F.max(row_struct).alias("spared"))
    is_canonical = (col("test_name") == "repeated_key") & (row_struct == col("spared"))
    return (
        join_group_aggregates(flagged, canonical_rows, spec.key, "left")
        .unpivot(
            [*spec.table.columns, "count", "spared"], TEST_NAMES, "test_name", "fails"
        )
        .withColumn("copies", col("count") - is_canonical.cast("int"))
        .filter("fails AND copies > 0")
    )


def _summarize_failures(
    spec: CheckedTable, total_rows: int, failures: DataFrame
) -> DataFrame:
    """Return one summary row per test, including tests with no failures."""

    def summarize_test(test_name: str) -> Column:
        failure_count = F.sum(when(col("test_name") == test_name, col("copies")))
        return struct(
            lit(test_name).alias("test_name"),
            coalesce(failure_count, lit(0)).alias("failing_rows"),
        )

    return (
        failures.agg(array(*map(summarize_test, TEST_NAMES)).alias("outcomes"))
        .select(lit(spec.table.name).alias("table_name"), inline("outcomes"))
        .withColumn("total_rows", lit(total_rows).cast("long"))
        .withColumn("passed", col("failing_rows") == 0)
    )
