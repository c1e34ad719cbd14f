"""Helpers to build small tables and to compare results."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ridetide.session import build_session
from ridetide.sources.tables import (
    LIVE_DOCUMENTS,
    PARKS,
    RAW_TABLES,
    RIDE_LOCATIONS,
    WEATHER_DOCUMENTS,
    Table,
)

ARCHIVE_TABLES = (*RAW_TABLES, PARKS, RIDE_LOCATIONS, LIVE_DOCUMENTS, WEATHER_DOCUMENTS)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def create_local_session() -> SparkSession:
    """Create a small local SparkSession in a time zone with a half-hour offset and DST.

    Results must not depend on the session time zone, and this zone exposes any that do.
    """
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table: Table | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from rows using a table definition or a schema string."""
    table_def = Table("rows", table) if isinstance(table, str) else table
    return spark.createDataFrame(make_arrow_table(table_def, rows))


def write_archive(folder: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write all archive tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in ARCHIVE_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the archive tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table in ARCHIVE_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    left, right = _sort_for_comparison(left), _sort_for_comparison(right)
    for name in left.column_names:
        mismatch_indices = np.flatnonzero(~_compare_values(left[name], right[name]))[:3]
        rows = [table.take(mismatch_indices).to_pylist() for table in (left, right)]
        assert not len(mismatch_indices), f"{name} differs: {rows[0]} is not {rows[1]}"


def wait(
    time: str, minutes: int | None = 10, ride: str | None = "r1", **columns
) -> dict:
    """Build a raw wait time row, defaulting to an operating ride in park p1."""
    defaults = {
        "ride_id": ride,
        "ride_name": f"Ride {ride}",
        "park_id": "p1",
        "status": "OPERATING",
    }
    return defaults | {"standby_wait": minutes, "collected_at": at(time)} | columns


def forecast(
    collected_at: str,
    time: str,
    minutes: int | None,
    ride: str | None = "r1",
    **columns,
) -> dict:
    """Build a raw forecast row for park p1."""
    timestamps = {"collected_at": at(collected_at), "forecasted_time": at(time)}
    return (
        {"ride_id": ride, "park_id": "p1", "wait_time": minutes} | timestamps | columns
    )


def attraction(ride: str | None = "r1", minutes: object = 10, **overrides) -> dict:
    """Build a liveData entry for an operating ride."""
    defaults = {
        "id": ride,
        "name": f"Ride {ride}",
        "entityType": "ATTRACTION",
        "status": "OPERATING",
    }
    return defaults | {"queue": {"STANDBY": {"waitTime": minutes}}} | overrides


def make_document_row(
    document_id: int, time: str, body: object, landed: str | None = None, **columns
) -> dict:
    """Build a document row for park p1. A list ``body`` is wrapped as liveData; text is unchanged."""
    payload = {"liveData": body} if isinstance(body, list) else body
    return {
        "document_id": document_id,
        "park_id": "p1",
        "collected_at": at(time),
        "landed_at": at(landed or time),
        "body": json.dumps(payload) if isinstance(payload, dict) else payload,
    } | columns


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors rarely affect the row order."""
    non_floats = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_floats = [
        pa.array(
            np.round(column.to_numpy() * np.pi, 5), mask=column.is_null().to_numpy()
        )
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(i): column for i, column in enumerate(non_floats + rounded_floats)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        is_equal = np.isclose(
            actual.to_numpy(), expected.to_numpy(), 1e-9, 1e-9, equal_nan=True
        )
    else:
        is_equal = pc.equal(actual, expected).fill_null(True).to_numpy()
    return is_equal & pc.equal(actual.is_null(), expected.is_null()).to_numpy()
