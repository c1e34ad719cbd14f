"""Load landed documents into the raw tables with exactly-once semantics.

A load parses its documents once and writes all outputs in a single commit: waits, forecasts,
weather, rejected documents and the load ledger. A failed load adds no ledger entries, so the next
load retries the same files.
"""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, coalesce, col, lit, when

from ridetide.functions.measures import total
from ridetide.operators.joins import union_by_name
from ridetide.quality.quarantine import REJECTED_DOCUMENTS, new_rejections
from ridetide.session import cached
from ridetide.sources.documents import get_attractions, is_valid_document
from ridetide.sources.landing import LIVE, SOURCES, Landing, Source
from ridetide.sources.tables import RAW_FORECAST, RAW_WAIT_TIMES, RAW_WEATHER, Table
from ridetide.sources.warehouse import Commit, Warehouse

log = logging.getLogger(__name__)

# One row per landed file and pull, which keeps lookups of already loaded files cheap.
LOAD_LEDGER = Table(
    "load_ledger",
    "source string, landed_file string, collected_at timestamp, documents bigint, "
    "rejected_documents bigint, wait_rows bigint, forecast_rows bigint, weather_rows bigint",
    append_only=True,
)
LEDGER_COUNTS = (
    "documents",
    "rejected_documents",
    "wait_rows",
    "forecast_rows",
    "weather_rows",
)

# The column of each raw table whose sum serves as a control total.
CONTROL_COLUMNS = {
    RAW_WAIT_TIMES: "standby_wait",
    RAW_FORECAST: "wait_time",
    RAW_WEATHER: "humidity_pct",
}


def load_new_documents(
    landing: Landing, warehouse: Warehouse, sources: Sequence[Source] = SOURCES
) -> Commit:
    """Load landed files that are not yet in the ledger. This is a no-op if there are none.

    The returned commit exposes the inserted rows and row counts for each table.
    """
    with warehouse.commit("load") as commit:
        new_files = _list_new_files(landing, commit, sources)
        if new_files:
            batches = {
                source: landing.read(source, paths)
                for source, paths in new_files.items()
            }
            write_documents(commit, batches)
    log.info("inserted rows: %s", commit.row_counts)
    return commit


def read_loaded_documents(
    landing: Landing, warehouse: Warehouse, source: Source, pull_filter: Column
) -> DataFrame:
    """Read already loaded documents whose ``collected_at`` satisfies ``pull_filter``.

    Only files containing matching documents are scanned.
    """
    entries = warehouse.read(LOAD_LEDGER).filter(pull_filter)
    files = landing.files(source).join(entries, "landed_file", "semi").collect()
    if not files:
        return source.documents.empty(landing.spark)
    return landing.read(source, [file.path for file in files]).filter(pull_filter)


def filter_unloaded(df: DataFrame, commit: Commit) -> DataFrame:
    """Return the rows whose ``landed_file`` is not in the ledger."""
    loaded_files = commit.read(LOAD_LEDGER).select("landed_file").distinct()
    return df.join(loaded_files, "landed_file", "anti")


def write_documents(commit: Commit, documents: Mapping[Source, DataFrame]) -> None:
    """Write the raw rows, rejections and ledger entries for each source's documents."""
    with ExitStack() as stack:
        parsed = {
            source: stack.enter_context(cached(_drop_valid_bodies(source.parse(batch))))
            for source, batch in documents.items()
        }
        outputs = {
            table: flatten(batch)
            for source, batch in parsed.items()
            for table, flatten in source.outputs.items()
        }
        outputs[REJECTED_DOCUMENTS] = new_rejections(
            parsed, commit.read(REJECTED_DOCUMENTS)
        )
        outputs[LOAD_LEDGER] = union_by_name(
            _build_ledger_entries(*item) for item in parsed.items()
        )
        commit.write_all(outputs)


def build_load_report(ledger: DataFrame) -> DataFrame:
    """Sum the document, rejection and inserted row counts per source and pull."""
    return ledger.groupBy("source", "collected_at").agg(*map(total, LEDGER_COUNTS))


def read_control_values(warehouse: Warehouse) -> DataFrame:
    """Union all raw tables, adding ``table_name`` and the control column as ``value_sum``."""
    return union_by_name(
        df.selectExpr(
            "*", f"'{table.name}' table_name", f"{CONTROL_COLUMNS[table]} value_sum"
        )
        for table, df in zip(CONTROL_COLUMNS, warehouse.read_together(*CONTROL_COLUMNS))
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total per raw table and pull, for reconciling warehouses."""
    by_pull = read_control_values(warehouse).groupBy("table_name", "collected_at")
    return by_pull.agg(F.count("*").alias("row_count"), total("value_sum"))


def _list_new_files(
    landing: Landing, commit: Commit, sources: Sequence[Source]
) -> dict[Source, list[str]]:
    """Return the paths that have not been loaded yet, grouped by source.

    Only file names are collected to the driver, which any file scan requires anyway.
    """
    landed_files = union_by_name(
        landing.files(s).withColumn("source", lit(s.name)) for s in sources
    )
    new_files = filter_unloaded(landed_files, commit).collect()
    paths_by_source = {
        s: [file.path for file in new_files if file.source == s.name] for s in sources
    }
    return {source: paths for source, paths in paths_by_source.items() if paths}


def _drop_valid_bodies(parsed: DataFrame) -> DataFrame:
    """Null out ``body`` for valid documents to save memory; only the quarantine still needs it."""
    return parsed.withColumn("body", when(~is_valid_document(), col("body")))


def _build_ledger_entries(source: Source, parsed: DataFrame) -> DataFrame:
    counts = dict.fromkeys(LEDGER_COUNTS, lit(0))
    counts |= {
        "documents": lit(1),
        "rejected_documents": (~is_valid_document()).cast("int"),
    }
    if source is LIVE:
        attractions = when(is_valid_document(), get_attractions())
        counts["wait_rows"] = array_size(attractions)
        counts["forecast_rows"] = aggregate(attractions, lit(0), _add_forecast_count)
    else:
        counts["weather_rows"] = is_valid_document().cast("int")
    by_file = parsed.withColumns(counts).groupBy("landed_file", "collected_at")
    return by_file.agg(lit(source.name).alias("source"), *map(total, LEDGER_COUNTS))


def _add_forecast_count(count: Column, attraction: Column) -> Column:
    return count + coalesce(array_size(attraction["forecast"]), lit(0))
