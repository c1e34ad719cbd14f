"""The landing folder, where raw API responses are stored before ingestion.

Each source has a subfolder of JSON Lines files. Each line is one delivery: its IDs, timestamps and
the raw response in ``body``. The folder is append-only, and each file must appear atomically. Files
may be uncompressed or gzipped; this module writes gzip.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ridetide.operators.skew import Transform
from ridetide.session import create_scratch_folder
from ridetide.sources import documents
from ridetide.sources.files import Folder
from ridetide.sources.tables import (
    LIVE_DOCUMENTS,
    RAW_FORECAST,
    RAW_WAIT_TIMES,
    RAW_WEATHER,
    WEATHER_DOCUMENTS,
    Table,
)

# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Gzip is not splittable, so write large batches as multiple files that can be read in parallel.
GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 5_000}
EMPTY_GZIP_BYTES = 20


@dataclass(frozen=True, eq=False)
class Source:
    """A polled API, with its document table, parser and raw output tables."""

    name: str
    documents: Table
    parse: Transform
    outputs: Mapping[Table, Transform]


LIVE = Source(
    "live",
    LIVE_DOCUMENTS,
    documents.parse_live,
    {RAW_WAIT_TIMES: documents.wait_rows, RAW_FORECAST: documents.forecast_rows},
)
WEATHER = Source(
    "weather",
    WEATHER_DOCUMENTS,
    documents.parse_weather,
    {RAW_WEATHER: documents.weather_rows},
)
SOURCES = (LIVE, WEATHER)


class Landing:
    """Reads and writes documents in a landing folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Landing":
        """Create an empty landing folder in the shared scratch folder, for a one-off run."""
        return cls(spark, create_scratch_folder(spark, "landing"))

    def land(self, source: Source, documents_df: DataFrame) -> str:
        """Write documents to a new subfolder of the source's folder, and return its path."""
        path = self.folder.path(source.name, uuid.uuid4().hex)
        source.documents.conform(documents_df).write.options(
            **JSON_OPTIONS, **GZIP_WRITE_OPTIONS
        ).json(path)
        return path

    def files(self, source: Source) -> DataFrame:
        """List non-empty files by ``path`` and ``landed_file`` (as in ``read``); metadata only."""
        self.folder.make(source.name)
        empty_length = when(col("path").endswith(".gz"), EMPTY_GZIP_BYTES).otherwise(0)
        return (
            self.spark.read.format("binaryFile")
            .load(self.folder.path(source.name), recursiveFileLookup=True)
            .filter(col("length") > empty_length)
            .select("path", col("_metadata.file_path").alias("landed_file"))
        )

    def read(self, source: Source, paths: list[str] | None = None) -> DataFrame:
        """Read documents from ``paths`` (all files by default), adding a ``landed_file`` column."""
        self.folder.make(source.name)
        return _read_json_lines(
            self.spark.read, source, paths or self.folder.path(source.name)
        )

    def stream(self, source: Source, **options: str) -> DataFrame:
        """Like ``read``, but return a streaming DataFrame that picks up new files as they land."""
        self.folder.make(source.name)
        reader = self.spark.readStream.options(**options)
        return _read_json_lines(reader, source, self.folder.path(source.name))


def _read_json_lines(reader, source: Source, paths: str | list[str]) -> DataFrame:
    """Read JSON Lines files, converting corrupt records into documents that fail validation.

    These use the file's modification time as their timestamps and keep the raw line in ``body``,
    so the load can quarantine and count them, then continue with the remaining records.
    """
    raw_df = reader.json(
        paths,
        schema=f"{source.documents.schema}, damaged string",
        columnNameOfCorruptRecord="damaged",
        recursiveFileLookup=True,
    )
    fallback_exprs = {
        "document_id": "xxhash64(_metadata.file_path, damaged)",
        "collected_at": "_metadata.file_modification_time",
        "landed_at": "_metadata.file_modification_time",
        "body": "concat('damaged line in ', _metadata.file_name, ': ', damaged)",
    }
    select_exprs = [
        f"nvl2(damaged, {fallback_exprs.get(name, 'NULL')}, {name}) AS {name}"
        for name in source.documents.columns
    ]
    return raw_df.selectExpr(*select_exprs, "_metadata.file_path AS landed_file")
