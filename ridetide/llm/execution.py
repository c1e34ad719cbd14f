"""Shared Spark helpers for the corpus operators: materialization, join hints and file I/O."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, sha2, unhex

from ridetide.llm.words import SLICE_BYTES
from ridetide.session import create_scratch_folder, session_settings, temporary_folder
from ridetide.sources.files import Folder

Store = Callable[[DataFrame], DataFrame]

# Besides text, each row holds a few numbers or digests, so a broadcast totals tens of megabytes.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_TEXT_BYTES = 16 << 20

# Shuffle files can be as large as the corpus and are not needed once a step's table is written.
# Without this setting, Spark keeps them until garbage collection releases them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Tasks process one slice at a time, so larger batches only waste JVM and worker buffer memory.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def write_table(df: DataFrame, path: str, **options) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF):
        df.write.parquet(path, compression="zstd", **options)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder for the lifetime of the application."""
    return write_table(df, f"{create_scratch_folder(df.sparkSession, 'result')}/rows")


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with temporary_folder(spark, "steps") as folder:
        yield lambda df: write_table(df, f"{folder}/{uuid.uuid4().hex}")


def with_join_hint(df: DataFrame, *text_columns: str) -> DataFrame:
    """Count a materialized table and hint a broadcast join if it is small, otherwise sort-merge.

    ``text_columns`` names the columns of unbounded length, whose byte size is also checked.
    """
    row_count, *byte_sizes = df.agg(
        count("*"), *(F.sum(octet_length(c)) for c in text_columns)
    ).first()
    can_broadcast = (
        row_count <= MAX_BROADCAST_ROWS
        and sum(filter(None, byte_sizes)) <= MAX_BROADCAST_TEXT_BYTES
    )
    return df.hint("broadcast" if can_broadcast else "merge")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop unmatched rows ahead of a join to ``keys``, if ``keys`` is small enough to broadcast."""
    if keys.count() > MAX_BROADCAST_ROWS:
        return df
    return df.join(keys.hint("broadcast"), keys.columns, "semi")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def content_digest(column: str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of a text column, treating null as empty."""
    return unhex(sha2(text_or_empty(column), 256))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python workers can import it without installation."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    root = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in root.rglob("*.py"):
            archive.writestr(str(file.relative_to(root.parent)), file.read_bytes())
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    name = f"{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, zip_buffer.getvalue())
    context.addPyFile(folder.path(name))
    _contexts_with_package.add(context)


def attempt_file_name(suffix: str) -> str:
    """Generate a file name that is unique across tasks and task attempts.

    Writers list their files in a manifest table. Spark commits the rows of only one attempt per
    task, so orphaned files from failed or speculative attempts are never read.
    """
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file in the shared file system, from inside a task."""
    fs, fs_path = _resolve_file_system(path)
    return fs.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file in the shared file system for range reads, from inside a task."""
    fs, fs_path = _resolve_file_system(path)
    return fs.open_input_file(fs_path)


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
