"""Replay archived tables through a streaming job in batches to simulate live ingestion."""

import math
from functools import partial

from pyspark.sql import DataFrame

from ridetide.session import run_concurrently, create_scratch_folder
from ridetide.sources.files import PARQUET_WRITE_OPTIONS, Folder
from ridetide.sources.landing import JSON_OPTIONS, Landing, Source
from ridetide.sources.warehouse import Warehouse
from ridetide.streaming.job import StreamJob

NUM_BATCHES = 3
MIN_ROWS_PER_TASK = 100_000
PENDING_FOLDER = "waiting"


class ReplayFeed:
    """Replays a table's rows in stored order as a Parquet file stream."""

    def __init__(self, df: DataFrame, name: str = "arrived"):
        self._rows, self._name = df, name
        self._folder = Folder(
            df.sparkSession, create_scratch_folder(df.sparkSession, "feed")
        )
        self._folder.make(name)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the delivered files."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.parquet(self._folder.path(self._name))

    def prepare(self, num_batches: int) -> list[list[str]]:
        """Stage all rows outside the stream's input folder and return the files for each batch."""
        batch_size = math.ceil(self._rows.count() / num_batches)
        rows_per_core = (
            batch_size // self._rows.sparkSession.sparkContext.defaultParallelism
        )
        self._write(
            self._folder.path(PENDING_FOLDER),
            min(batch_size, max(rows_per_core, MIN_ROWS_PER_TASK)),
        )
        files = sorted(
            self._folder.find(f"{PENDING_FOLDER}/part-*"),
            key=lambda name: (len(name), name),
        )
        bounds = [
            math.ceil(len(files) * i / num_batches) for i in range(num_batches + 1)
        ]
        return [files[start:end] for start, end in zip(bounds, bounds[1:])]

    def deliver(self, files: list[str]) -> None:
        """Move one batch of staged files into the stream's input folder."""
        for file in files:
            self._folder.move(file, self._name + file.removeprefix(PENDING_FOLDER))

    def _write(self, path: str, rows_per_file: int) -> None:
        self._rows.write.options(
            maxRecordsPerFile=rows_per_file, **PARQUET_WRITE_OPTIONS
        ).parquet(path)


class DocumentReplayFeed(ReplayFeed):
    """Replays a source's documents in landing order as JSON files in a landing zone."""

    def __init__(self, documents: DataFrame, source: Source):
        super().__init__(documents, source.name)
        self._source = source

    def stream(self) -> DataFrame:
        return Landing(self._rows.sparkSession, self._folder.location).stream(
            self._source
        )

    def _write(self, path: str, rows_per_file: int) -> None:
        sorted_df = self._rows.orderBy("landed_at", "document_id")
        sorted_df.write.options(maxRecordsPerFile=rows_per_file, **JSON_OPTIONS).json(
            path
        )


def replay(
    job: StreamJob, *feeds: ReplayFeed, num_batches: int = NUM_BATCHES
) -> Warehouse:
    """Run a job over its feeds and return the temporary warehouse that holds its output.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = job.rows.sparkSession
    warehouse = Warehouse.temporary(spark)
    batches_by_feed = run_concurrently(
        spark, *[partial(feed.prepare, num_batches) for feed in feeds]
    )
    for batch in zip(*batches_by_feed):
        for feed, files in zip(feeds, batch):
            feed.deliver(files)
        job.catch_up(warehouse)
    return warehouse
