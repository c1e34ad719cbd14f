"""Run a stream into the warehouse so that every batch takes effect exactly once."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridetide.sources.warehouse import Commit, Warehouse

CHECKPOINTS = "_checkpoints"


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream has lost its checkpoint and would double-count earlier input."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``rows``) and the function that writes each micro-batch (``apply``).

    On restart, Spark replays the unfinished batch with the same batch ID. The commit label includes
    the batch ID and checkpoint ID, so the batch is skipped if already committed and rewritten
    otherwise. A new checkpoint reprocesses all input. Only idempotent jobs (``ignores_repeats``)
    may do so on top of their existing output; other jobs fail at startup.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Commit, DataFrame], None]
    ignores_repeats: bool = False

    def start(
        self, warehouse: Warehouse, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its last checkpoint.

        Runs every ``trigger_interval`` if given; otherwise processes the available input and stops.
        """
        if not self.ignores_repeats:
            self._refuse_foreign_commits(warehouse)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with warehouse.commit(f"{self._label(warehouse)}.{batch_id}") as commit:
                if not commit.is_repeat:
                    self.apply(commit, batch_df)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.rows.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", warehouse.folder.path(CHECKPOINTS, self.name))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, warehouse: Warehouse) -> None:
        """Process all available input, then stop."""
        self.start(warehouse).awaitTermination()

    def _label(self, warehouse: Warehouse) -> str | None:
        """Return ``<job name>.<checkpoint ID>``, or None if there is no checkpoint."""
        metadata_path = f"{CHECKPOINTS}/{self.name}/metadata"
        if not warehouse.folder.exists(metadata_path):
            return None
        return (
            f"{self.name}.{json.loads(warehouse.folder.read_text(metadata_path))['id']}"
        )

    def _refuse_foreign_commits(self, warehouse: Warehouse) -> None:
        batch_labels = [
            label for label in warehouse.labels() if label.startswith(f"{self.name}.")
        ]
        if {label.rpartition(".")[0] for label in batch_labels} - {
            self._label(warehouse)
        }:
            raise CheckpointMismatchError(
                f"{self.name} has written to this warehouse from another checkpoint; restore "
                f"{warehouse.folder.path(CHECKPOINTS, self.name)} or start in a new warehouse"
            )
