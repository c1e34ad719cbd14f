"""Inject a failure partway through a load to verify that a restart recovers from it."""

from contextlib import suppress

from pyspark.sql import DataFrame

from ridetide.plans.loads import load_new_documents
from ridetide.sources.landing import Landing
from ridetide.sources.tables import RAW_FORECAST, Table
from ridetide.sources.warehouse import Warehouse


class InjectedFailureError(RuntimeError):
    """Raised to simulate a write failure during a recovery drill."""


class FailingWarehouse(Warehouse):
    """A warehouse with the same tables as ``warehouse``, where writes to ``failing_table`` fail."""

    def __init__(self, warehouse: Warehouse, failing_table: Table):
        super().__init__(warehouse.spark, warehouse.folder.location)
        self._failing = failing_table

    def write_files(self, table: Table, df: DataFrame, write_id: str) -> int:
        if table.name == self._failing.name:
            raise InjectedFailureError(f"stopped before writing {table.name}")
        return super().write_files(table, df, write_id)


def simulate_partial_load(landing: Landing, warehouse: Warehouse) -> None:
    """Run a load that writes its wait rows but fails to write its forecast rows."""
    with suppress(InjectedFailureError):
        load_new_documents(landing, FailingWarehouse(warehouse, RAW_FORECAST))
