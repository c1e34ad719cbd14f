"""Export stored marts as CSV for a reporting tool.

Each export is written to a new folder under ``<warehouse>/exports/<mart>/``. The ``LATEST`` pointer
file in that directory is updated only after the export completes, so a tool that refreshes during
an export never reads partial output.
"""

import logging

from pyspark.sql import DataFrame

from ridetide.models.build import read_sorted_mart
from ridetide.models.marts import PARK_MART, RIDE_MART
from ridetide.sources.csv_files import read_csv, write_csv
from ridetide.sources.tables import Table
from ridetide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORTED_MARTS = (PARK_MART, RIDE_MART)


def export_mart(warehouse: Warehouse, mart: Table) -> int:
    """Replace the export of a stored mart, and return the number of rows exported."""
    with warehouse.commit(f"export.{mart.name}") as commit:
        path = commit.new_folder(_get_export_path(mart))
        row_count = write_csv(read_sorted_mart(warehouse, mart), path)
    warehouse.folder.replace_text(f"{_get_export_path(mart)}/LATEST", path)
    log.info("exported %d rows to %s", row_count, path)
    return row_count


def read_export(warehouse: Warehouse, mart: Table) -> DataFrame:
    """Read a mart's current CSV export as a reporting tool would see it."""
    return read_csv(
        warehouse.spark, warehouse.current_folder(_get_export_path(mart)), mart
    )


def _get_export_path(mart: Table) -> str:
    return f"exports/{mart.name}"
