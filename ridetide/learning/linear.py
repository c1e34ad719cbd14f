"""Store linear models as small tables and score them with column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct

from ridetide.sources.tables import Table
from ridetide.sources.warehouse import Warehouse

INTERCEPT = "intercept"


def define_metrics_table(name: str) -> Table:
    """Define a small name/value table, e.g. for model weights or evaluation metrics."""
    return Table(name, "name string, value double")


def write_metrics(
    warehouse: Warehouse, table: Table, metrics: Mapping[str, float | None]
) -> None:
    """Overwrite a table defined by ``define_metrics_table`` with ``metrics``."""
    rows = [
        struct(lit(name).alias("name"), lit(value).cast("double").alias("value"))
        for name, value in metrics.items()
    ]
    single_row_df = warehouse.spark.range(1, numPartitions=1)
    warehouse.store(table, single_row_df.select(inline(array(*rows))))


def read_metrics(warehouse: Warehouse, table: Table) -> dict[str, float | None]:
    """Read a table defined by ``define_metrics_table`` into a dict."""
    metrics = dict(warehouse.read(table).collect())
    if not metrics:
        raise LookupError(
            f"{table.name} has not been stored in {warehouse.folder.location}"
        )
    return metrics


def linear_score(weights: Mapping[str, float], features: Sequence[str]) -> Column:
    """Return the intercept plus the weighted sum of features. Missing weights default to 0."""
    terms = (col(name).cast("double") * weights.get(name, 0.0) for name in features)
    return sum(terms, lit(weights.get(INTERCEPT, 0.0)))
