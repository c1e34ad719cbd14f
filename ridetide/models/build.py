"""Build and serve the models."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from ridetide.models import marts
from ridetide.models.carry_over import write_weather_mart
from ridetide.models.marts import MARTS, PARK_MART, RIDE_MART, WEATHER_MART
from ridetide.models.staging import STAGING_VIEWS, publish_view
from ridetide.operators.joins import union_by_name
from ridetide.session import run_concurrently
from ridetide.sources.tables import (
    PARKS,
    RAW_WAIT_TIMES,
    RAW_WEATHER,
    Table,
    TableSource,
)
from ridetide.sources.warehouse import Commit, Warehouse


def build_marts(
    source: TableSource,
    warehouse: Warehouse,
    as_of: datetime,
    only: tuple[Table, ...] = MARTS,
    carry_over: bool = False,
) -> dict[str, int]:
    """Overwrite the marts in a single commit and return their row counts.

    The park and ride marts cover the 24 hours before ``as_of`` and anything later. The weather mart
    covers the full history. If ``carry_over`` is set and ``source`` is the warehouse itself, it is
    refreshed incrementally, reusing the aggregates of unchanged hours.
    """
    parks = source.read(PARKS)
    recent_waits = marts.read_recent_waits(source, as_of)
    builders = {
        PARK_MART: lambda: marts.build_park_mart(recent_waits, parks),
        RIDE_MART: lambda: marts.build_ride_mart(recent_waits, parks),
        WEATHER_MART: lambda: marts.weather_mart(
            source.read(RAW_WAIT_TIMES), source.read(RAW_WEATHER), parks
        ),
    }

    def write_mart(commit: Commit, mart: Table) -> None:
        if mart == WEATHER_MART and carry_over and source is warehouse:
            write_weather_mart(warehouse, commit)
        else:
            commit.write(mart, builders[mart]())

    with warehouse.commit("marts") as commit:
        run_concurrently(
            source.spark, *[partial(write_mart, commit, mart) for mart in only]
        )
    return commit.row_counts


def build_models(
    source: TableSource,
    warehouse: Warehouse,
    as_of: datetime,
    database: str | None = None,
    carry_over: bool = False,
) -> dict[str, int]:
    """Publish the staging views, overwrite the marts, and return the marts' row counts.

    If ``database`` is given, all six models are registered there as persistent views for SQL users.
    """
    run_concurrently(
        source.spark,
        *[partial(view.publish, source, database) for view in STAGING_VIEWS],
    )
    row_counts = build_marts(source, warehouse, as_of, carry_over=carry_over)
    if database:
        for mart in MARTS:
            query = f"SELECT * FROM parquet.`{warehouse.current_folder(mart.name)}`"
            publish_view(source.spark, mart.name, query, database)
    return row_counts


def read_sorted_mart(warehouse: Warehouse, mart: Table) -> DataFrame:
    """Read a stored mart in the sort order that consumers expect."""
    return warehouse.read(mart).orderBy(*marts.get_sort_order(mart))


def get_model_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the name, kind (view or table) and row count of each built model."""
    views = [
        (view.name, "view", warehouse.spark.table(view.name)) for view in STAGING_VIEWS
    ]
    tables = [(mart.name, "table", warehouse.read(mart)) for mart in MARTS]
    return union_by_name(
        df.agg(
            lit(name).alias("model_name"),
            lit(kind).alias("kind"),
            count("*").alias("row_count"),
        )
        for name, kind, df in views + tables
    )
