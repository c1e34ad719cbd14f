"""Staging views: all raw rows, enriched with the names and categories that consumers filter on.

The views are defined as SQL text, which Spark resolves on every query, so they include rows appended
after they were published. A view created from a DataFrame would keep its original file listing.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ridetide.functions.categories import (
    TEMP_CATEGORY,
    WAIT_CATEGORY,
    WEATHER_CONDITION,
)
from ridetide.functions.clock import (
    local_date_sql,
    local_hour_sql,
    utc_hour_sql,
    weekday_sql,
)
from ridetide.sources.tables import (
    PARKS,
    RAW_FORECAST,
    RAW_WAIT_TIMES,
    RAW_WEATHER,
    Table,
    TableSource,
)
from ridetide.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StagingView:
    """A view that adds the park name, where applicable, and ``derived`` SQL columns to a raw table."""

    name: str
    table: Table
    derived: dict[str, str]

    def derive(self, df: DataFrame) -> DataFrame:
        """Add the view's derived columns to raw rows."""
        return df.withColumns({name: expr(sql) for name, sql in self.derived.items()})

    def publish(self, source: TableSource, database: str | None = None) -> None:
        """Register the view so it can be queried by name; see ``publish_view``.

        For a date-partitioned warehouse table, the last column is ``utc_date``, the date of
        ``collected_at``. Filtering on it enables partition pruning.
        """
        columns = self.table.columns
        relation = f"{source.relation_sql(self.table)} AS raw"
        if "park_id" in columns:
            columns.append("park_name")
            relation += (
                f" LEFT JOIN {source.relation_sql(PARKS)} AS parks USING (park_id)"
            )
        columns += [f"{sql} AS {name}" for name, sql in self.derived.items()]
        if self.table.dated_by and isinstance(source, Warehouse):
            columns.append("utc_date")
        query = f"SELECT {', '.join(columns)} FROM {relation}"
        publish_view(source.spark, self.name, query, database)


def publish_view(
    spark: SparkSession, name: str, query: str, database: str | None
) -> None:
    """Create or replace a view in ``database``, or a temporary view if no database is given."""
    view = f"VIEW {database}.{name}" if database else f"TEMPORARY VIEW {name}"
    spark.sql(f"CREATE OR REPLACE {view} AS {query}")


STG_WAIT_TIMES = StagingView(
    "stg_wait_times", RAW_WAIT_TIMES, {"wait_category": WAIT_CATEGORY}
)

# Weekday and hour are in the parks' local time zone, to match what visitors see.
STG_FORECAST = StagingView(
    "stg_forecast",
    RAW_FORECAST,
    {
        "forecast_hour": utc_hour_sql("forecasted_time"),
        "day_of_week": weekday_sql(local_date_sql("forecasted_time")),
        "hour_of_day": local_hour_sql("forecasted_time"),
    },
)

STG_WEATHER = StagingView(
    "stg_weather",
    RAW_WEATHER,
    {
        "weather_hour": utc_hour_sql("collected_at"),
        "weather_condition": WEATHER_CONDITION,
        "temp_category": TEMP_CATEGORY,
    },
)

STAGING_VIEWS = (STG_WAIT_TIMES, STG_FORECAST, STG_WEATHER)
