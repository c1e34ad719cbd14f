"""Table definitions for the raw history, its lookup tables and its source documents."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``dated_by`` names the timestamp column whose UTC date partitions the stored table. Writes append
    to an ``append_only`` table and overwrite any other: in full, or per day if date-partitioned.
    Date-partitioned writes shuffle by date unless ``grouped_by_day`` marks the input as already
    clustered. Current-state tables are instead hash-bucketed on the ``bucketed_by`` key and
    overwritten per bucket.
    """

    name: str
    schema: str
    dated_by: str | None = None
    append_only: bool = False
    grouped_by_day: bool = False
    bucketed_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema."""
        casts = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]
        return df.selectExpr(*casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table schema."""
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


class TableSource(Protocol):
    """Interface for reading tables, implemented by ``Archive`` and ``Warehouse``."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read all rows of the table."""

    def read_period(
        self, table: Table, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Read a date-partitioned table from ``start`` (inclusive) to ``end`` (exclusive)."""

    def relation_sql(self, table: Table) -> str:
        """Return SQL for a FROM clause that resolves the table's current rows at query time."""


RAW_WAIT_TIMES = Table(
    "raw_wait_times",
    "ride_id string, ride_name string, park_id string, status string, standby_wait int, "
    "lightning_lane_state string, lightning_lane_return_start timestamp, collected_at timestamp",
    dated_by="collected_at",
    append_only=True,
)
RAW_FORECAST = Table(
    "raw_forecast",
    "ride_id string, ride_name string, park_id string, forecasted_time timestamp, "
    "wait_time int, percentage double, collected_at timestamp",
    dated_by="collected_at",
    append_only=True,
)
# One reading per hour for the whole region is too little data to partition.
RAW_WEATHER = Table(
    "raw_weather",
    "collected_at timestamp, temperature_f double, humidity_pct int, precipitation_mm double, "
    "weather_code int, wind_speed_kmh double",
    append_only=True,
)
RAW_TABLES = (RAW_WAIT_TIMES, RAW_FORECAST, RAW_WEATHER)

PARKS = Table("parks", "park_id string, park_name string", append_only=True)
RIDE_LOCATIONS = Table(
    "ride_locations", "ride_id string, latitude double, longitude double"
)

LIVE_DOCUMENTS = Table(
    "live_documents",
    "document_id bigint, park_id string, collected_at timestamp, landed_at timestamp, body string",
)
WEATHER_DOCUMENTS = Table(
    "weather_documents",
    "document_id bigint, collected_at timestamp, landed_at timestamp, body string",
)
