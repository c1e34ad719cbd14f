"""Read and write CSV for reporting tools: UTF-8, uppercase headers, quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.sources.files import write_counted
from ridetide.sources.tables import Table

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new folder with a header in each file, and return the row count."""
    return write_counted(
        df.toDF(*map(str.upper, df.columns)), path, "csv", **CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV export of ``table``. Timestamps stay strings, as the reporting tool sees them."""
    schema = ", ".join(
        f"{name} {'string' if dtype == 'timestamp' else dtype}"
        for name, dtype in table.types.items()
    )
    return spark.read.options(**CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )
