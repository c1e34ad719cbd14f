"""Add parks to the directory, manually or from documents. Existing entries are never updated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ridetide.functions.json_values import as_text
from ridetide.operators.joins import join_skew_aware
from ridetide.operators.ranking import keep_max_per_key
from ridetide.sources.documents import parse_live
from ridetide.sources.tables import PARKS
from ridetide.sources.warehouse import Warehouse


def find_unlisted_parks(documents: DataFrame, parks: DataFrame) -> DataFrame:
    """Return parks missing from the directory, using the name from each park's latest document.

    Any well-formed JSON object with a name is accepted, even one that a load would reject.
    """
    named_documents = (
        parse_live(join_skew_aware(documents, parks, ["park_id"], "anti"))
        .withColumn("park_name", as_text(col("content.name")))
        .filter(col("park_name") != "")
    )
    latest = keep_max_per_key(
        named_documents, ["park_id"], ["collected_at", "document_id", "park_name"]
    )
    return latest.select(*PARKS.columns)


def onboard_parks(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Append the unlisted parks to the stored directory, and return the new entries."""
    with warehouse.commit("onboard_parks") as commit:
        commit.write(PARKS, find_unlisted_parks(documents, commit.read(PARKS)))
    return commit.written(PARKS)


def add_parks(warehouse: Warehouse, parks: DataFrame) -> int:
    """Insert the parks that are not already in the directory and return the number inserted."""
    entries = (
        parks.dropna().groupBy("park_id").agg(F.max("park_name").alias("park_name"))
    )
    with warehouse.commit("add_parks") as commit:
        commit.write(PARKS, entries.join(commit.read(PARKS), "park_id", "anti"))
    return commit.row_counts[PARKS.name]


def compute_directory_coverage(
    parks: DataFrame, new_parks: DataFrame, waits: DataFrame
) -> DataFrame:
    """Return each directory entry with its wait row count and whether it is in ``new_parks``."""
    snapshot_counts = waits.groupBy("park_id").count()
    return (
        parks.join(
            new_parks.select("park_id", lit(True).alias("is_new")), "park_id", "left"
        )
        .join(
            snapshot_counts.withColumnRenamed("count", "snapshots"), "park_id", "left"
        )
        .fillna({"is_new": False, "snapshots": 0})
    )
