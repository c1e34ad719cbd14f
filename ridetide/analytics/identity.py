"""Track rides across name and id changes, either of which splits a ride in the ride mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, trim

from ridetide.operators.components import find_connected_components
from ridetide.operators.grains import filter_with_ride_id
from ridetide.operators.joins import join_group_aggregates
from ridetide.operators.timeline import find_value_runs
from ridetide.session import checkpoint_dataframe
from ridetide.sources.tables import Table

NAME_HISTORY = Table(
    "ride_name_history",
    "ride_id string, version int, ride_name string, valid_from timestamp, valid_to timestamp, "
    "is_current boolean, pulls bigint",
)


def build_name_history(waits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ride names; reverting to an old name creates a new version."""
    named_rides = filter_with_ride_id(waits).filter(col("ride_name").isNotNull())
    return find_value_runs(named_rides, ["ride_id"], F.max("ride_name")).select(
        "ride_id",
        col("run").alias("version"),
        col("value").alias("ride_name"),
        col("first_at").alias("valid_from"),
        col("following_at").alias("valid_to"),
        col("following_at").isNull().alias("is_current"),
        "pulls",
    )


def resolve_ride_identities(waits: DataFrame) -> DataFrame:
    """Group ids that refer to the same ride, using the smallest as the canonical id.

    Two ids are linked if they ever had the same name in the same park, ignoring case and
    surrounding spaces. Links are transitive, so each id gets an edge to the smallest id sharing
    its name rather than to every other id.
    """
    name_counts = (
        filter_with_ride_id(waits).groupBy("ride_id", "park_id", "ride_name").count()
    )
    normalized = checkpoint_dataframe(
        name_counts.withColumn("ride_name", lower(trim("ride_name")))
    )
    named_rides = normalized.filter(col("ride_name") != "")
    name_keys = ["park_id", "ride_name"]
    min_ids = named_rides.groupBy(*name_keys).agg(F.min("ride_id").alias("first_id"))
    edges = join_group_aggregates(named_rides, min_ids, name_keys).select(
        "ride_id", "first_id"
    )
    rides = (
        normalized.groupBy("ride_id")
        .agg(F.sum("count").alias("snapshots"))
        .join(
            find_connected_components(edges).withColumnRenamed("node", "ride_id"),
            "ride_id",
            "left",
        )
        .withColumn("canonical_ride_id", coalesce("root", "ride_id"))
    )
    group_totals = rides.groupBy("canonical_ride_id").agg(
        count("*").alias("group_ids"), F.sum("snapshots").alias("group_snapshots")
    )
    id_mapping = rides.select("ride_id", "canonical_ride_id")
    return join_group_aggregates(id_mapping, group_totals, ["canonical_ride_id"])
