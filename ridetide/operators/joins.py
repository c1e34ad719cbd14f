"""Joins and unions shared by the jobs.

No join forces a broadcast. Spark may broadcast the park lookup or weather table if it falls under
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles both sides and splits skewed
partitions. A side that grows with the snapshots is marked ``large``, unless its size was measured.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def large(df: DataFrame) -> DataFrame:
    """Hint that joins to ``df`` should use a sort-merge join, which can spill at any size.

    Snapshots compress to a few bytes each, so based on file size Spark would broadcast millions.
    """
    return df.hint("merge")


def join_skew_aware(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe keys so that adaptive query execution (AQE) can split skewed partitions.

    AQE can only do so when both sides come directly from a shuffle. A plain equi-join would reuse
    the partitioning of an upstream aggregate; a null-safe join does not.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to their source rows. As in ``groupBy``, null keys match."""
    return join_skew_aware(df, large(aggregates), keys, how)


def with_weather(df: DataFrame, readings: DataFrame, how: str = "inner") -> DataFrame:
    """Join the weather readings on ``wait_hour``."""
    return join_skew_aware(df, readings, ["wait_hour"], how)


def with_park_name(df: DataFrame, parks: DataFrame) -> DataFrame:
    """Add ``park_name`` by looking up ``park_id`` in ``parks``; null for an unknown park."""
    return df.join(parks, "park_id", "left")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
