"""Select top rows, rank and number rows without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ridetide.operators.joins import join_group_aggregates
from ridetide.session import checkpoint_dataframe


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum ``order_cols`` tuple per key (nulls sort lowest), plus any ``aggregates``.

    Uses an aggregate rather than a window, so partial aggregation collapses a hot key's rows before
    the shuffle.
    """
    max_row = F.max(struct(*order_cols)).alias("_greatest")
    aggregated = df.groupBy(*keys).agg(max_row, *aggregates)
    return aggregated.select("*", "_greatest.*").drop("_greatest")


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank within its key by descending ``value_col``, with gaps after ties.

    The window runs over the distinct values of a key, not over its rows.
    """
    value_counts = df.groupBy(*keys, value_col).count()
    window = Window.partitionBy(*keys).orderBy(desc(value_col))
    rank = (F.sum("count").over(window) - col("count") + 1).cast("int")
    return join_group_aggregates(
        df,
        value_counts.select(*keys, value_col, rank.alias(rank_col)),
        [*keys, value_col],
    )


def with_position(df: DataFrame, *order_cols: Column) -> DataFrame:
    """Add ``position``, a global 1-based row number in the given order.

    Rows are sorted across partitions and numbered within each. Only one count per partition is
    collected; the checkpoint keeps the partitions fixed between counting and numbering.
    """
    helper_cols = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    ordered = checkpoint_dataframe(df.orderBy(*order_cols).withColumns(helper_cols))
    partition_stats = sorted(
        ordered.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    start_positions = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, min_row_id, _), start in zip(partition_stats, start_positions):
        offsets[partition_id] = start - min_row_id
    position = col("_serial") + lit(offsets)[col("_part")]
    return ordered.withColumn("position", position.cast("int")).drop(*helper_cols)
