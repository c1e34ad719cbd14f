"""Handle data skew by separately processing the few hot keys that are too large for one task."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when, xxhash64

from ridetide.operators.joins import join_skew_aware
from ridetide.session import materialize_to_parquet

Transform = Callable[[DataFrame], DataFrame]

MAX_IN_FILTER_KEYS = 200

# The number of rows a task can group and sort in about 100 MB.
ROWS_PER_TASK = 250_000


class KeySet:
    """A set of keys for filtering rows, from the first column of ``keys``. Keys must not be null.

    A small set becomes an IN filter that is pushed down to the scan. A larger set uses a join.
    """

    def __init__(self, keys: DataFrame, max_filter_keys: int = MAX_IN_FILTER_KEYS):
        self._keys, self._column = keys, keys.columns[0]
        self._first_rows = keys.limit(max_filter_keys + 1).toArrow()
        self._are_few = len(self._first_rows) <= max_filter_keys

    def __bool__(self) -> bool:
        return len(self._first_rows) > 0

    @cached_property
    def table(self) -> DataFrame:
        """All of ``keys``, materialized so that Spark has accurate size statistics."""
        if self._are_few:
            return self._keys.sparkSession.createDataFrame(self._first_rows)
        return materialize_to_parquet(self._keys)

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self._are_few:
            return df.filter(self._is_listed())
        return join_skew_aware(df, self.table, [self._column], "semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if self._are_few:
            return df.filter(~self._is_listed())
        return join_skew_aware(df, self.table, [self._column], "anti")

    def _is_listed(self) -> Column:
        return col(self._column).isin(self._first_rows[self._column].to_pylist())


def by_key_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    transform_normal: Transform,
    transform_hot: Transform,
) -> DataFrame:
    """Apply ``transform_normal`` to keys with at most ``max_rows`` rows, ``transform_hot`` to the rest.

    Counting scans only the ``keys`` columns. ``transform_normal`` receives its input partitioned by
    them, so its aggregations and windows need no further shuffle. ``transform_hot`` must produce the
    same result without moving all of a key's rows to one partition.

    The partition count scales with the row count. By default, Spark would base it on compressed
    size and never exceed the session's shuffle partition setting.
    """
    keyed = df.withColumn("_key", xxhash64(*keys))
    count = col("count")
    key_counts = keyed.groupBy("_key").count()
    is_hot = count > max_rows
    normal_row_count, has_hot_keys = key_counts.agg(
        F.sum(when(~is_hot, count)), bool_or(is_hot)
    ).first()
    if not has_hot_keys:
        return transform_normal(_repartition_by_size(df, keys, normal_row_count or 0))
    hot_keys = KeySet(key_counts.filter(is_hot).select("_key"))
    normal_df = hot_keys.outside(keyed).drop("_key")
    hot_df = hot_keys.inside(keyed).drop("_key")
    return transform_normal(
        _repartition_by_size(normal_df, keys, normal_row_count or 0)
    ).unionByName(transform_hot(hot_df))


def _repartition_by_size(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    if size <= ROWS_PER_TASK:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(math.ceil(size / ROWS_PER_TASK / cores) * cores, *keys)
