"""Shard rows by jump consistent hashing, using DataFrame functions only.

Follows Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A key's shard
depends only on the key and the shard count, so no lookup table is needed. When shards are added,
keys only move to the new shards, and only as many as are needed to keep the distribution even.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    expr,
    floor,
    lit,
    regexp_extract,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegralType, NumericType, StringType

from ridetide.llm.execution import with_join_hint, materialize, write_table

# The paper's linear congruential generator (LCG): state = state * _MULTIPLIER + 1, modulo 2 ** 64.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1

# A key takes about ln(num_shards) jumps. The probability that any of the 2 ** 64 keys exceeds this
# limit is below 1e-14.
_MAX_JUMPS = 100


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the shard for a 64-bit ``key``, matching other jump hash implementations."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def build_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "next": next_shard}
        return struct(
            *(field.cast("long").alias(name) for name, field in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _advance_lcg(state["high"], state["low"])
        stride = lit(2.0**31) / (shiftright(high, 1) + 1)
        next_state = build_state(
            high, low, state["next"], floor((state["next"] + 1) * stride)
        )
        return when(state["next"] < num_shards, next_state).otherwise(state)

    initial_state = build_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), lit(0), lit(0)
    )
    jumps = array_repeat(lit(0), min(num_shards, _MAX_JUMPS))
    return aggregate(
        jumps, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def assign_shard(df: DataFrame, num_shards: int, key: str = "doc_id") -> Column:
    """Return each row's shard. Integer keys are used as is, others hashed; nulls go to shard 0."""
    is_integer = isinstance(df.select(key).schema[0].dataType, IntegralType)
    numeric_key = col(key).cast("long") if is_integer else xxhash64(key)
    return jump_hash(when(col(key).isNull(), 0).otherwise(numeric_key), num_shards)


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their new ``shard``."""
    new_shard = assign_shard(df, new_num_shards, key)
    return df.filter(assign_shard(df, num_shards, key) != new_shard).withColumn(
        "shard", new_shard
    )


def write_shards(
    df: DataFrame, folder: str, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Write ``df`` to ``folder/shard=N`` in key order and return the rows as ``read_shards`` does.

    Write parallelism is not limited by the shard count. All rows and columns are preserved, except
    that ``shard`` and ``slot`` are replaced. Null keys sort first in shard 0. Rows with the same
    key are ordered by a hash of their values. Empty input writes no files.
    """
    df = df.drop("shard", "slot")
    aliases = [f"column_{i}" for i in range(len(df.columns))]
    hashable_types = (NumericType, StringType, BinaryType)
    hash_cols = [
        name
        for name, field in zip(aliases, df.schema)
        if isinstance(field.dataType, hashable_types)
    ]
    # Identical rows can go in any order, so the source partition ID can spread them across tasks.
    assigned = df.select(
        "*", assign_shard(df, num_shards, key), key, spark_partition_id()
    )
    assigned = assigned.toDF(*aliases, "shard", "key", "origin")
    sort_keys = ["shard", "key", xxhash64("key", *hash_cols)]
    ordered = assigned.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    sharded = ordered.select(*aliases, "shard").toDF(*df.columns, "shard")
    return _with_slots(write_table(sharded, folder, partitionBy="shard"))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows with their ``shard`` and ``slot``, a contiguous zero-based index per shard."""
    return _with_slots(spark.read.parquet(folder))


def _with_slots(df: DataFrame) -> DataFrame:
    """Add ``slot``: the row's index in its file plus the row count of the shard's earlier files."""
    file_name = col("_metadata.file_name")
    with_metadata = df.select(
        "shard",
        regexp_extract(file_name, r"^part-(\d+)", 1).cast("long").alias("task"),
        regexp_extract(file_name, r"c(\d+)\.\w+\.parquet$", 1)
        .cast("long")
        .alias("file"),
        col("_metadata.row_index").alias("number"),
        struct("*").alias("row"),
    )
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("task", "file")
    )
    file_stats = with_metadata.groupBy("shard", "task", "file").count()
    file_stats = materialize(
        file_stats.withColumn("first_slot", running_count - col("count"))
    )
    with_offsets = with_metadata.join(
        with_join_hint(file_stats), ["shard", "task", "file"]
    )
    return with_offsets.select("row.*", expr("first_slot + number").alias("slot"))


def _advance_lcg(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG one step on the 32-bit halves of its state, since Spark raises on overflow.

    The multiplier's low half is treated as negative, which keeps every product within 63 bits.
    """
    factor_high = (_MULTIPLIER >> 32) + 1
    factor_low = (_MULTIPLIER & _LOW_32_MASK) - 2**32
    product = low * factor_low + 1
    partial_high = shiftright(product, 32) + (high * factor_low).bitwiseAND(
        _LOW_32_MASK
    )
    return (partial_high + low * factor_high).bitwiseAND(
        _LOW_32_MASK
    ), product.bitwiseAND(_LOW_32_MASK)
