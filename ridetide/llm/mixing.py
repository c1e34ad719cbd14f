"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

1. Allocate the word budget across sources by weight, capping how often each source repeats.
2. Split the mix into equal blocks and assign them to sources by highest quotient, so that each
   shard gets a whole number of blocks from each source.
3. Concatenate each source's documents in a seeded random order into a repeating word stream (keyed
   by the ``line`` column), and assign consecutive blocks to each shard. No word is repeated until
   its source is exhausted, and only the last document of a source is truncated.

Planning never shuffles the text column, and each source's offsets are computed in parallel.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from ridetide.llm.apportionment import allocate_capped_shares, allocate_shard_quotas
from ridetide.llm.execution import materialize, text_or_empty
from ridetide.operators.joins import large

Weights = Mapping[str | None, float]

# Quotas are computed on the driver and broadcast, so their count is checked up front.
MAX_QUOTAS = 2_000_000
MIN_BLOCKS_PER_SOURCE = 200
_COPIES_PER_TASK = 10_000
_IDENTITY_COLUMNS = ("doc_id", "source", "fingerprint")


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a weighted mix of sources.

    ``documents`` has one row per input row: doc_id, source, size, source_size and target, plus a
    row ``fingerprint`` and a ``copy`` index that distinguishes duplicate rows.
    ``quotas`` has source, shard and blocks.
    ``pieces`` maps document spans to shards: repetition ``repeat`` of a document contributes
    ``words`` words, starting at ``first_word``, to ``shard`` at offset ``position``.
    """

    block_words: int
    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with a ``taken`` column counting sampled words, repeats included."""
        combined = self.documents.unionByName(self.pieces, allowMissingColumns=True)
        sampled_words = coalesce(F.sum("words"), lit(0)).alias("taken")
        return combined.groupBy(*self.documents.columns).agg(sampled_words)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the planned ``docs``, with all columns, once per sampled occurrence.

        Texts are not truncated: a partial occurrence is kept if it covers at least half the words.
        Rows with the same ID, source and text are represented by an arbitrary one of them.
        """
        occurrence_keys = [*_IDENTITY_COLUMNS, "copy", "repeat", "size"]
        occurrences = self.pieces.groupBy(*occurrence_keys).agg(
            F.sum("words").alias("words")
        )
        occurrences = occurrences.filter(2 * col("words") >= col("size"))
        occurrences = occurrences.select(struct(*_IDENTITY_COLUMNS).alias("identity"))
        rows = docs.select(
            struct(*_build_identity_columns()).alias("identity"),
            struct("*").alias("row"),
        )
        return (
            rows.dropDuplicates(["identity"])
            .join(large(occurrences), "identity")
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    fraction: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    shards: int = 64,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``fraction`` times the total word count of ``docs`` (doc_id, source, text).

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the source
    names (in code point order, null last). ``block_words`` is halved until the smallest target
    spans 200 blocks, which keeps each source's rounding error small.

    Words are split on ASCII whitespace. Null and empty texts have size 0 and are never sampled.
    Null is a valid source, and sources without a weight are not sampled. IDs may be null or
    duplicated; each row is a separate document. Other columns are ignored, and empty input gives an
    empty mix. The plan depends on the rows and the seed, not on row order or partitioning.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(_compute_document_sizes(docs))
    names, sizes = _collect_source_sizes(doc_sizes, MAX_QUOTAS // shards)
    weights_by_source = weights(names) if callable(weights) else weights
    if any(weight < 0 for weight in weights_by_source.values()):
        raise ValueError("weights must not be negative")
    caps = [max_repeats * size for size in sizes]
    source_weights = [Fraction(weights_by_source.get(name, 0)) for name in names]
    targets = allocate_capped_shares(
        Fraction(fraction) * sum(sizes), source_weights, caps
    )
    min_target = min(filter(None, targets), default=0)
    while block_words > 1 and block_words * MIN_BLOCKS_PER_SOURCE > min_target:
        block_words //= 2
    n_blocks = round(sum(targets) / block_words)
    quotas = allocate_shard_quotas(
        targets, n_blocks, [cap // block_words for cap in caps], shards
    )

    sources = spark.createDataFrame(
        pa.table(
            {
                "name": pa.array(names, pa.string()),
                "line": np.arange(len(names)),
                "source_size": pa.array(sizes, pa.int64()),
                "target": np.array(targets, float),
                "line_end": quotas.sum(axis=0) * block_words,
            }
        )
    )
    shard_ranges = spark.createDataFrame(
        _compute_shard_ranges(quotas * block_words)
    ).join(sources, "line")
    documents = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    )
    columns = [*_IDENTITY_COLUMNS, "copy", "size", "source_size", "target"]
    pieces = _intersect_shard_ranges(
        _with_source_offsets(documents, seed), shard_ranges, max_repeats, shards
    )
    quota = expr(f"(stretch_end - stretch_start) DIV {block_words}")
    return Mix(
        block_words,
        documents.select(*columns),
        shard_ranges.select(
            col("name").alias("source"), "shard", quota.alias("blocks")
        ),
        pieces.select(*columns, "repeat", "shard", "position", "first_word", "words"),
    )


def _build_identity_columns() -> list[Column]:
    source = col("source").cast("string").alias("source")
    return [col("doc_id"), source, xxhash64("doc_id", "text").alias("fingerprint")]


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's identity columns, word count and index among its duplicates."""
    word_count = regexp_count(text_or_empty(), lit(r"\S+")).cast("long")
    duplicate_counts = docs.groupBy(
        *_build_identity_columns(), word_count.alias("size")
    ).count()
    # Count duplicates, then explode them in chunks, to avoid the skew of numbering all in one task.
    chunk_start = explode(expr(f"sequence(0L, count - 1, {_COPIES_PER_TASK}L)"))
    copy_idx = explode(
        expr(f"sequence(first, least(first + {_COPIES_PER_TASK}, count) - 1)")
    )
    chunks = duplicate_counts.withColumn("first", chunk_start).repartition(
        "fingerprint", "first"
    )
    return chunks.select(*_IDENTITY_COLUMNS, "size", copy_idx.alias("copy"))


def _collect_source_sizes(
    doc_sizes: DataFrame, max_sources: int
) -> tuple[list[str | None], list[int]]:
    sizes = dict(
        doc_sizes.groupBy("source").sum("size").limit(max_sources + 1).collect()
    )
    if len(sizes) > max_sources:
        raise ValueError(
            f"over {max_sources} sources: group them, or ask for fewer shards"
        )
    names = sorted(sizes, key=lambda name: (name is None, name))
    return names, [sizes[name] for name in names]


def _compute_shard_ranges(word_counts: np.ndarray) -> pa.Table:
    """Convert (shard, source) word counts to source stream ranges and offsets within shards."""
    shard, source_idx = np.nonzero(word_counts)
    return pa.table(
        {
            "line": source_idx,
            "shard": shard.astype(np.int32),
            "stretch_start": (word_counts.cumsum(axis=0) - word_counts)[
                shard, source_idx
            ],
            "stretch_end": word_counts.cumsum(axis=0)[shard, source_idx],
            "shard_start": (word_counts.cumsum(axis=1) - word_counts)[
                shard, source_idx
            ],
        }
    )


def _with_source_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` within its source stream.

    Uses a two-level prefix sum: the leading bits of the random sort key split each stream into
    sections, and sizes are accumulated within each section and then across section totals.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = xxhash64(lit(seed), "fingerprint", "copy")
    section = shiftright(sort_key, 64 - (4 * n_partitions).bit_length())
    keyed_docs = documents.filter("size > 0").withColumns(
        {"order": sort_key, "section": section}
    )

    def exclusive_cumsum(size_col: str, window: Window) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(size_col)

    sections = keyed_docs.groupBy("line", "section").agg(
        F.sum("size").alias("section_size")
    )
    sections = sections.withColumn(
        "section_start",
        exclusive_cumsum("section_size", Window.partitionBy("line").orderBy("section")),
    )
    local_offset = exclusive_cumsum(
        "size", Window.partitionBy("line", "section").orderBy("order", "doc_id")
    )
    return keyed_docs.join(large(sections), ["line", "section"]).withColumn(
        "offset", col("section_start") + local_offset
    )


def _intersect_shard_ranges(
    doc_offsets: DataFrame, shard_ranges: DataFrame, max_repeats: int, shards: int
) -> DataFrame:
    """Range-join document occurrences to shard ranges, using bins about one shard range wide."""

    def get_bin(offset_expr: str) -> Column:
        return expr(f"({offset_expr}) DIV (line_end DIV {shards} + 1)")

    def explode_bins(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.withColumn(
            "bin", explode(sequence(get_bin(start), get_bin(f"{end} - 1")))
        )

    occurrences = (
        doc_offsets.withColumn(
            "repeat", explode(sequence(lit(0), lit(max_repeats - 1)))
        )
        .withColumn("use_start", expr("repeat * source_size + offset"))
        .withColumn("use_end", expr("least(use_start + size, line_end)"))
        .filter("use_start < line_end")
    )
    shard_ranges = explode_bins(shard_ranges, "stretch_start", "stretch_end").select(
        "line", "bin", "shard", "stretch_start", "stretch_end", "shard_start"
    )
    return (
        explode_bins(occurrences, "use_start", "use_end")
        .join(broadcast(shard_ranges), ["line", "bin"])
        .withColumn("start", greatest("use_start", "stretch_start"))
        .withColumn("words", expr("least(use_end, stretch_end) - start"))
        .filter((col("words") > 0) & (col("bin") == get_bin("start")))
        .withColumn("first_word", expr("start - use_start"))
        .withColumn("position", expr("shard_start + start - stretch_start"))
    )
