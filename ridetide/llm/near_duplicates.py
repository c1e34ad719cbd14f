"""Cluster near-duplicate documents by weighted Jaccard similarity of TF-IDF weighted word shingles.

1. Remove exact duplicates and count shingles across the distinct texts.
2. Prune texts with too much weight in unique shingles to reach the threshold. For the rest, compute
   weighted MinHash signatures (improved consistent weighted sampling) and split them into LSH bands.
3. Verify candidates that share a band by their exact similarity; see ``similar_texts``.
4. Each connected component of similar texts forms a duplicate class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ridetide.llm.execution import (
    content_digest,
    ship_package,
    materialize,
    stored_steps,
    text_or_empty,
)
from ridetide.llm.ragged import mix64, concat_ranges, segment_sums
from ridetide.llm.shingles import (
    find_shared_shingles,
    extract_shingles,
    lookup_document_frequencies,
)
from ridetide.llm.similar_texts import find_similar_text_roots
from ridetide.llm.weighted_minhash import compute_band_keys, compute_signature
from ridetide.llm.words import rebatch_by_text_size
from ridetide.llm.worker_memory import release_memory_after_task
from ridetide.operators.joins import join_group_aggregates, large

# Shingles with a document frequency far below this are treated as equally rare.
IDF_SMOOTHING = 100

_SIGNATURE_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "bands": pa.list_(pa.int64()),
        "total": pa.int64(),
        "private_share": pa.float64(),
        "elements": pa.binary(),
        "weights": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and LSH candidate generation.

    A pair at the threshold shares no band with probability ``(1 - threshold ** band_samples) **
    bands``, which is 1 in 17,000 for the defaults.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_samples: int = 6


def compute_idf_weights(frequencies: np.ndarray, n_texts: int) -> np.ndarray:
    """Convert document frequencies to fixed-point IDF weights from 1 to 2, in units of 1/256.

    The log IDF is smoothed and scaled to this range. Unbounded IDF would lower the similarity of
    near duplicates as their number grows, because their shared shingles become frequent.
    """
    smoothed_total = n_texts + IDF_SMOOTHING
    normalized_idf = np.log(smoothed_total / (frequencies + IDF_SMOOTHING)) / np.log(
        smoothed_total
    )
    return np.rint(256 * (1 + normalized_idf)).astype(np.uint16)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) into classes, materializing one row per distinct text.

    The columns are the text's ``digest``, ``class_id`` (the smallest doc_id in the class),
    ``class_size`` (its input row count) and ``represents`` (true for its representative text).

    Null texts are treated as empty. Texts shorter than a shingle, including empty ones, only match
    texts with the same words. IDs may be null or duplicated; a class with only null IDs has a null
    class_id. Other columns are ignored, and empty input gives an empty result.
    """
    ship_package(docs.sparkSession)
    with stored_steps(docs.sparkSession) as store:
        texts = store(_deduplicate_texts(docs))
        n_texts, total_bytes = texts.agg(count("*"), F.sum("size")).first()
        with stored_steps(docs.sparkSession) as temp_store:
            shared_shingles = temp_store(
                find_shared_shingles(texts, config.shingle_words, total_bytes or 0)
            )
            signatures = store(
                _compute_signatures(texts, shared_shingles, n_texts, config)
            )
        roots = find_similar_text_roots(signatures, config.threshold, store)
        members = texts.join(large(roots), "text_id", "left").select(
            "digest", "first_id", "copies", coalesce("root", "text_id").alias("root")
        )
        representative = F.min(struct(col("first_id").isNull(), "first_id", "digest"))
        classes = members.groupBy("root").agg(
            representative.alias("first"), F.sum("copies").alias("class_size")
        )
        return materialize(
            join_group_aggregates(members, classes, ["root"]).select(
                "digest",
                col("first.first_id").alias("class_id"),
                "class_size",
                (col("digest") == col("first.digest")).alias("represents"),
            )
        )


def assign_document_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Return doc_id, class_id and class_size per row, given ``cluster_near_duplicates`` output."""
    doc_digests = docs.select("doc_id", content_digest().alias("digest"))
    return doc_digests.join(large(classes), "digest").select(
        "doc_id", "class_id", "class_size"
    )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep exactly one row per class, choosing the smallest doc_id and preserving all columns."""
    keyed_docs = docs.select(
        struct(content_digest(), col("doc_id").cast("long")).alias("key"),
        struct("*").alias("row"),
    )
    join_key = struct("digest", "class_id").cast(
        keyed_docs.schema["key"].dataType.simpleString()
    )
    representatives = classes.where("represents").select(join_key.alias("key"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(large(representatives), "key")
        .select("row.*")
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate texts into size-bounded blocks. Generated IDs are unstable until materialized."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(rebatch_by_text_size(batches), first_block_id):
            yield batch.append_column("block", pa.array(np.full(len(batch), block_id)))

    texts = docs.groupBy(content_digest().alias("digest")).agg(
        first(text_or_empty()).alias("text"),
        F.min(col("doc_id").cast("long")).alias("first_id"),
        count("*").alias("copies"),
    )
    schema = "digest binary, text string, first_id long, copies long, block long"
    return texts.mapInArrow(assign_blocks, schema).withColumns(
        {"text_id": monotonically_increasing_id(), "size": octet_length("text")}
    )


def _compute_signatures(
    texts: DataFrame, shared_shingles: DataFrame, n_texts: int, config: SimilarityConfig
) -> DataFrame:
    def minhash_block(block: pa.Table, block_shingles: pa.Table) -> pa.Table:
        release_memory_after_task()
        rows = (
            _compute_block_signatures(block, block_shingles, n_texts, config)
            if len(block_shingles)
            else []
        )
        return pa.Table.from_pylist(list(rows), _SIGNATURE_SCHEMA)

    blocks = texts.select("block", "text_id", "text").groupBy("block")
    return blocks.cogroup(shared_shingles.groupBy("block")).applyInArrow(
        minhash_block, from_arrow_schema(_SIGNATURE_SCHEMA)
    )


def _compute_block_signatures(
    block: pa.Table, shared_shingles: pa.Table, n_texts: int, config: SimilarityConfig
) -> Iterator[dict]:
    hashes, counts, offsets = extract_shingles(
        block["text"].combine_chunks(), config.shingle_words
    )
    frequencies = lookup_document_frequencies(hashes, shared_shingles)
    idf = compute_idf_weights(frequencies, n_texts)
    shared_counts = np.where(frequencies > 1, counts, 0)
    total_weights = segment_sums(counts * idf, offsets)
    shared_fractions = segment_sums(shared_counts * idf, offsets) / total_weights
    n_samples = config.bands * config.band_samples
    for row in np.flatnonzero(shared_fractions >= config.threshold):
        span = slice(offsets[row], offsets[row + 1])
        signature = compute_signature(hashes[span], counts[span] * idf[span], n_samples)
        # Make each occurrence a distinct element, so set intersection gives the minimum weight.
        repeats = shared_counts[span]
        elements = np.repeat(hashes[span], repeats) + mix64(concat_ranges(0, repeats))
        order = np.argsort(elements)
        yield {
            "text_id": block["text_id"][row].as_py(),
            "bands": compute_band_keys(signature, config.bands),
            "total": total_weights[row],
            "private_share": 1 - shared_fractions[row],
            "elements": elements[order].tobytes(),
            "weights": np.repeat(idf[span], repeats)[order].tobytes(),
        }
