"""Cluster similar texts that share an LSH band, without materializing all pairs in a band.

First, each text is compared with the *pivot* of each of its bands: the text with the lowest share
of unique content, which is closest to a common source. This connects most of a cluster of any size
in linear time. Then each candidate outside a pivot's largest component is compared with all other
candidates of that pivot, in bounded-size tiles, so no edge that could merge two components is lost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    when,
)

from ridetide.llm.execution import Store, prefilter_by_keys
from ridetide.llm.ragged import from_binary
from ridetide.llm.weighted_minhash import (
    meets_similarity_threshold,
    compute_weighted_overlaps,
)
from ridetide.llm.worker_memory import release_memory_after_task
from ridetide.operators.components import find_connected_components
from ridetide.operators.joins import join_group_aggregates, large

# Approximate tile size limits, in texts and in element bytes. Whichever is reached first applies.
TILE_TEXTS = 512
TILE_BYTES = 4 << 20

LINKS_PER_TASK = 1_000_000

_EDGE_SCHEMA = "one long, other long"


def find_similar_text_roots(
    signatures: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Return the component ``root`` of each ``text_id`` that is connected to a smaller id.

    ``signatures`` holds each text's bands, its total weight, the share of that weight unique to it,
    and the sorted elements it shares with any other text, along with their weights.
    """
    candidates = store(_find_pivot_candidates(signatures))
    vectors = signatures.select("text_id", "total", "elements", "weights")
    roots = _compute_component_roots(
        store(_find_pivot_edges(candidates, vectors, threshold))
    )
    unresolved = store(_find_unresolved_candidates(candidates, roots, store))
    if not unresolved.isEmpty():
        edges = store(_find_tile_edges(unresolved, vectors, threshold))
        if not edges.isEmpty():
            roots = _compute_component_roots(edges.union(roots))
    return roots.withColumnRenamed("node", "text_id")


def _find_pivot_candidates(signatures: DataFrame) -> DataFrame:
    """Pair each band's ``pivot`` with the other texts in that band."""
    size = octet_length("elements").alias("size")
    members = signatures.select("text_id", "private_share", size, "bands")
    members = members.withColumn("band", explode("bands")).drop("bands")
    pivots = members.groupBy("band").agg(
        F.min(struct("private_share", "text_id"))["text_id"].alias("pivot"),
        count("*").alias("texts"),
    )
    with_pivots = join_group_aggregates(members, pivots.filter("texts > 1"), ["band"])
    return (
        with_pivots.filter("text_id != pivot")
        .select("pivot", "text_id", "size")
        .distinct()
    )


def _find_pivot_edges(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        for pairs in batches:
            set_pairs = zip(
                pairs["elements"], pairs["weights"], pairs["pivot_elements"]
            )
            overlap = np.array(
                [
                    _weighted_overlap(*(value.as_py() for value in pair))
                    for pair in set_pairs
                ]
            )
            totals = pairs["total"].to_numpy() + pairs["pivot_total"].to_numpy()
            edges = pa.record_batch({"one": pairs["text_id"], "other": pairs["pivot"]})
            yield edges.filter(meets_similarity_threshold(overlap, totals, threshold))

    pivots = vectors.drop("weights").toDF("pivot", "pivot_total", "pivot_elements")
    pivots = prefilter_by_keys(pivots, candidates.select("pivot").distinct())
    pairs = (
        candidates.drop("size")
        .join(large(vectors), "text_id")
        .join(large(pivots), "pivot")
    )
    return pairs.mapInArrow(verify_pairs, _EDGE_SCHEMA)


def _weighted_overlap(elements: bytes, weights: bytes, other_elements: bytes) -> int:
    left = np.frombuffer(elements, np.uint64)
    right = np.frombuffer(other_elements, np.uint64)
    in_both = right.take(np.searchsorted(right, left), mode="clip") == left
    return np.frombuffer(weights, np.uint16)[in_both].sum(dtype=np.int64)


def _find_unresolved_candidates(
    candidates: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Assign a ``tile`` to each candidate of the pivots whose candidates span multiple components.

    The first ``stray_tiles`` of a pivot's ``tiles`` hold the texts outside its largest component.
    """
    with_roots = candidates.join(large(roots), col("text_id") == col("node"), "left")
    with_roots = store(
        with_roots.withColumn("root", coalesce("root", "text_id")).drop("node")
    )
    load = greatest("size", lit(TILE_BYTES // TILE_TEXTS))
    components = with_roots.groupBy("pivot", "root").agg(F.sum(load).alias("load"))
    pivots = components.groupBy("pivot").agg(
        F.max(struct("load", "root")).alias("bulk"), F.sum("load").alias("load")
    )
    pivots = pivots.filter("load > bulk.load").select(
        "pivot",
        col("bulk.root").alias("bulk_root"),
        ceil(expr("load - bulk.load") / TILE_BYTES).alias("stray_tiles"),
        ceil(col("bulk.load") / TILE_BYTES).alias("bulk_tiles"),
    )
    tile = when(
        col("root") == col("bulk_root"),
        expr("stray_tiles + pmod(xxhash64(text_id), bulk_tiles)"),
    ).otherwise(expr("pmod(xxhash64(text_id), stray_tiles)"))
    return join_group_aggregates(with_roots, pivots, ["pivot"]).select(
        "pivot",
        "text_id",
        "root",
        tile.alias("tile"),
        "stray_tiles",
        expr("stray_tiles + bulk_tiles").alias("tiles"),
    )


def _find_tile_edges(
    unresolved: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find edges between roots by comparing a pivot's first ``stray_tiles`` with all its tiles."""

    def compare_tiles(texts: pa.Table) -> pa.Table:
        release_memory_after_task()
        texts = texts.sort_by("tile")
        tiles, roots, totals = (
            texts[name].to_numpy() for name in ("tile", "root", "total")
        )
        rows = slice(np.searchsorted(tiles, texts["low"][0].as_py(), "right"))
        columns = slice(np.searchsorted(tiles, texts["high"][0].as_py()), None)
        elements, offsets = from_binary(texts["elements"], np.uint64)
        weights, _ = from_binary(texts["weights"], np.uint16)
        overlap = compute_weighted_overlaps(elements, weights, offsets, rows, columns)
        is_similar = meets_similarity_threshold(
            overlap, totals[rows, None] + totals[columns], threshold
        )
        row_idx, col_idx = np.nonzero(
            is_similar & (roots[rows, None] != roots[columns])
        )
        return pa.table(
            _build_spanning_forest(roots[rows][row_idx], roots[columns][col_idx]),
            ["one", "other"],
        )

    partner_tiles = expr("sequence(0L, IF(tile < stray_tiles, tiles, stray_tiles) - 1)")
    vectors = prefilter_by_keys(vectors, unresolved.select("text_id").distinct())
    replicated = unresolved.join(large(vectors), "text_id").withColumn(
        "partner", explode(partner_tiles)
    )
    replicated = replicated.withColumns(
        {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    )
    return replicated.groupBy("pivot", "low", "high").applyInArrow(
        compare_tiles, _EDGE_SCHEMA
    )


def _compute_component_roots(edges: DataFrame) -> DataFrame:
    """Find the component roots of stored edges, contracting each partition first to save passes."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        if buffered := list(batches):
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(buffered).columns
            )
            yield pa.record_batch(_build_spanning_forest(*endpoints), ["one", "other"])

    partitioned = edges.repartition(edges.count() // LINKS_PER_TASK + 1)
    return find_connected_components(
        partitioned.mapInArrow(contract_edges, _EDGE_SCHEMA)
    )


def _build_spanning_forest(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> list[np.ndarray]:
    """Reduce the edges to one from each non-root id to its root, preserving connectivity."""
    ids, endpoints = np.unique(np.stack([src_ids, dst_ids]), return_inverse=True)
    labels = np.arange(len(ids))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(
            labels, labels[endpoints].max(axis=0), labels[endpoints].min(axis=0)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    is_non_root = labels != np.arange(len(ids))
    return [ids[is_non_root], ids[labels[is_non_root]]]
