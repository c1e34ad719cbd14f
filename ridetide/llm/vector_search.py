"""Approximate nearest-neighbour search by inner product, over sharded robust-pruned graphs.

Rows are hash-partitioned into shards of bounded size, so clusters and duplicates cannot cause skew.
Each shard has its own graph. Blocks of queries search every shard, and Spark merges the top hits.

Both the indexed rows and the queries have a ``vec_id`` and an ``embedding``; other columns are
ignored. A row is dropped if its id is null, or its vector is null, empty, zero or has a null or
non-finite component. Only vectors of the same dimension are compared. Rows with the query's own id
are excluded from its results. Rows that share an id are deduplicated, keeping the highest score.
Ties go to the smaller id. If either input is empty, the result is empty.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from ridetide.llm.execution import (
    with_join_hint,
    ship_package,
    materialize,
    write_table,
)
from ridetide.llm.pruned_graph import (
    GraphSettings,
    beam_search,
    build_graph,
    compute_insertion_order,
)
from ridetide.llm.ragged import lengths_to_offsets, concat_ranges
from ridetide.operators.joins import large

# Maps (shard vectors, graph edges, queries) to one row of candidate nodes per query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

QUERY_BLOCK_ROWS = 16_384
_QUERY_BATCH_SIZE = 128
_INDEX_SCHEMA = (
    "dimensions int, shard long, node long, vec_ids array<long>, embedding array<double>, "
    "neighbours array<int>"
)


def write_graph_index(
    vectors: DataFrame,
    folder: str,
    shard_rows: int = 10_000,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index all valid rows in shards of about ``shard_rows`` rows, and return the stored index.

    The index has one row per node: a distinct vector in a shard, its ``vec_ids`` and ``neighbours``.
    """
    ship_package(vectors.sparkSession)

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        points, nodes = np.unique(
            _lists_to_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        order = compute_insertion_order(points)
        points = points[order]
        nodes = np.argsort(order)[nodes]
        vec_ids = shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")]
        return pa.table(
            {
                "dimensions": shard["dimensions"][: len(points)],
                "shard": shard["shard"][: len(points)],
                "node": np.arange(len(points)),
                "vec_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(nodes)), vec_ids
                ),
                "embedding": _matrix_to_lists(points),
                "neighbours": _matrix_to_lists(build_graph(points, settings)),
            }
        )

    rows, shards = _partition_vectors(vectors, "shard", shard_rows)
    keys = ["dimensions", "shard"]
    partitioned = rows.repartition(_choose_num_partitions(shards.count()), *keys)
    return write_table(
        partitioned.groupBy(*keys).applyInArrow(build_shard_index, _INDEX_SCHEMA),
        folder,
    )


def search_graph_index(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = 128
) -> DataFrame:
    """Return each query's approximate top ``k`` rows: query_id, rank (1-based), vec_id and score.

    Scores are exact inner products in double precision. A larger ``beam_width`` improves recall.
    """

    def find_graph_candidates(
        points: np.ndarray, edges: np.ndarray, batch: np.ndarray
    ) -> np.ndarray:
        return beam_search(points, edges, batch, max(beam_width, k + 1))

    return _search(index, queries, k, find_graph_candidates)


def compute_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int
) -> float:
    """Return the recall@k of ``results`` against a brute-force search."""

    def find_exact_candidates(
        points: np.ndarray, _: np.ndarray, batch: np.ndarray
    ) -> np.ndarray:
        return np.argsort(batch @ points.T, axis=1)[:, -2 * (k + 1) :]

    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
    ground_truth = _search(index, queries, k, find_exact_candidates)
    recall = ground_truth.join(large(hits), ["query_id", "vec_id"], "left").agg(
        expr("avg(nvl(hit, 0))")
    )
    return recall.fillna(1.0).first()[0]


def _partition_vectors(
    vectors: DataFrame, group: str, rows_per_group: int
) -> tuple[DataFrame, DataFrame]:
    """Hash distinct valid rows into ``group`` buckets per dimension; return the rows and buckets."""
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    valid_rows = (
        vectors.select(
            col("vec_id").cast("long"), col("embedding").cast("array<double>")
        )
        .filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda x: x != 0)
        )
        .withColumn("dimensions", size("embedding"))
    )
    num_groups = ceil(count("*") / rows_per_group).alias("groups")
    group_counts = materialize(valid_rows.groupBy("dimensions").agg(num_groups))
    group_id = pmod(xxhash64("vec_id", "embedding"), col("groups"))
    bucketed = (
        valid_rows.distinct()
        .join(with_join_hint(group_counts), "dimensions")
        .withColumn(group, group_id)
    )
    all_group_ids = explode(expr("sequence(0L, groups - 1)")).alias(group)
    return bucketed.drop("groups"), group_counts.select("dimensions", all_group_ids)


def _choose_num_partitions(num_groups: int) -> int:
    """Over-partition, since groups are small in bytes but slow and should never be coalesced."""
    return min(2 * num_groups + 1, 1_000_000)


def _search(
    index: DataFrame, queries: DataFrame, k: int, find_candidates: CandidateGenerator
) -> DataFrame:
    ship_package(index.sparkSession)

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(nodes.sort_by("node"), block, k, find_candidates)

    queries, blocks = _partition_vectors(queries, "block", QUERY_BLOCK_ROWS)
    shards = materialize(index.select("dimensions", "shard").distinct())
    keys = ["dimensions", "shard", "block"]
    num_partitions = _choose_num_partitions(shards.count() * blocks.count())
    nodes = index.join(with_join_hint(blocks), "dimensions").repartition(
        num_partitions, *keys
    )
    shard_queries = queries.join(with_join_hint(shards), "dimensions").repartition(
        num_partitions, *keys
    )
    results = nodes.groupBy(*keys).cogroup(shard_queries.groupBy(*keys))
    results = results.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    best_scores = results.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = best_scores.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, find_candidates: CandidateGenerator
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(nodes) and len(block):
        points = _lists_to_matrix(nodes["embedding"])
        edges = _lists_to_matrix(nodes["neighbours"])
        scaled = points / np.abs(points).max()
        node_vec_ids = nodes["vec_ids"].combine_chunks()
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = block[start : start + _QUERY_BATCH_SIZE]
            queries = _lists_to_matrix(batch["embedding"])
            candidates = find_candidates(
                scaled, edges, queries / np.abs(queries).max(1, keepdims=True)
            )
            scores = (points[candidates] * queries[:, None]).sum(axis=2)
            results.append(
                _select_top_k(
                    batch["vec_id"].to_numpy(), candidates, scores, node_vec_ids, k
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _select_top_k(
    query_ids: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
    node_vec_ids: pa.ListArray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each query's top ``k`` ids from its candidate nodes. Ties go to the smaller id."""
    offsets = node_vec_ids.offsets.to_numpy()
    nodes = candidates.ravel()
    counts = np.minimum(np.diff(offsets)[nodes], k + 1)
    vec_ids = node_vec_ids.values.to_numpy()[concat_ranges(offsets[nodes], counts)]
    candidate_idx = np.repeat(np.arange(len(nodes)), counts)
    pair_query_ids = query_ids[candidate_idx // candidates.shape[1]]
    scores = scores.ravel()[candidate_idx]

    order = np.lexsort((-scores, vec_ids, pair_query_ids))
    is_duplicate = (np.diff(pair_query_ids[order]) == 0) & (
        np.diff(vec_ids[order]) == 0
    )
    order = order[
        np.insert(~is_duplicate, 0, True) & (pair_query_ids != vec_ids)[order]
    ]
    order = order[np.lexsort((-scores[order], pair_query_ids[order]))]
    top_k = order[
        concat_ranges(0, np.unique(pair_query_ids[order], return_counts=True)[1]) < k
    ]
    return pair_query_ids[top_k], vec_ids[top_k], scores[top_k]


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
