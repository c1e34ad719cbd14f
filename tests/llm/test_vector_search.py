"""Test the graph index against brute-force search on random vectors."""

import numpy as np
import pyarrow as pa
import pytest

from ridetide.llm import queries, vector_search
from ridetide.llm.pruned_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
    compute_insertion_order,
    robust_prune,
)
from tests.llm.support import table
from tests.support import values

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def make_embedding_rows(pairs) -> list[dict]:
    return [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]


def generate_point_cloud(kind: str, size: int = 2_000) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(size, 32))
    if kind == "uneven lengths":
        return points * rng.lognormal(0, 0.7, (size, 1))
    if kind == "clusters":
        return 0.1 * points + rng.normal(size=(25, 32))[rng.integers(25, size=size)]
    if kind == "near copies":
        points[::3] = 2 * points[0] + 1e-4 * points[::3]
    return points


@pytest.mark.parametrize("kind", ["plain", "uneven lengths", "clusters", "near copies"])
def test_beam_search_recall_is_at_least_90_percent(kind):
    points = generate_point_cloud(kind)
    points = points[compute_insertion_order(points)]
    edges = build_graph(points, GraphSettings())
    assert all(len(set(row) - {NO_NODE}) == (row != NO_NODE).sum() for row in edges)
    beams = beam_search(points, edges, points[-100:], 128)
    exact_scores = points[-100:] @ points.T
    assert (
        np.mean(
            [np.isin(np.argsort(s)[-20:], beam) for s, beam in zip(exact_scores, beams)]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("relaxation", "kept"), [(1.2, [1, 3, NO_NODE]), (3.0, [1, 3, 2])]
)
def test_robust_prune_prefers_diverse_neighbours_over_closer_ones(relaxation, kept):
    angles = np.radians([0, 10, 20, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    settings = GraphSettings(degree=3, relaxation=relaxation)
    actual = robust_prune(
        points, np.array([0]), np.array([[3, NO_NODE, 2, 1]]), settings
    )
    assert actual.tolist() == [kept]


def test_search_merges_shards_and_query_blocks_with_exact_scores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK_ROWS", 40)
    points = generate_point_cloud("plain", 1_500).astype(np.float32)
    points[::3] = points[0]
    vectors_df = table(
        spark, make_embedding_rows(enumerate(points.tolist())), EMBEDDINGS_SCHEMA
    )
    index_df = vector_search.write_graph_index(
        vectors_df, str(tmp_path / "index"), shard_rows=750
    )
    assert sorted(n for (ids,) in values(index_df, "vec_ids") for n in ids) == list(
        range(1_500)
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = spark.createDataFrame(
        vector_search.search_graph_index(index_df, queries_df, 10).toArrow()
    )
    actual = values(result_df, "*")
    points_f64 = points.astype(float)
    ground_truth = set()
    for query in range(0, 1_500, 20):
        order = np.argsort(-(points_f64 * points_f64[query]).sum(axis=1), kind="stable")
        ground_truth.update(
            (query, neighbour) for neighbour in order[order != query][:10]
        )
    recall = np.mean(
        [(query, neighbour) in ground_truth for query, _, neighbour, _ in actual]
    )
    assert len(actual) == len(ground_truth) and recall >= 0.95
    assert [row[3] for row in actual] == pytest.approx(
        [points_f64[q] @ points_f64[v] for q, _, v, _ in actual]
    )
    assert [row[1:3] for row in actual[:10]] == [
        (rank, 3 * rank) for rank in range(1, 11)
    ]
    assert vector_search.compute_recall(
        index_df, queries_df, result_df, 10
    ) == pytest.approx(recall)


def test_search_handles_edge_case_vectors(spark, folder_with):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ]
    pairs = [
        *[(0, [1, 0])] * 2,
        (None, [9, 9]),
        (5, [2, 1]),
        (3, [2, -1]),
        (7, [1, 0]),
        (7, [-1, 0]),
        (8, [-3, 0]),
        (9, [1, 0, 0]),
        (400, [4]),
        *[(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)],
    ]
    result_df = queries.nearest_vectors(
        spark, folder_with(make_embedding_rows(pairs), "embeddings", EMBEDDINGS_SCHEMA)
    )
    assert values(result_df, "*") == [
        (0, 1, 3, 2),
        (0, 2, 5, 2),
        (0, 3, 7, 1),
        (0, 4, 8, -3),
    ]


def test_empty_input_returns_no_neighbours(spark, folder_with):
    assert (
        queries.nearest_vectors(
            spark, folder_with([], "embeddings", EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
