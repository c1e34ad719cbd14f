"""Vectorized construction and search of one shard's robust-pruned nearest-neighbour graph.

Follows Subramanya et al., "DiskANN" (2019), with nodes inserted in batches of doubling size.
The graph is built on normalized vectors. Search ranks visited nodes by unnormalized inner product
and uses both the largest-norm vectors and random ones as entry points.
"""

from dataclasses import dataclass

import numpy as np

from ridetide.llm.ragged import concat_ranges

NO_NODE = -1

_SEARCH_BATCH_SIZE = 128
_EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class GraphSettings:
    """Graph build parameters. Pruning keeps up to ``degree`` of ``build_beam`` search candidates.

    An edge is pruned if an already selected neighbour is ``relaxation`` times closer to its target.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def compute_insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Interleave large-norm and random vectors, as the first nodes are the search entry points."""
    norms = np.linalg.norm(vectors / np.abs(vectors).max(), axis=1)
    norm_ranks = np.argsort(np.argsort(-norms, kind="stable"))
    random_ranks = np.random.default_rng(0).permutation(len(vectors))
    return np.argsort(np.minimum(norm_ranks, random_ranks), kind="stable")


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build an adjacency list, padded with NO_NODE, for each of ``vectors`` in insertion order."""
    points = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    # Allocate 50% spare capacity per row so that not every new edge triggers pruning.
    edges = np.full((len(points), settings.degree * 3 // 2), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(2 * num_inserted, num_inserted + _SEARCH_BATCH_SIZE, len(points)),
        )
        candidates = beam_search(
            points[:num_inserted], edges, points[new_nodes], settings.build_beam
        )
        edges[new_nodes, : settings.degree] = robust_prune(
            points, new_nodes, candidates, settings
        )
        _add_reverse_edges(points, edges, new_nodes, settings)
        num_inserted += len(new_nodes)
    # Link each node to its successor so that all nodes stay reachable regardless of pruning.
    successors = np.roll(np.arange(len(points), dtype=np.int32), -1)[:, None]
    return np.hstack([np.where(edges == successors, NO_NODE, edges), successors])


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return each query's top ``width`` nodes by inner product, as found by best-first search.

    The beam is seeded with the first nodes, so search is exhaustive if the graph fits in the beam.
    """
    starts = range(0, len(queries), _SEARCH_BATCH_SIZE)
    batches = (queries[start : start + _SEARCH_BATCH_SIZE] for start in starts)
    return np.vstack(
        [
            _beam_search_batch(points, edges, batch, min(width, len(points)))
            for batch in batches
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours from its row of distinct ``candidates``, nearest first.

    Candidates closer to the node than to any selected neighbour take priority. The remaining slots
    are filled using the relaxed criterion.
    """
    rows = np.arange(len(nodes))
    deltas = points[candidates] - points[nodes, None]
    gram = deltas @ deltas.transpose(0, 2, 1)
    sq_dists = np.einsum("ncc->nc", gram)
    sq_dists_to_selected = np.where(candidates == NO_NODE, -1.0, np.inf)
    selected = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    for slot in range(min(settings.degree, candidates.shape[1])):
        is_eligible = sq_dists_to_selected * settings.relaxation**2 > sq_dists
        # The penalty of 5 exceeds any squared distance on the unit sphere.
        cost = np.where(
            is_eligible, sq_dists + 5 * (sq_dists_to_selected <= sq_dists), np.inf
        )
        best = cost.argmin(axis=1)
        selected[:, slot] = np.where(
            is_eligible[rows, best], candidates[rows, best], NO_NODE
        )
        sq_dists_to_best = sq_dists + sq_dists[rows, best, None] - 2 * gram[rows, best]
        sq_dists_to_selected = np.minimum(sq_dists_to_selected, sq_dists_to_best)
    return selected


def _beam_search_batch(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    rows = np.arange(len(queries))[:, None]
    beam = np.tile(np.arange(width), (len(queries), 1))
    scores = queries @ points[:width].T
    in_frontier = np.ones(beam.shape, bool)
    # The last column is a sentinel for NO_NODE.
    is_visited = np.ones((len(queries), len(points) + 1), bool)
    is_visited[:, width:-1] = False
    while in_frontier.any():
        candidates = []
        for _ in range(_EXPANSIONS_PER_STEP):
            best = np.where(in_frontier, scores, -np.inf).argmax(axis=1, keepdims=True)
            neighbours = np.where(
                in_frontier[rows, best], edges[beam[rows, best][:, 0]], NO_NODE
            )
            candidates.append(
                np.where(is_visited[rows, neighbours], NO_NODE, neighbours)
            )
            in_frontier[rows, best], is_visited[rows, neighbours] = False, True
        candidates = np.sort(np.hstack(candidates), axis=1)
        candidates = candidates[:, (candidates != NO_NODE).any(axis=0)]
        candidate_scores = (points.take(candidates, axis=0) @ queries[:, :, None])[
            :, :, 0
        ]
        scores = np.hstack(
            [scores, np.where(candidates == NO_NODE, -np.inf, candidate_scores)]
        )
        top = np.argpartition(scores, -width, axis=1)[:, -width:]
        beam = np.hstack([beam, candidates])[rows, top]
        scores = scores[rows, top]
        in_frontier = np.hstack([in_frontier, candidates != NO_NODE])[rows, top]
    return beam


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add a reverse edge for each out-edge of the new nodes, then prune any nodes over capacity."""
    sources, slots = np.nonzero(edges[new_nodes] != NO_NODE)
    edge_targets = edges[new_nodes[sources], slots]
    targets, added_counts = np.unique(edge_targets, return_counts=True)
    capacity = edges.shape[1]
    degrees = (edges[targets] != NO_NODE).sum(axis=1)
    padded_edges = np.pad(
        edges[targets], ((0, 0), (0, added_counts.max())), constant_values=NO_NODE
    )
    insert_indices = np.repeat(np.arange(len(targets)), added_counts), concat_ranges(
        degrees, added_counts
    )
    padded_edges[insert_indices] = new_nodes[
        sources[np.argsort(edge_targets, kind="stable")]
    ]
    edges[targets] = padded_edges[:, :capacity]
    new_degrees = degrees + added_counts
    overflowing = np.argsort(new_degrees, kind="stable")[
        np.count_nonzero(new_degrees <= capacity) :
    ]
    for start in range(0, len(overflowing), _SEARCH_BATCH_SIZE):
        batch = overflowing[start : start + _SEARCH_BATCH_SIZE]
        nodes = targets[batch]
        candidates = padded_edges[batch, : new_degrees[batch].max()]
        edges[nodes] = NO_NODE
        edges[nodes, : settings.degree] = robust_prune(
            points, nodes, candidates, settings
        )
