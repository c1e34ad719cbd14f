"""Distributed k-nearest-neighbour search without an all-pairs comparison.

Space is partitioned into cells level by level: each oversized cell is split again by a task that
reads a sample of it, so more data means more cells rather than larger ones. Searching a query
point's own cell gives an upper bound on the distance to its neighbours. The point is then routed
down the tree to only the cells within that radius. The points routed to a cell are hashed into
blocks, so the input per task does not grow with the data either.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from ridetide.operators.joins import join_group_aggregates
from ridetide.session import register_pickle_by_value, materialize_to_parquet

register_pickle_by_value(__name__)

# Maximum depth of binary splits per level, and the number of points sampled per child cell.
HALVINGS_PER_LEVEL = 8
SAMPLE_PER_PART = 32

BLOCK_POINTS = 20_000

# Maximum number of distances a task holds in memory at a time.
BLOCK_DISTANCES = 1 << 16


def find_nearest_neighbours(
    points: DataFrame, count: int, cell_size: int = 512, slack: float = 0.0
) -> DataFrame:
    """Find the ``count`` nearest other ids for each ``id`` and ``point`` (array of finite doubles).

    The result has ``id``, ``position``, ``neighbour`` and the Euclidean ``distance``. Ties go to
    the smaller id. The search is exact when ``slack`` is 0. Otherwise it visits far fewer cells,
    and a neighbour may be up to ``1 + slack`` times as far as the true neighbour at that position.
    """
    # When many ids share a point, only the smallest few can be returned as neighbours, and one
    # search covers them all. Fetch one extra neighbour, since an id may match itself.
    k = count + 1
    points = materialize_to_parquet(points.select("id", "point"))
    duplicate_rank = row_number().over(Window.partitionBy("point").orderBy("id"))
    index_points = materialize_to_parquet(
        points.withColumn("twin", duplicate_rank).where(col("twin") <= k)
    )
    distance_window = Window.partitionBy("point").orderBy("distance", "neighbour")
    top_k = (
        _find_candidates(index_points, k, cell_size, slack)
        .withColumn("rank", row_number().over(distance_window))
        .where(col("rank") <= k)
        .groupBy("point")
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("found"))
    )
    neighbours = F.slice(
        F.filter("found", lambda hit: hit["neighbour"] != col("id")), 1, count
    )
    return (
        join_group_aggregates(points, top_k, ["point"])
        .select("id", posexplode(neighbours).alias("index", "hit"))
        .select(
            "id", (col("index") + 1).alias("position"), "hit.neighbour", "hit.distance"
        )
    )


@dataclass(frozen=True)
class Cells:
    """A k-d tree that recursively splits space along the principal axes of a sample.

    Node 1 is the root; node ``n`` is split on ``axes[n]`` at ``cuts[n]`` into children ``2n`` and
    ``2n + 1``. The leaf nodes are the cells.
    """

    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, min_leaf_size: int) -> "Cells":
        """Split each node near the median of its highest-variance eligible axis.

        An axis is eligible if it leaves ``min_leaf_size`` points on each side. A node without one is
        not split, so no cell has too few points to bound the search radius.
        """
        _, rotation = np.linalg.eigh(
            np.atleast_2d(np.cov(sample, rowvar=False, bias=True))
        )
        axes = np.zeros(2**depth, dtype=int)
        cuts = np.full(2**depth, np.inf)
        points_by_node = {1: sample @ rotation}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points) >= 2 * min_leaf_size:
                ranks = [min_leaf_size - 1, len(points) // 2 - 1, -min_leaf_size]
                low, median, high = np.sort(points, axis=0)[ranks]
                axis = axes[node] = np.where(
                    low < high, points.var(axis=0), -1
                ).argmax()
                if low[axis] < high[axis]:
                    values = points[:, axis]
                    left_max = values[
                        (values <= median[axis]) & (values < high[axis])
                    ].max()
                    cuts[node] = (left_max + values[values > left_max].min()) / 2
            is_right = points[:, axes[node]] > cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        return cls(rotation, axes, cuts)

    @classmethod
    def stored_in(cls, row: pd.Series) -> "Cells":
        """Deserialize a tree from one row of a level's splits table."""
        return cls(np.stack(row["rotation"]), row["axes"], row["cuts"])

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return len(self.cuts).bit_length() - 1

    def holding(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        rotated = points @ self.rotation
        indices = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (rotated[indices, self.axes[nodes]] > self.cuts[nodes])
        return nodes

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point indices and cell ids for every cell within a point's radius."""
        rotated = points @ self.rotation
        indices = np.arange(len(points))
        sq_radii = (radii + 1e-9 * (1 + np.abs(points).sum(axis=1))) ** 2
        nodes = np.ones(len(points), dtype=int)
        sq_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            offsets = rotated[indices, self.axes[nodes]] - self.cuts[nodes]
            near_nodes = 2 * nodes + (offsets > 0)
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(indices)), self.axes[nodes]] = offsets**2
            crosses_split = far_sq_offsets.sum(axis=1) <= sq_radii[indices]
            indices = np.concatenate([indices, indices[crosses_split]])
            nodes = np.concatenate([near_nodes, near_nodes[crosses_split] ^ 1])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[crosses_split]])
        return indices, nodes


def _find_candidates(
    index_points: DataFrame, k: int, cell_size: int, slack: float
) -> DataFrame:
    """Return each distinct point's ``k`` nearest candidates from every cell in its search radius."""

    def compute_radii(cell: pd.DataFrame) -> pd.DataFrame:
        query_points = cell.point[cell.twin == 1]
        blocks = _iter_distance_blocks(np.stack(query_points), np.stack(cell.point))
        radii = np.concatenate([_nth_smallest(distances, k) for _, distances in blocks])
        return pd.DataFrame({"cell": "", "point": query_points, "radius": radii})

    def route_to_children(queries: pd.DataFrame, splits: pd.DataFrame) -> pd.DataFrame:
        if splits.empty:
            return queries
        radii = queries.radius.to_numpy() / (1 + slack)
        indices, child_ids = Cells.stored_in(splits.iloc[0]).within(
            np.stack(queries.point), radii
        )
        return _assign_child_cells(queries.iloc[indices], child_ids)

    def search(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        return (
            pd.DataFrame() if cell.empty else pd.concat(_search_cell(queries, cell, k))
        )

    assigned, levels = _partition_into_cells(index_points, k, cell_size)
    query_schema = "cell string, point array<double>, radius double"
    queries_df = materialize_to_parquet(
        assigned.groupBy("cell").applyInPandas(compute_radii, query_schema)
    )
    for level in levels:
        queries_df = materialize_to_parquet(
            _apply_per_block(queries_df, level, route_to_children, query_schema)
        )
    candidate_schema = f"point array<double>, neighbour {dict(index_points.dtypes)['id']}, distance double"
    return _apply_per_block(queries_df, assigned, search, candidate_schema)


def _partition_into_cells(
    index_points: DataFrame, k: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their ``cell`` (a path of node ids), and each level's splits table."""

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree = Cells.fit(np.stack(sample.point), sample.halvings.iloc[0], k)
        row = {"rotation": list(tree.rotation), "axes": tree.axes, "cuts": tree.cuts}
        return pd.DataFrame([row | {"cell": sample.cell.iloc[0]}])

    def assign_cells(pdf: pd.DataFrame, splits: pd.DataFrame) -> pd.DataFrame:
        if splits.empty:
            return pdf
        return _assign_child_cells(
            pdf, Cells.stored_in(splits.iloc[0]).holding(np.stack(pdf.point))
        )

    depth = least(ceil(log2(1.5 * col("count") / cell_size)), lit(HALVINGS_PER_LEVEL))
    sample_size = greatest(SAMPLE_PER_PART * F.pow(2, "halvings"), lit(cell_size))
    is_sampled = pmod(xxhash64("cell", "point"), col("count")) < sample_size
    splits_schema = "cell string, rotation array<array<double>>, axes array<long>, cuts array<double>"
    assigned = index_points.withColumn("cell", lit(""))
    levels = []
    while True:
        distinct = assigned.where("twin = 1")
        oversized = materialize_to_parquet(
            distinct.groupBy("cell").count().where(col("count") > cell_size)
        )
        samples = distinct.join(oversized.withColumn("halvings", depth), "cell").where(
            is_sampled
        )
        # Only a few points can be so close on every axis that their cell cannot be split.
        splits_df = samples.groupBy("cell").applyInPandas(fit_tree, splits_schema)
        level = materialize_to_parquet(splits_df.where(col("cuts")[1] < math.inf))
        if level.isEmpty():
            return assigned, levels
        levels.append(level)
        assigned = materialize_to_parquet(
            _apply_per_block(
                assigned, level, assign_cells, assigned.schema.simpleString()
            )
        )


def _apply_per_block(
    points: DataFrame,
    cell_data: DataFrame,
    function: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each block of a cell's ``points``, cogrouped with its ``cell_data``."""

    def apply_to_block(block: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        return (
            pd.DataFrame()
            if block.empty
            else function(block.drop(columns="block"), cell_pdf)
        )

    block_counts = points.groupBy("cell").agg(
        ceil(F.count("*") / BLOCK_POINTS).alias("blocks")
    )
    block_counts = materialize_to_parquet(block_counts)
    salt = expr("pmod(xxhash64(point), blocks)")
    all_salts = expr("explode(sequence(0L, blocks - 1))")
    salted, replicated = (
        df.join(block_counts, "cell")
        .withColumn("block", block)
        .drop("blocks")
        .groupBy("cell", "block")
        for df, block in ((points, salt), (cell_data, all_salts))
    )
    return salted.cogroup(replicated).applyInPandas(apply_to_block, schema)


def _assign_child_cells(pdf: pd.DataFrame, child_ids: np.ndarray) -> pd.DataFrame:
    return pdf.assign(cell=np.char.add(f"{pdf.cell.iloc[0]}/", child_ids.astype(str)))


def _search_cell(
    queries: pd.DataFrame, cell: pd.DataFrame, k: int
) -> Iterator[pd.DataFrame]:
    """Yield each query's ``k`` nearest points in a cell, including ties, within its radius."""
    points = queries.point.to_numpy()
    radii = queries.radius.to_numpy()
    for block, distances in _iter_distance_blocks(
        np.stack(points), np.stack(cell.point)
    ):
        max_distances = np.minimum(radii[block], _nth_smallest(distances, k))
        query_idx, neighbour_idx = np.nonzero(distances <= max_distances[:, None])
        yield pd.DataFrame(
            {
                "point": points[block][query_idx],
                "neighbour": cell.id.to_numpy()[neighbour_idx],
                "distance": distances[query_idx, neighbour_idx],
            }
        )


def _iter_distance_blocks(
    query_points: np.ndarray, cell: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a slice for each block of query points, with its distance matrix to the cell's points."""
    block_size = max(1, BLOCK_DISTANCES // len(cell))
    for start in range(0, len(query_points), block_size):
        block = slice(start, start + block_size)
        sq_diffs = (
            np.subtract.outer(a, b) ** 2 for a, b in zip(query_points[block].T, cell.T)
        )
        yield block, np.sqrt(sum(sq_diffs))


def _nth_smallest(distances: np.ndarray, n: int) -> np.ndarray:
    if distances.shape[1] < n:
        return np.full(len(distances), np.inf)
    return np.partition(distances, n - 1)[:, n - 1].copy()
