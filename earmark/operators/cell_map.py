"""Partition the vector space into balanced cells by recursive median splits (a k-d tree).

Bentley, "Multidimensional binary search trees" (1975). Each tree has a bounded depth and is built in a single task
from a bounded sample. If its cells would still be too large, each gets a subtree, recursively and without a depth
limit. Only the root tree is broadcast; subtrees are stored in DataFrames, and vectors are shuffled to them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from earmark import limits
from earmark.operators.geometry import to_matrix
from earmark.operators.ordering import top_per_group
from earmark.operators.skew import (
    TileInput,
    TileFunction,
    Tiles,
    apply_to_cogroups,
    estimate_task_count,
)
from earmark.sources.scratch import checkpoint

CellBounds = tuple[np.ndarray, np.ndarray, np.ndarray]

_TREE_SCHEMA = "cell bigint, axis array<bigint>, low array<array<double>>, high array<array<double>>"
_SAMPLE_PER_CELL = 16
_MIN_SAMPLE_SIZE = 2_048
_VECTORS_PER_BATCH = 64


def compute_cell_bounds(
    sample: np.ndarray, levels: int, corners: Sequence = (-np.inf, np.inf)
) -> CellBounds:
    """Return each internal node's split ``axis`` and the ``low`` and ``high`` corners of every node's bounding box.

    The root (node 1) spans ``corners``, node n has children 2n and 2n + 1, and the leaves are the cells.
    """
    cell_count = 1 << levels
    axis = np.zeros(cell_count, dtype=np.int64)
    low, high = (np.full((2 * cell_count, sample.shape[1]), bound) for bound in corners)
    points_by_node = {1: sample}
    for node in range(1, cell_count):
        points = points_by_node.pop(node)
        q1, median, q3 = np.quantile(points, [0.25, 0.5, 0.75], axis=0)
        # Use the interquartile range to skip features that are constant for most tracks.
        split_axis = axis[node] = np.argmax(q3 - q1)
        low[2 * node : 2 * node + 2], high[2 * node : 2 * node + 2] = (
            low[node],
            high[node],
        )
        split_value = np.clip(
            median[split_axis], low[node, split_axis], high[node, split_axis]
        )
        high[2 * node, split_axis] = low[2 * node + 1, split_axis] = split_value
        above = points[:, split_axis] > split_value
        for child, mask in ((2 * node, ~above), (2 * node + 1, above)):
            points_by_node[child] = points[mask] if mask.any() else points[:1]
    return axis, low, high


def find_containing_cells(vectors: np.ndarray, bounds: CellBounds) -> np.ndarray:
    axis, _, high = bounds
    nodes = np.ones(len(vectors), dtype=np.int64)
    rows = np.arange(len(vectors))
    while nodes[0] < len(axis):
        nodes = 2 * nodes + (vectors[rows, axis[nodes]] > high[2 * nodes, axis[nodes]])
    return nodes


def cells_within(
    vectors: np.ndarray, radius: np.ndarray, bounds: CellBounds
) -> pa.ListArray:
    """Return the cells within each vector's radius, always including the cell that contains it."""
    if len(vectors) > _VECTORS_PER_BATCH:
        batches = np.array_split(
            np.arange(len(vectors)), len(vectors) // _VECTORS_PER_BATCH + 1
        )
        return pa.concat_arrays(
            [cells_within(vectors[batch], radius[batch], bounds) for batch in batches]
        )
    axis, low, high = bounds
    rows = np.arange(len(vectors))
    nodes = np.ones(len(vectors), dtype=np.int64)
    while len(nodes) and nodes[0] < len(axis):
        rows = np.repeat(rows, 2)
        nodes = (2 * nodes[:, None] + [0, 1]).ravel()
        min_distances = np.linalg.norm(
            vectors[rows] - np.clip(vectors[rows], low[nodes], high[nodes]), axis=1
        )
        in_range = min_distances <= radius[rows] * (1 + 1e-9) + 1e-8
        rows, nodes = rows[in_range], nodes[in_range]
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(vectors) + 1)), nodes
    )


@dataclass(frozen=True)
class CellMap:
    """A broadcast root tree (``top``) and one DataFrame per ``lower`` layer, with a subtree for each parent cell."""

    top: Broadcast
    lower: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls, tracks: DataFrame, track_count: int, dimensions: int, levels: int
    ) -> "CellMap":
        """Fit ``2 ** levels`` cells to ``track_count`` distinct tracks (id, vector)."""
        levels_per_tree = limits.TREE_LEVELS.of(tracks)
        cell_map = None
        infinite_bounds = (
            f"array_repeat(double('{bound}'), {dimensions})"
            for bound in ("-inf", "inf")
        )
        boxes = tracks.sparkSession.sql(
            f"SELECT 1L, {', '.join(infinite_bounds)}"
        ).toDF("cell", "low", "high")
        hashed = tracks.selectExpr("vector", "xxhash64(id, vector) AS lot")
        for depth in range(0, levels, levels_per_tree):
            tree_levels = min(levels - depth, levels_per_tree)
            sample_size = max(_SAMPLE_PER_CELL << tree_levels, _MIN_SAMPLE_SIZE)
            sample = hashed.filter(f"pmod(lot, {track_count}) < {sample_size << depth}")
            sample = (
                cell_map.with_home_cell(sample)
                if cell_map
                else sample.selectExpr("*", "1L AS cell")
            )
            capped_sample = top_per_group(sample, ["cell"], ["lot"], 2 * sample_size)
            trees = apply_to_cogroups(
                boxes,
                capped_sample,
                ["cell"],
                estimate_task_count(tracks, sample_size << depth),
                _make_tree_builder(tree_levels),
                _TREE_SCHEMA,
            )
            if cell_map:
                trees = checkpoint(trees)
                cell_map = replace(cell_map, lower=(*cell_map.lower, trees))
            else:
                cell_map = cls(
                    tracks.sparkSession.sparkContext.broadcast(
                        _read_bounds(trees.toArrow())
                    )
                )
            nodes = trees.selectExpr(
                "cell", "size(axis) AS cells", "posexplode(arrays_zip(low, high))"
            )
            boxes = nodes.filter("pos >= cells").selectExpr(
                "(cell - 1) * cells + pos AS cell", "col.*"
            )
        return cell_map

    def with_home_cell(
        self, df: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpoint
    ) -> DataFrame:
        """Add the ``cell`` containing each ``vector``. ``keep`` may materialize the rows after the root lookup."""
        root_tree = self.top

        @arrow_udf("bigint")
        def find_root_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(find_containing_cells(to_matrix(vectors), root_tree.value))

        def descend(rows: pa.Table, tree: pa.Table) -> pa.Table:
            bounds = _read_bounds(tree)
            return _assign_subcells(
                rows, find_containing_cells(to_matrix(rows["vector"]), bounds), bounds
            )

        return self._through_lower_trees(
            keep(df.withColumn("cell", find_root_cell("vector"))), descend
        )

    def top_cells_within(self, radius: Column) -> Column:
        """Return the root tree's cells that lie within ``radius`` of each ``vector``."""
        root_tree = self.top

        @arrow_udf("array<bigint>")
        def find_cells_in_range(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            return cells_within(to_matrix(vectors), radii.to_numpy(), root_tree.value)

        return find_cells_in_range("vector", radius)

    def narrow(self, probes: DataFrame, radius_factor: float) -> DataFrame:
        """Expand each probe of a root-tree ``cell`` into its leaf cells within ``radius_factor`` times ``radius``."""

        def descend(rows: pa.Table, tree: pa.Table) -> pa.Table:
            bounds = _read_bounds(tree)
            leaves = cells_within(
                to_matrix(rows["vector"]),
                radius_factor * rows["radius"].to_numpy(),
                bounds,
            )
            return _assign_subcells(
                rows.take(leaves.value_parent_indices()),
                leaves.flatten().to_numpy(),
                bounds,
            )

        return self._through_lower_trees(probes, descend)

    def _through_lower_trees(self, df: DataFrame, descend: TileFunction) -> DataFrame:
        for trees in self.lower:
            tiles = Tiles.by_key(
                TileInput(df, limits.TILE_ROWS.of(df)), TileInput(trees, 1), ["cell"]
            )
            df = checkpoint(tiles.apply(descend, df.schema))
        return df


def _make_tree_builder(levels: int) -> TileFunction:
    def build_tree(box: pa.Table, sample: pa.Table) -> pa.Table:
        corners = [to_matrix(box[name]) for name in ("low", "high")]
        points = (
            to_matrix(sample["vector"]) if sample.num_rows else np.clip(0.0, *corners)
        )
        axis, low, high = compute_cell_bounds(points, levels, corners)
        return pa.table(
            {
                "cell": box["cell"],
                "axis": [axis],
                "low": [list(low)],
                "high": [list(high)],
            }
        )

    return build_tree


def _read_bounds(tree: pa.Table) -> CellBounds:
    return (
        tree["axis"][0].values.to_numpy(),
        to_matrix(tree["low"][0].values),
        to_matrix(tree["high"][0].values),
    )


def _assign_subcells(
    rows: pa.Table, leaves: np.ndarray, bounds: CellBounds
) -> pa.Table:
    """Replace each row's ``cell`` with a leaf of that cell's subtree, numbered globally across all trees."""
    cells = (rows["cell"].to_numpy() - 1) * len(bounds[0]) + leaves
    return rows.drop_columns("cell").append_column("cell", pa.array(cells))
