"""Nearest-neighbour search over each listener's own centroids or tracks, for many listeners at once."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from earmark import limits
from earmark.functions.sql import named_exprs
from earmark.operators.geometry import Points, distance, to_matrix
from earmark.operators.skew import TileInput, Tiles


def find_nearest(points: DataFrame, targets: DataFrame, label_col: str) -> DataFrame:
    """Add the ``label_col`` value of the same listener's nearest target, and the ``distance`` to it.

    Both DataFrames must have ``user_id`` and ``vector``, and ``points`` must have no duplicate rows. Ties are
    broken by lowest label. Listeners without targets produce no rows. Each tile emits only one row per point,
    and a listener too large for one tile is split across several.
    """
    columns = points.columns
    schema = StructType(
        [
            *points.schema,
            targets.schema[label_col],
            StructField("distance", DoubleType()),
        ]
    )

    def label_tile(rows: pa.Table, candidates: pa.Table) -> pa.Table | None:
        if not candidates.num_rows:
            return None
        candidates = candidates.sort_by(label_col)
        vectors = to_matrix(rows["vector"])
        centres = to_matrix(candidates["vector"])
        nearest_indices = Points(vectors).owners(centres)
        labelled = rows.append_column(
            label_col, candidates[label_col].take(nearest_indices)
        )
        return labelled.append_column(
            "distance", pa.array(distance(vectors, centres[nearest_indices]))
        )

    size = limits.TILE_ROWS.of(points)
    tiles = Tiles.by_key(
        TileInput(points, size),
        TileInput(targets.select("user_id", label_col, "vector"), size),
        ["user_id"],
    )
    labelled = tiles.apply(label_tile, schema)
    if not tiles.right_is_split:
        return labelled
    nearest = labelled.groupBy(*columns).agg(
        *named_exprs(best=f"min(struct(distance, {label_col}))")
    )
    return nearest.selectExpr(*columns, f"best.{label_col}", "best.distance")


def assign_nearest_centroid(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``cluster`` of the listener's nearest centroid, and the ``distance`` to it."""
    return find_nearest(
        points,
        centroids.selectExpr("user_id", "cluster", "centroid AS vector"),
        "cluster",
    )
