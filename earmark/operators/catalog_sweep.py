"""Reports that evaluate every catalog track for every listener.

Their cost is inherently O(centroids * tracks). Blocks of models are cross-joined with blocks of tracks into
tiles, and each tile emits only counts and sums. Each block is replicated for every block on the other side,
so block size scales with the input, up to what fits in a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from earmark import limits
from earmark.functions.features import vector, vector_sum
from earmark.functions.sql import named_exprs
from earmark.operators.geometry import Points, distance, to_matrix, to_vector_column
from earmark.operators.skew import GroupSizes, TileInput, Tiles, estimate_task_count
from earmark.sources.scratch import checkpoint

_COUNTS_SCHEMA = "user_id string, id string, closer bigint"
_PARTIAL_SUM_COLUMNS = ["user_id", "cluster", "amounts"]
_CENTROIDS_PER_BATCH = 96
# A track id shuffled with a model takes far less space in a tile than a centroid does.
_IDS_PER_CENTROID = 16
_TILES_PER_CORE = 4
# An aggregate-only tile may have this many times the rows per side of one that emits a row per track.
_MAX_SIDE_LENGTH = 32
# Squared distances beyond this might overflow single precision.
_MAX_BAND = 1e30


@dataclass(frozen=True)
class PackedModels:
    """Centroids packed into one row per model, or into several ``parts`` if the model is too large for a tile."""

    rows: DataFrame
    centroids: int
    has_parts: bool

    @classmethod
    def pack(cls, centroids: DataFrame) -> "PackedModels":
        sizes = GroupSizes.measure(
            centroids, ["user_id"], limits.TILE_ROWS.of(centroids)
        )
        rows = (
            sizes.split(centroids, "cluster")
            .groupBy("user_id", "part", "parts")
            .agg(
                *named_exprs(
                    model="sort_array(collect_list(struct(cluster, centroid)))"
                )
            )
        )
        return cls(rows, sizes.rows, sizes.oversized is not None)

    def whole(self) -> "PackedModels":
        return replace(self, rows=self.rows.filter("parts = 1"), has_parts=False)

    def cut_up(self) -> "PackedModels":
        return replace(self, rows=self.rows.filter("parts > 1"))

    def block_rows(self, track_count: int) -> int:
        """Return the rows per side of an aggregate-only tile: the most that fit in a task and keep all cores busy."""
        tile_rows = limits.TILE_ROWS.of(self.rows)
        target_tiles = _TILES_PER_CORE * estimate_task_count(self.rows, 0)
        return min(
            max(isqrt(self.centroids * track_count // target_tiles), tile_rows),
            _MAX_SIDE_LENGTH * tile_rows,
        )

    def tiles(self, tracks: TileInput, track_count: int, id_count: int = 0) -> Tiles:
        """Cross-join model blocks with track blocks, reserving space for ``id_count`` track ids on the model side."""
        models = TileInput(self.rows, tracks.limit, ["user_id", "part"])
        return Tiles.unkeyed(
            models, tracks, self.centroids + id_count // _IDS_PER_CENTROID, track_count
        )

    def assign_all(self, tracks: DataFrame, track_count: int) -> DataFrame:
        """Compute every track's ``cluster`` and ``distance`` in every model. Expensive: use only for oversized models.

        The ``vector`` column is dropped, and the remaining columns must uniquely identify each track.
        """
        template = tracks.drop("vector").selectExpr(
            "*", "'' AS user_id", "0D AS distance", "0 AS cluster"
        )
        assigned = self.tiles(
            TileInput(tracks, limits.TILE_ROWS.of(tracks)), track_count
        ).apply(_assign_tile_clusters, template.schema)
        if not self.has_parts:
            return assigned
        keys = template.columns[:-2]
        return (
            assigned.groupBy(*keys)
            .agg(*named_exprs(best="min(struct(distance, cluster))"))
            .select(*keys, "best.*")
        )


def _batch_models(packed: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of same-size models; one matrix product per batch is much faster than one per model."""
    sizes = pc.list_value_length(packed["model"]).to_numpy()
    for k in np.unique(sizes):
        same_size = packed.filter(sizes == k)
        batch_size = max(_CENTROIDS_PER_BATCH // k, 1)
        for start in range(0, same_size.num_rows, batch_size):
            batch = same_size.slice(start, batch_size)
            yield batch, to_matrix(_model_field(batch, "centroid")).reshape(
                batch.num_rows, k, -1
            )


def _model_field(packed: pa.Table, name: str) -> pa.Array:
    return packed["model"].combine_chunks().flatten().field(name)


def _assign_tile_clusters(packed: pa.Table, rows: pa.Table) -> pa.Table | None:
    if not rows.num_rows:
        return None
    points = Points(to_matrix(rows["vector"]))
    labelled = []
    for user_id, model in zip(packed["user_id"], packed["model"]):
        centres = to_matrix(model.values.field("centroid"))
        nearest_idx = points.owners(centres)
        labels = {
            "user_id": pa.repeat(user_id, len(nearest_idx)),
            "distance": distance(points.vectors, centres[nearest_idx]),
            "cluster": model.values.field("cluster").take(nearest_idx),
        }
        labelled.append(pa.table(dict(zip(rows.column_names, rows.columns)) | labels))
    return pa.concat_tables(labelled)


def _aggregate_tile(packed: pa.Table, rows: pa.Table) -> pa.Table | None:
    """Sum the ``amounts`` of the tile's unheard tracks by nearest centroid."""
    if not rows.num_rows:
        return None
    points = Points(to_matrix(rows["vector"]))
    amounts = to_matrix(rows["amounts"])
    partial_sums = []
    heard = packed["heard"].combine_chunks()
    positions = pa.ListArray.from_arrays(
        heard.offsets, pc.index_in(heard.values, rows["id"].combine_chunks())
    )
    for batch, models in _batch_models(packed.append_column("positions", positions)):
        batch_positions = batch["positions"].combine_chunks()
        in_tile = batch_positions.flatten().is_valid().to_numpy(zero_copy_only=False)
        model_idx = np.repeat(np.arange(len(models)), batch_positions.value_lengths())[
            in_tile
        ]
        sums = _unheard_sums(
            points,
            amounts,
            models,
            model_idx,
            batch_positions.flatten().drop_null().to_numpy(),
        )
        user_ids = batch["user_id"].take(np.arange(len(sums)) // models.shape[1])
        partial_sums.append(
            pa.table(
                [user_ids, _model_field(batch, "cluster"), to_vector_column(sums)],
                _PARTIAL_SUM_COLUMNS,
            )
        )
    return pa.concat_tables(partial_sums)


def _unheard_sums(
    points: Points,
    amounts: np.ndarray,
    models: np.ndarray,
    model_idx: np.ndarray,
    heard_idx: np.ndarray,
) -> np.ndarray:
    """Sum ``amounts`` by nearest centroid, excluding point ``heard_idx[i]`` from model ``model_idx[i]``."""
    order, sums = np.argsort(heard_idx), 0
    model_idx = model_idx[order]
    heard_idx = heard_idx[order].astype(np.intp)
    for chunk, membership in points.memberships(models):
        in_chunk = slice(*np.searchsorted(heard_idx, [chunk.start, chunk.stop]))
        membership[model_idx[in_chunk], :, heard_idx[in_chunk] - chunk.start] = False
        sums += membership.reshape(-1, membership.shape[2]) @ amounts[chunk]
    return sums


def candidate_profiles(
    centroids: DataFrame, heard: DataFrame, tracks: DataFrame, value_count: int
) -> DataFrame:
    """Add each centroid's number of ``candidates`` and the weighted ``means`` of their values (null if none).

    ``tracks`` has one (id, vector, weight, values) row per id, with ``value_count`` values. Each (user_id, id)
    row of ``heard`` is routed only to the tile that contains both that listener and that track.
    """
    amounts = vector(
        ["weight", *(f"weight * values[{index}]" for index in range(value_count))]
    )
    models = PackedModels.pack(centroids)
    track_count = tracks.count()
    blocks = TileInput(
        tracks.selectExpr("id", "vector", f"{amounts} AS amounts"),
        models.block_rows(track_count),
        ["id"],
    )
    block_count = blocks.parts_for(track_count)
    tiles = models.whole().tiles(blocks, track_count, heard.count() // block_count)
    heard_by_tile = heard.groupBy(
        "user_id", *named_exprs(right_part=blocks.part(block_count))
    ).agg(*named_exprs(heard="collect_list(id)"))
    tiles = replace(
        tiles, left=tiles.left.join(heard_by_tile, ["user_id", "right_part"], "left")
    )
    partial_sums = tiles.apply(
        _aggregate_tile, "user_id string, cluster int, amounts array<double>"
    )
    if models.has_parts:
        assigned = models.cut_up().assign_all(blocks.frame, track_count)
        partial_sums = partial_sums.union(
            assigned.join(heard, ["user_id", "id"], "left_anti").select(
                _PARTIAL_SUM_COLUMNS
            )
        )
    totals = partial_sums.groupBy("user_id", "cluster").agg(
        *named_exprs(total=vector_sum("amounts", value_count + 1))
    )
    return centroids.join(totals, ["user_id", "cluster"], "left").selectExpr(
        *centroids.columns,
        "coalesce(bigint(total[0]), 0) AS candidates",
        f"IF(total[0] > 0, transform(slice(total, 2, {value_count}), x -> x / total[0]), NULL) AS means",
    )


def count_below(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return partial counts (user_id, id, closer) of a listener's ``candidates`` below each target's ``distance``."""

    def count_in_tile(tile_targets: pa.Table, rows: pa.Table) -> pa.Table:
        closer_counts = np.searchsorted(
            np.sort(rows["distance"].to_numpy()), tile_targets["distance"].to_numpy()
        )
        return tile_targets.append_column("closer", pa.array(closer_counts))

    tile_rows = 16 * limits.TILE_ROWS.of(targets)
    inputs = (
        TileInput(df.select("user_id", "id", "distance"), tile_rows)
        for df in (targets, candidates)
    )
    return Tiles.by_key(*inputs, ["user_id"]).apply(count_in_tile, _COUNTS_SCHEMA)


def count_closer_tracks(
    targets: DataFrame, centroids: DataFrame, tracks: DataFrame, track_count: int
) -> DataFrame:
    """Return partial counts (user_id, id, closer) of tracks closer to the listener's model than each target."""
    models = PackedModels.pack(centroids)
    tile_rows = limits.TILE_ROWS.of(targets)
    list_keys = ["user_id", "part"]
    sizes = GroupSizes.measure(targets, ["user_id"], tile_rows)
    agg_exprs = named_exprs(marks="sort_array(collect_list(struct(distance, id)))")
    target_lists = checkpoint(
        sizes.split(targets, "id").groupBy(*list_keys).agg(*agg_exprs)
    )
    # Target and track ids are not shuffled to the tiles. Counts keep the list order and are joined back by position.
    rows = target_lists.selectExpr(*list_keys, "marks.distance AS radii")
    rows = rows.join(models.whole().rows.select("user_id", "model"), "user_id")
    tiles = replace(models, rows=rows).tiles(
        TileInput(tracks, models.block_rows(track_count)), track_count, sizes.rows
    )
    tiles = replace(tiles, right=tiles.right.select("vector", *tiles.tile))
    counts = (
        tiles.apply(
            partial(_count_closer, 8 * tile_rows),
            "user_id string, part int, closer array<int>",
        )
        .repartition(*list_keys)
        .selectExpr(*list_keys, "posexplode(closer) AS (mark, closer)")
        .groupBy(*list_keys, "mark")
        .agg(*named_exprs(closer="sum(closer)"))
        .join(
            target_lists.selectExpr(*list_keys, "posexplode(marks.id) AS (mark, id)"),
            [*list_keys, "mark"],
        )
        .select("user_id", "id", "closer")
    )
    if not models.has_parts:
        return counts
    scored = (
        models.cut_up()
        .assign_all(tracks, track_count)
        .select("user_id", "id", "distance")
    )
    return counts.union(count_below(targets, checkpoint(scored)))


def _count_closer(at_once: int, packed: pa.Table, rows: pa.Table) -> pa.Table | None:
    """Count the tile's tracks within each of the ascending ``radii``, in chunks of at most ``at_once`` tracks."""
    if not rows.num_rows:
        return None
    vectors, counts = to_matrix(rows["vector"]), []
    chunks = [
        Points(chunk) for chunk in np.array_split(vectors, ceil(len(vectors) / at_once))
    ]
    for batch, models in _batch_models(packed):
        batch_radii = [row.values.to_numpy() for row in batch["radii"]]
        totals = [np.zeros(len(radii), np.int64) for radii in batch_radii]
        for points in chunks:
            batch_sq_distances, tolerance = points.rough_least(models)
            for total, centres, approx_sq_distances, radii in zip(
                totals, models, batch_sq_distances, batch_radii
            ):
                total += _count_within(
                    points, centres, approx_sq_distances, tolerance, radii
                )
        counts.append(
            batch.select(["user_id", "part"]).append_column("closer", pa.array(totals))
        )
    return pa.concat_tables(counts)


def _count_within(
    points: Points,
    centres: np.ndarray,
    approx_sq_distances: np.ndarray,
    tolerance: float,
    radii: np.ndarray,
) -> np.ndarray:
    """For each of the ascending ``radii``, count the points strictly within that distance of a centre.

    Points are binned by approximate squared distance. Exact distances are computed only for boundary bins,
    which lie within ``tolerance`` of a squared radius.
    """
    sq_radii = np.square(radii)
    counts = 0
    boundary_vectors = points.vectors
    upper_bound = sq_radii[-1] + 2 * float(tolerance)
    if upper_bound < _MAX_BAND:
        # This bin count balances the cost of summing the bins against exact distances in the boundary bins.
        bin_count = 4 * isqrt(len(points) * len(radii))
        scale = approx_sq_distances.dtype.type((bin_count - 1) / upper_bound)

        def to_bins(values: np.ndarray) -> np.ndarray:
            scaled = values.astype(approx_sq_distances.dtype, copy=False) * scale
            return np.clip(scaled, 0, bin_count, out=scaled).astype(np.intp)

        bins = to_bins(approx_sq_distances)
        first = to_bins(sq_radii - tolerance)
        last = to_bins(sq_radii + tolerance)
        starts, ends = (
            np.bincount(edges, minlength=bin_count + 1) for edges in (first, last + 1)
        )
        is_boundary = np.cumsum(starts - ends) > 0
        counts = np.cumsum(np.bincount(bins, minlength=bin_count + 1) * ~is_boundary)[
            first
        ]
        boundary_vectors = boundary_vectors.compress(is_boundary.take(bins), axis=0)
    exact_distances = distance(
        boundary_vectors, centres[Points(boundary_vectors).owners(centres)]
    )
    return counts + np.searchsorted(np.sort(exact_distances), radii)
