"""Batch nearest-neighbour search for probe (query) vectors, without comparing every probe to every track.

The vector space is partitioned into cells with similar row counts, and the cell ID is used as the shuffle key.
A search has two steps:

1. Search each probe's home cell. The distance to its k-th match gives a radius that must contain its true
   nearest neighbours. If there are too few matches, search progressively larger boxes around that cell.
2. Send each probe to the other cells within its radius, and keep the best matches across all cells.

In about a dozen dimensions the radius overlaps many small cells, and each probe-cell pair is a shuffled row. Cells
are therefore as large as a task can hold, and each task indexes its cell into small boxes to prune distant tracks.

The radius shrinks as the catalog grows, so each probe scans a decreasing fraction of it. An exact search with
few probes returns the same rows without an index by broadcasting the probes, which avoids shuffling the catalog.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    sequence,
    shiftleft,
    shiftright,
)
from pyspark.sql.types import StructType

from earmark import limits
from earmark.functions.features import vector
from earmark.functions.sql import named_exprs
from earmark.operators.boxes import BoxedPoints
from earmark.operators.cell_map import CellMap, cells_within
from earmark.operators.geometry import NO_MATCHES, Matches, to_matrix
from earmark.operators.ordering import top_per_group
from earmark.operators.skew import TileInput, Tiles, broadcast_if_small
from earmark.session import run_concurrently
from earmark.sources.scratch import checkpoint, stage

# Searching only the cells within this fraction of the radius still gives about 97% recall.
APPROXIMATE_REACH = 0.5
# Tree levels to ascend per step when widening the search for a probe with no finite radius.
_WIDENING_LEVELS = 4
# Cells stay at this size until the tree has enough levels to parallelise the work across cores.
_SMALL_CELL_ROWS = 8_192
_SHARING_LEVELS = 4


@dataclass(frozen=True)
class SearchSpec:
    """Parameters for finding the top ``count`` tracks accepted by ``match`` for each probe, identified by ``keys``.

    ``match`` receives a tile's probes (with ``vector`` and ``radius``), its tracks sorted by id, and the count.
    ``probe_weight`` is a SQL expression for a probe's size in a tile, relative to a plain vector. ``lighten``
    may prune probe data that cannot affect matches within the probe's radius.
    """

    keys: Sequence[str]
    count: int
    match: Callable[[pa.Table, pa.Table, int], Matches]
    reach: float = 1.0
    probe_weight: str = "1"
    lighten: Callable[[DataFrame], DataFrame] = lambda probes: probes

    def __post_init__(self):
        if self.count < 1 or not 0 < self.reach <= 1:
            raise ValueError(
                "the count must be at least 1, and the reach above 0 and at most 1"
            )


@dataclass(frozen=True)
class Extent:
    """The number of tracks and the min and max corners of their bounding box."""

    size: int
    corners: np.ndarray

    @classmethod
    def of(cls, tracks: DataFrame, num_features: int) -> "Extent":
        bound_exprs = (
            vector(f"{agg}(vector[{index}])" for index in range(num_features))
            for agg in ("min", "max")
        )
        size, *corners = tracks.selectExpr("count(*)", *bound_exprs).first()
        return cls(size, np.array(corners, dtype=float))


class TrackIndex:
    """Spatial index over (id, vector) tracks, for up to ``probes`` probes per search. An id may have several vectors.

    The tracks are read multiple times, so pass a table scan or a checkpointed DataFrame.
    """

    def __init__(self, tracks: DataFrame, extent: Extent, probes: int):
        self.tracks = tracks.select("id", "vector")
        self.extent = extent
        self._probes = probes
        small_cell_levels, large_cell_levels = (
            _compute_level_count(extent.size, cell_rows)
            for cell_rows in (_SMALL_CELL_ROWS, limits.CELL_ROWS.of(tracks))
        )
        self._levels = max(min(small_cell_levels, _SHARING_LEVELS), large_cell_levels)

    @cached_property
    def _cells(self) -> CellMap:
        return CellMap.fit(
            self.tracks, self.extent.size, self.extent.corners.shape[1], self._levels
        )

    @cached_property
    def _targets(self) -> DataFrame:
        """The tracks with their ``cell``, recomputed on each read to avoid storing another copy of the catalog."""
        if not self._levels:
            return self.tracks.selectExpr("*", "1L AS cell")
        return self._cells.with_home_cell(self.tracks, keep=lambda df: df)

    @cached_property
    def _cell_sizes(self) -> DataFrame:
        return checkpoint(self._targets.groupBy("cell").count())

    def search(self, probes: DataFrame, spec: SearchSpec) -> DataFrame:
        """Return the keys, ``id`` and ``distance`` of each probe's top matches in every tile searched.

        With a reach of 1, the result is guaranteed to include each probe's global top matches.
        """
        probes = probes.selectExpr("*", "double('inf') AS radius")
        if spec.reach == 1 and self._probes <= limits.DIRECT_PROBES.of(probes):
            return self._scan(probes, spec)
        if not self._levels:
            return self._meet(
                checkpoint(probes.selectExpr("*", "1L AS cell")), self._targets, spec
            )
        bounded_probes = self._searched_at_home(probes, spec)
        remaining_hits = self._meet(
            self._visits(bounded_probes.drop("found"), spec), self._targets, spec
        )
        return bounded_probes.selectExpr(*spec.keys, "inline(found)").unionByName(
            remaining_hits
        )

    def _scan(self, probes: DataFrame, spec: SearchSpec) -> DataFrame:
        """Broadcast a small set of ``probes`` and scan the tracks without a shuffle, tightening radii per batch."""
        keys = list(spec.keys)
        match = spec.match
        count = spec.count
        broadcast_probes = probes.sparkSession.sparkContext.broadcast(
            probes.drop("radius").toArrow().combine_chunks()
        )

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            probe_table = broadcast_probes.value
            radius = np.full(broadcast_probes.value.num_rows, np.inf)
            for batch in batches:
                if probe_table.num_rows and batch.num_rows:
                    tracks = pa.Table.from_batches([batch]).sort_by("id")
                    matches = match(
                        probe_table.append_column("radius", pa.array(radius)),
                        tracks,
                        count,
                    )
                    kth_matches = matches.at(count - 1)
                    np.minimum.at(radius, kth_matches.centre, kth_matches.distance)
                    yield from _build_hit_table(
                        probe_table.select(keys), tracks, matches
                    ).to_batches()

        return self.tracks.mapInArrow(scan_batches, _build_hit_schema(probes, spec))

    def _searched_at_home(self, probes: DataFrame, spec: SearchSpec) -> DataFrame:
        """Search each probe's home ``cell``, adding its matches (``found``), radius and top-level ``cells`` in range.

        A cell too large for one tile is only partly searched, to get a radius. Other cells are marked ``done``.
        """
        top = self._cells.top
        match = spec.match
        count = spec.count
        reach = spec.reach

        def search_home_cell(probe_table: pa.Table, tracks: pa.Table) -> pa.Table:
            tracks = tracks.sort_by("id")
            radius = np.full(probe_table.num_rows, np.inf)
            matches = (
                match(probe_table, tracks, count) if tracks.num_rows else NO_MATCHES
            )
            kth_matches = matches.at(count - 1)
            is_whole_cell = probe_table["right_parts"][0].as_py() == 1
            radius[kth_matches.centre] = kth_matches.distance
            result_columns = {
                "radius": radius,
                "cells": cells_within(
                    to_matrix(probe_table["vector"]), reach * radius, top.value
                ),
                "done": (
                    probe_table["cell"]
                    if is_whole_cell
                    else pa.nulls(len(radius), pa.int64())
                ),
                "found": _build_hit_lists(
                    len(radius), tracks, matches if is_whole_cell else NO_MATCHES
                ),
            }
            return pa.table(
                dict(zip(probe_table.column_names, probe_table.columns))
                | result_columns
            )

        spark = probes.sparkSession
        # Nearby probes have very similar lists, which compress well in Parquet.
        assigned_probes, _ = run_concurrently(
            spark,
            lambda: self._cells.with_home_cell(probes, stage),
            lambda: self._cell_sizes,
        )
        placeholder_exprs = (
            "array(0L) AS cells",
            "0L AS done",
            "array(struct('' AS id, 0D AS distance)) AS found",
        )
        schema = assigned_probes.selectExpr("*", *placeholder_exprs).schema
        bounded_probes = self._tiles(assigned_probes, self._targets, spec).apply(
            search_home_cell, schema, once=True
        )
        return stage(spec.lighten(bounded_probes))

    def _visits(self, bounded_probes: DataFrame, spec: SearchSpec) -> DataFrame:
        """Explode each probe into one row per ``cell`` that remains to be searched."""
        probe_cells = self._widened(bounded_probes, spec).selectExpr(
            "* EXCEPT (cell, cells)", "explode(cells) AS cell"
        )
        return (
            self._cells.narrow(probe_cells, spec.reach)
            .filter("cell IS DISTINCT FROM done")
            .drop("done")
        )

    def _widened(self, probes: DataFrame, spec: SearchSpec) -> DataFrame:
        """Compute a radius for each unbounded probe from the smallest box around its ``cell`` with enough matches.

        The boxes grow geometrically, so the overhead is small even for a probe that never finds enough matches.
        """
        keys = list(spec.keys)
        bounded_dfs = []
        is_unbounded = col("radius") == np.inf
        for levels_up in range(_WIDENING_LEVELS, self._levels - 1, _WIDENING_LEVELS):
            unbounded_probes = probes.filter(is_unbounded).drop("cells")
            if unbounded_probes.isEmpty():
                break
            bounded_dfs.append(probes.filter(~is_unbounded))
            first_cell = shiftleft(shiftright("cell", levels_up), levels_up)
            probe_cells = unbounded_probes.withColumn(
                "cell", explode(sequence(first_cell, first_cell + (2**levels_up - 1)))
            )
            distinct_cells = checkpoint(probe_cells.select("cell").distinct())
            nearby_tracks = self._targets.join(
                broadcast_if_small(distinct_cells, distinct_cells.count()),
                "cell",
                "left_semi",
            )
            hits = self._meet(probe_cells, nearby_tracks, spec)
            kth_matches = select_top_matches(hits, keys, spec.count).filter(
                f"rank = {spec.count}"
            )
            # These matches are outside the home cell, so even an approximate search must cover their full distance.
            radius = coalesce(col("distance") / spec.reach, "radius")
            probes = unbounded_probes.join(
                kth_matches.select(*keys, "distance"), keys, "left"
            ).withColumn("radius", radius)
            cells = self._cells.top_cells_within(col("radius") * spec.reach)
            probes = stage(
                spec.lighten(probes.drop("distance")).withColumn("cells", cells)
            )
        return reduce(DataFrame.unionByName, bounded_dfs, probes)

    def _tiles(self, probes: DataFrame, targets: DataFrame, spec: SearchSpec) -> Tiles:
        """Tile probes and targets by cell. Cells are replicated per probe part, so part size scales with cell size."""
        base_limit = limits.TILE_ROWS.of(probes)
        scaled_limit = base_limit * max(
            (self.extent.size >> self._levels) // _SMALL_CELL_ROWS, 1
        )
        weights = probes.selectExpr("*", f"{spec.probe_weight} AS count")
        target_input = TileInput(
            targets, max(4 * base_limit, scaled_limit), sizes=self._cell_sizes
        )
        return Tiles.by_key(
            TileInput(probes, scaled_limit, spec.keys, weights), target_input, ["cell"]
        )

    def _meet(
        self, probe_cells: DataFrame, targets: DataFrame, spec: SearchSpec
    ) -> DataFrame:
        """Return each probe's top matches in every tile of its assigned ``cell``."""
        keys = list(spec.keys)
        match = spec.match
        count = spec.count

        def search_tile(probe_table: pa.Table, tracks: pa.Table) -> pa.Table | None:
            if not tracks.num_rows:
                return None
            tracks = tracks.sort_by("id")
            return _build_hit_table(
                probe_table.select(keys), tracks, match(probe_table, tracks, count)
            )

        return self._tiles(probe_cells, targets, spec).apply(
            search_tile, _build_hit_schema(probe_cells, spec)
        )


def _compute_level_count(tracks: int, cell_rows: int) -> int:
    return ceil(log2(max(tracks / cell_rows, 1)))


def _build_hit_schema(probes: DataFrame, spec: SearchSpec) -> StructType:
    return probes.selectExpr(
        *spec.keys, "'' AS id", "0D AS distance"
    ).schema.toNullable()


def _build_hit_table(keys: pa.Table, tracks: pa.Table, matches: Matches) -> pa.Table:
    hits = keys.take(matches.centre).append_column(
        "id", tracks["id"].take(matches.point)
    )
    return hits.append_column("distance", pa.array(matches.distance))


def _build_hit_lists(probes: int, tracks: pa.Table, matches: Matches) -> pa.ListArray:
    ids = tracks["id"].take(matches.point).combine_chunks()
    hits = pa.StructArray.from_arrays(
        [ids, pa.array(matches.distance)], ["id", "distance"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(matches.centre, np.arange(probes + 1)), hits
    )


def select_top_matches(hits: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the ``count`` nearest distinct ids per ``keys``, ranked from 1 by ``distance`` with ties broken by id."""
    deduplicated_hits = hits.groupBy(*keys, "id").agg(
        *named_exprs(distance="min(distance)")
    )
    return top_per_group(deduplicated_hits, keys, ["distance", "id"], count)


def _match_nearest_tracks(probes: pa.Table, tracks: pa.Table, count: int) -> Matches:
    return BoxedPoints(to_matrix(tracks["vector"])).closest(
        to_matrix(probes["vector"]), count, probes["radius"].to_numpy()
    )


def _limit_duplicate_vectors(tracks: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` lowest ids per vector. Where possible, shuffle only rows whose hash exceeds that count."""

    def keep_lowest_ids(df: DataFrame) -> DataFrame:
        return checkpoint(
            top_per_group(df, ["vector"], ["id"], count).select("id", "vector")
        )

    hashed_df = tracks.selectExpr("id", "vector", "xxhash64(vector) AS place")
    frequent_hashes = checkpoint(
        hashed_df.groupBy("place").count().filter(f"count > {count}").select("place")
    )
    num_frequent_hashes = frequent_hashes.count()
    if not num_frequent_hashes:
        return tracks
    if num_frequent_hashes > limits.BROADCAST_KEYS.of(tracks):
        return keep_lowest_ids(tracks)
    rare_df, frequent_df = (
        hashed_df.join(broadcast(frequent_hashes), "place", how)
        for how in ("left_anti", "left_semi")
    )
    return rare_df.select("id", "vector").union(keep_lowest_ids(frequent_df))


def find_similar_tracks(
    tracks: DataFrame, num_features: int, count: int, reach: float = 1.0
) -> DataFrame:
    """Return (id, rank, neighbour_id, distance) for each track's ``count`` nearest neighbours, excluding itself."""
    # Ties are broken by id, so only the lowest few ids among duplicate vectors can be returned as neighbours.
    targets = _limit_duplicate_vectors(tracks, count + 1)
    index = TrackIndex(targets, Extent.of(targets, num_features), tracks.count())
    spec = SearchSpec(["origin"], count + 1, _match_nearest_tracks, reach)
    hits = index.search(tracks.selectExpr("id AS origin", "vector"), spec)
    neighbours = top_per_group(
        hits.filter("id != origin"), ["origin"], ["distance", "id"], count
    )
    return neighbours.selectExpr(
        "origin AS id", "rank", "id AS neighbour_id", "distance"
    )
