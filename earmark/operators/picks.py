"""Pick the unheard tracks closest to each of a listener's centroids.

A track is a candidate only for the listener's nearest centroid, and only if they have not heard it.
Each centroid queries the track index independently, as a probe holding the data needed to exclude
tracks: its nearest competing centroids and the heard tracks in its cluster. Both lists are bounded,
so very large listeners do not cause skew. The probe's ``horizon`` is the distance up to which its
lists are known to be complete. It is infinite for typical listeners. Matches beyond it are validated
against the full model and library, and the search is retried at a greater depth if too few pass.

An index does not help a model with so many centroids that each has only a few tracks. For these
oversized models every track is assigned directly, so the row count is proportional to the model size.
"""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame

from earmark import limits
from earmark.functions.sql import named_exprs
from earmark.operators import probes
from earmark.operators.catalog_sweep import PackedModels
from earmark.operators.nearest import assign_nearest_centroid
from earmark.operators.ordering import Ordering
from earmark.operators.skew import GroupSizes, TileInput, Tiles
from earmark.operators.track_index import (
    Extent,
    SearchSpec,
    TrackIndex,
    select_top_matches,
)
from earmark.session import run_concurrently
from earmark.sources.scratch import checkpoint, stage

CLUSTER_KEY = ["user_id", "cluster"]

_DEPTH_GROWTH_FACTOR = 16
_TRACKS_PER_CROWDED_CENTROID = 256


def closest_unheard(
    centroids: DataFrame,
    heard: DataFrame,
    tracks: DataFrame,
    num_dims: int,
    count: int,
    *,
    cluster: int | None = None,
    reach: float = 1.0,
) -> DataFrame:
    """Return up to ``count`` picks per centroid, nearest first, as (user_id, cluster, rank, id, distance).

    ``centroids`` has (user_id, cluster, centroid), and ``tracks`` has distinct (id, vector) rows with
    ``num_dims`` dimensions. ``heard`` holds the rows of ``tracks`` that are in a library, with that
    library's ``user_id``; an id with several vectors may appear once with a null vector.

    Pass ``cluster`` to search only that cluster. A ``reach`` below 1 makes the search approximate:
    it may miss some picks, but never returns an ineligible track.
    """
    cluster_filter = "true" if cluster is None else f"cluster = {int(cluster)}"
    heard, tracks = heard.select("user_id", "id", "vector"), tracks.select(
        "id", "vector"
    )
    extent, tiles = run_concurrently(
        tracks.sparkSession,
        lambda: Extent.of(tracks, num_dims),
        lambda: _tile_by_listener(centroids, heard),
    )
    index = TrackIndex(tracks, extent, tiles.left_rows)
    max_centroids = max(
        4 * limits.PROBE_MAX_COMPETITORS.of(tracks),
        extent.size // _TRACKS_PER_CROWDED_CENTROID,
    )
    if tiles.largest_left <= max_centroids:
        picks = _picks_by_search(
            centroids, heard, tiles, index, count, cluster_filter, reach
        )
    else:
        oversized_users = GroupSizes.measure(
            centroids, ["user_id"], max_centroids
        ).oversized
        search_inputs = [
            frame.join(oversized_users, "user_id", "left_anti")
            for frame in (centroids, heard)
        ]
        assigned = _picks_by_assignment(
            centroids.join(oversized_users, "user_id", "left_semi"), heard, index
        ).filter(cluster_filter)
        search_picks = _picks_by_search(
            *search_inputs,
            _tile_by_listener(*search_inputs),
            index,
            count,
            cluster_filter,
            reach,
        ).drop("horizon")
        picks = checkpoint(
            search_picks.unionByName(select_top_matches(assigned, CLUSTER_KEY, count))
        )
    return picks.select(*CLUSTER_KEY, "rank", "id", "distance")


def _picks_by_assignment(
    centroids: DataFrame, heard: DataFrame, index: TrackIndex
) -> DataFrame:
    tracks = index.tracks.selectExpr("*", "xxhash64(vector) AS analysis")
    assigned = PackedModels.pack(centroids).assign_all(tracks, index.extent.size)
    return assigned.join(heard, ["user_id", "id"], "left_anti")


def _tile_by_listener(centroids: DataFrame, heard: DataFrame) -> Tiles:
    tile_rows = limits.TILE_ROWS.of(heard)
    # The row limits differ because a centroid expands to a probe with all its competitors,
    # while a heard track is reduced to its id.
    models = TileInput(centroids.select(*CLUSTER_KEY, "centroid"), ceil(tile_rows / 4))
    libraries = TileInput(heard, 16 * tile_rows)
    return Tiles.by_key(models, libraries, ["user_id"])


def _picks_by_search(
    centroids: DataFrame,
    heard: DataFrame,
    tiles: Tiles,
    index: TrackIndex,
    count: int,
    cluster_filter: str,
    reach: float,
) -> DataFrame:
    build_probes = probes.make_probe_builder(
        limits.PROBE_MAX_COMPETITORS.of(heard),
        limits.PROBE_MAX_HEARD_TRACKS.of(heard),
        index.extent.corners,
    )
    pending_probes = tiles.apply(build_probes, probes.PROBE_SCHEMA, once=True).filter(
        cluster_filter
    )

    confirmed, depth = [], count
    while True:
        spec = SearchSpec(
            [*CLUSTER_KEY, "horizon"],
            depth,
            probes.candidates,
            reach,
            probes.PROBE_WEIGHT_EXPR,
            probes.lighten,
        )
        matches = checkpoint(
            select_top_matches(index.search(pending_probes, spec), spec.keys, depth)
        )
        unconfirmed = matches.filter("distance >= horizon")
        confirmed.append(
            matches.filter("distance < horizon").select(*CLUSTER_KEY, "id", "distance")
        )
        if unconfirmed.count() == 0:
            break
        unheard = (
            unconfirmed.select("user_id", "id")
            .distinct()
            .join(heard, ["user_id", "id"], "left_anti")
        )
        assigned = assign_nearest_centroid(
            checkpoint(unheard.join(index.tracks, "id")), centroids
        )
        confirmed.append(
            checkpoint(
                assigned.filter(cluster_filter).select(*CLUSTER_KEY, "id", "distance")
            )
        )
        underfilled = checkpoint(
            _find_underfilled_clusters(
                matches.filter(f"rank = {depth}"),
                reduce(DataFrame.union, confirmed),
                count,
            )
        )
        if underfilled.count() == 0:
            break
        pending_probes = stage(
            pending_probes.join(underfilled, CLUSTER_KEY, "left_semi")
        )
        depth = depth * _DEPTH_GROWTH_FACTOR
    if len(confirmed) == 1:
        return matches
    return checkpoint(
        select_top_matches(reduce(DataFrame.union, confirmed), CLUSTER_KEY, count)
    )


def _find_underfilled_clusters(
    last_matches: DataFrame, confirmed: DataFrame, count: int
) -> DataFrame:
    """Return clusters whose search reached its depth limit before covering ``count`` confirmed tracks."""
    return (
        last_matches.selectExpr(*CLUSTER_KEY, "struct(distance, id) AS stop")
        .join(confirmed, CLUSTER_KEY, "left")
        .groupBy(*CLUSTER_KEY)
        .agg(
            *named_exprs(
                passed="count(DISTINCT IF(struct(distance, id) <= stop, id, NULL))"
            )
        )
        .filter(f"passed < {count}")
    )


def with_playlist_position(picks: DataFrame) -> DataFrame:
    """Add ``pos``, the 0-based position among a listener's picks, ordered by cluster and then rank."""
    numbered = Ordering.within(picks, ["user_id"]).number(
        picks, ["cluster", "rank"], "pos"
    )
    return numbered.selectExpr(
        *CLUSTER_KEY, "rank", "int(pos) AS pos", "id", "distance"
    )


def with_pick_lists(centroids: DataFrame, picks: DataFrame) -> DataFrame:
    """Add ``picks`` and ``distances`` array columns to each centroid, empty if its cluster has no picks."""
    pick_lists = picks.groupBy(*CLUSTER_KEY).agg(
        *named_exprs(ranked="sort_array(collect_list(struct(rank, id, distance)))")
    )
    return centroids.join(pick_lists, CLUSTER_KEY, "left").selectExpr(
        *centroids.columns,
        "coalesce(ranked.id, array()) AS picks",
        "coalesce(ranked.distance, array()) AS distances",
    )
