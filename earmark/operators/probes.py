"""Tile functions used by ``picks`` to build probes from centroids and match them against tracks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from earmark.operators.boxes import BoxedPoints
from earmark.operators.geometry import (
    DISTANCE_EPSILON,
    Matches,
    Points,
    distance,
    group_equal_vectors,
    to_matrix,
)
from earmark.operators.skew import TileFunction

# ``rivals`` holds the competing centroids, including the probe's own, sorted by cluster for correct tie-breaking.
# The centroids are binary because Spark only passes them through, which is far faster for bytes than for array<double>.
PROBE_SCHEMA = (
    "user_id string, cluster int, vector array<double>, horizon double, "
    "rivals array<struct<distance double, cluster int, centroid binary>>, "
    "heard array<struct<distance double, id string>>"
)
PROBE_WEIGHT_EXPR = "1 + size(rivals.cluster) / 4 + size(heard.distance) / 12"

# Distinct vectors to fetch beyond the requested count on each attempt, before falling back to a full radius search.
_SHORTLIST_SIZES = (3, 24, 512)
_POSITIONS_PER_BATCH = 1 << 18
# Batch size for checking matches against all their competing centroids.
_MATCHES_PER_BATCH = 2_048


def _to_list_array(
    matches: Matches, num_centres: int, **fields: pa.Array
) -> pa.ListArray:
    """Group matches into one list per centre, with each match's distance and ``fields``."""
    structs = pa.StructArray.from_arrays(
        [pa.array(matches.distance), *fields.values()], ["distance", *fields]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(matches.centre, np.arange(num_centres + 1)), structs
    )


def _unpack_vectors(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Decode a non-empty binary column with ``num_dims`` doubles per row into a matrix."""
    rows = vectors.cast(pa.binary(8 * num_dims))
    return np.frombuffer(
        rows.buffers()[1], float, len(rows) * num_dims, rows.offset * 8 * num_dims
    ).reshape(-1, num_dims)


def _expand_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span index and position of every element in the spans given by ``starts`` and ``lengths``."""
    span_idx = np.repeat(np.arange(len(starts)), lengths)
    return span_idx, (starts - np.cumsum(lengths) + lengths)[span_idx] + np.arange(
        len(span_idx)
    )


def _viable_centre_mask(
    centres: np.ndarray, competitors: Matches, corners: np.ndarray
) -> np.ndarray:
    """Return a mask that is False for centres that no track can be assigned to.

    These either duplicate an earlier centre or have a competitor that is closer throughout the tracks' bounding box.
    """
    own = centres[competitors.centre]
    other = centres[competitors.point]
    max_margin = np.maximum(
        *(np.square(corner - other) - np.square(corner - own) for corner in corners)
    ).sum(axis=1)
    is_dominated = (max_margin < -1e-6) | (
        (own == other).all(axis=1) & (competitors.point < competitors.centre)
    )
    return np.bincount(competitors.centre[is_dominated], minlength=len(centres)) == 0


def _nearest_heard_by_centre(
    centres: np.ndarray, vectors: pa.ChunkedArray, count: int
) -> Matches:
    """Return the ``count`` nearest heard tracks in each cluster.

    A track with a null vector could belong to any cluster, so it matches every centre at distance 0.
    """
    has_vector = vectors.is_valid().to_numpy()
    valid_vectors = to_matrix(vectors.drop_null()) if has_vector.any() else centres[:0]
    nearest_centre = Points(valid_vectors).owners(centres)
    null_idx = np.flatnonzero(~has_vector)[:count]
    heard = Matches(
        np.concatenate(
            [nearest_centre, np.repeat(np.arange(len(centres)), len(null_idx))]
        ),
        np.concatenate([np.flatnonzero(has_vector), np.tile(null_idx, len(centres))]),
        np.concatenate(
            [
                distance(centres[nearest_centre], valid_vectors),
                np.zeros(len(centres) * len(null_idx)),
            ]
        ),
    )
    return heard.take(np.lexsort((heard.distance, heard.centre))).first(count)


def make_probe_builder(
    max_competitors: int, max_heard: int, corners: np.ndarray
) -> TileFunction:
    """Return a tile function that builds probes from a listener's centroids and heard tracks.

    The two ``corners`` must define a bounding box that contains all tracks.
    """

    def build_probes(model: pa.Table, library: pa.Table) -> pa.Table:
        model = model.sort_by("cluster")
        centres = to_matrix(model["centroid"])
        clusters = model["cluster"].combine_chunks()
        k = model.num_rows
        is_single_tile = (
            model["left_parts"][0].as_py() == model["right_parts"][0].as_py() == 1
        )

        competitors = Points(centres).closest(centres, max_competitors + 1)
        heard = _nearest_heard_by_centre(centres, library["vector"], max_heard + 1)

        horizon = np.full(k, np.inf if is_single_tile else 0.0)
        next_competitor = competitors.at(max_competitors)
        next_heard = heard.at(max_heard)
        np.minimum.at(
            horizon,
            next_competitor.centre,
            0.499999 * next_competitor.distance - DISTANCE_EPSILON,
        )
        np.minimum.at(horizon, next_heard.centre, next_heard.distance)

        competitors = competitors.first(max_competitors)
        heard = heard.first(max_heard)
        competitors = competitors.take(
            np.lexsort((competitors.point, competitors.centre))
        )
        competitor_centres = pa.array(
            [centre.tobytes() for centre in centres.astype(float)]
        ).take(competitors.point)
        probes = {
            "user_id": model["user_id"],
            "cluster": clusters,
            "vector": model["centroid"],
            "horizon": horizon,
            "rivals": _to_list_array(
                competitors,
                k,
                cluster=clusters.take(competitors.point),
                centroid=competitor_centres,
            ),
            "heard": _to_list_array(
                heard, k, id=library["id"].combine_chunks().take(heard.point)
            ),
        }
        return pa.table(probes).filter(
            _viable_centre_mask(centres, competitors, corners)
        )

    return build_probes


def _max_rival_distance(radius):
    """Return the distance beyond which a competitor cannot be closer to any track within ``radius``.

    Accepts both numbers and columns.
    """
    return 2.000001 * (radius + DISTANCE_EPSILON)


def lighten(probes: DataFrame) -> DataFrame:
    """Prune competitors and heard tracks that cannot affect results within each probe's radius."""
    competitors = F.filter(
        "rivals",
        lambda competitor: competitor["distance"] <= _max_rival_distance(col("radius")),
    )
    return probes.withColumns(
        {
            "rivals": competitors,
            "heard": expr("filter(heard, h -> h.distance <= radius)"),
        }
    )


def candidates(probes: pa.Table, tracks: pa.Table, count: int) -> Matches:
    """Return each probe's nearest distinct tracks, excluding heard tracks and those assigned to a competitor.

    Identical track vectors are deduplicated and searched as a single point.
    """
    tile = _Tile(probes, tracks, count)
    radius = probes["radius"].to_numpy()
    results, unresolved = [], np.arange(len(radius))
    for overfetch in _SHORTLIST_SIZES:
        batch_size = max(_POSITIONS_PER_BATCH // (count + overfetch), 1)
        batches = (
            unresolved[start : start + batch_size]
            for start in range(0, len(unresolved), batch_size)
        )
        batch_results = [
            tile.best_of_nearest(batch, radius[batch], count + overfetch)
            for batch in batches
        ]
        results += [top_matches for top_matches, _ in batch_results]
        unresolved = np.concatenate(
            [unresolved[:0], *(remaining for _, remaining in batch_results)]
        )
    results += [
        tile.best_within(probe_idx, radius[probe_idx]) for probe_idx in unresolved
    ]
    matches = Matches(*map(np.concatenate, zip(*results)))
    return matches.take(np.argsort(matches.centre, kind="stable"))


class _Tile:
    """A tile's probes and tracks as arrays. Each (probe, track id) pair is encoded as a single integer."""

    def __init__(self, probes: pa.Table, tracks: pa.Table, count: int):
        self.count = count
        self.vectors = to_matrix(tracks["vector"])
        self.centres = to_matrix(probes["vector"])
        self._by_place, self._edges = group_equal_vectors(self.vectors)
        self.places = BoxedPoints(self.vectors[self._by_place[self._edges[:-1]]])

        ids = tracks["id"].combine_chunks().dictionary_encode()
        heard = probes["heard"].combine_chunks()
        heard_codes = (
            pc.index_in(heard.flatten().field("id"), ids.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        probe_idx = np.repeat(np.arange(len(heard)), heard.value_lengths())[
            heard_codes >= 0
        ]
        self._ids = ids.indices.to_numpy()
        self._heard = probe_idx * len(ids) + heard_codes[heard_codes >= 0]
        self._heard_counts = np.bincount(probe_idx, minlength=len(heard))

        competitors = probes["rivals"].combine_chunks()
        distances, clusters, centroids = competitors.values.flatten()
        (
            self._rival_edges,
            self._rival_centres,
        ) = competitors.offsets.to_numpy(), _unpack_vectors(
            centroids, self.centres.shape[1]
        )
        self._rival_gaps = distances.to_numpy()
        self._rival_clusters = clusters.to_numpy()
        self._clusters = probes["cluster"].to_numpy()

    def unheard_at(self, vector_matches: Matches) -> Matches:
        """Expand distinct-vector matches to tracks, keeping at least the first ``count`` unheard ones per vector."""
        track_counts = np.minimum(
            np.diff(self._edges)[vector_matches.point],
            self.count + self._heard_counts[vector_matches.centre],
        )
        match_idx, positions = _expand_spans(
            self._edges[vector_matches.point], track_counts
        )
        tracks = Matches(
            vector_matches.centre[match_idx],
            self._by_place[positions],
            vector_matches.distance[match_idx],
        )
        return tracks.take(~np.isin(self._codes(tracks), self._heard))

    def best(self, tracks: Matches) -> Matches:
        """Return the ``count`` nearest distinct ids per probe, breaking ties by lowest id."""
        tracks = tracks.take(np.lexsort((tracks.point, tracks.distance, tracks.centre)))
        return tracks.take(
            np.sort(np.unique(self._codes(tracks), return_index=True)[1])
        ).first(self.count)

    def is_claimed(self, tracks: Matches) -> np.ndarray:
        """Flag matches where a competitor is closer to the track, or equally close with a lower cluster number."""
        excluded = np.zeros(len(tracks.centre), bool)
        for start in range(0, len(excluded), _MATCHES_PER_BATCH):
            probe_idx, track_idx, distances = tracks.take(
                slice(start, start + _MATCHES_PER_BATCH)
            )
            match_idx, competitor_idx = _expand_spans(
                self._rival_edges[probe_idx], np.diff(self._rival_edges)[probe_idx]
            )
            in_range = self._rival_gaps[competitor_idx] <= _max_rival_distance(
                distances[match_idx]
            )
            match_idx = match_idx[in_range]
            competitor_idx = competitor_idx[in_range]
            margin = distances[match_idx] - distance(
                self._rival_centres[competitor_idx], self.vectors[track_idx[match_idx]]
            )
            competitor_wins = (margin > 0) | (
                (margin == 0)
                & (
                    self._rival_clusters[competitor_idx]
                    < self._clusters[probe_idx[match_idx]]
                )
            )
            excluded[start + match_idx[competitor_wins]] = True
        return excluded

    def best_of_nearest(
        self, probes: np.ndarray, radius: np.ndarray, shortlist_size: int
    ) -> tuple[Matches, np.ndarray]:
        """Search each probe's ``shortlist_size`` nearest distinct vectors.

        Return the top matches of the resolved probes and the indices of those that need a wider search.
        """
        shortlist = self.places.closest(self.centres[probes], shortlist_size, radius)
        shortlist = shortlist._replace(centre=probes[shortlist.centre])
        unheard = self.unheard_at(shortlist)
        # Few probes lose a top match to a competitor, so check the remaining matches only for those that do.
        initial_matches = self.best(unheard)
        excluded = np.isin(
            unheard.centre, initial_matches.centre[self.is_claimed(initial_matches)]
        )
        excluded[np.flatnonzero(excluded)] = self.is_claimed(unheard.take(excluded))
        top_matches = self.best(unheard.take(~excluded))

        cutoff_distances = np.full(len(self.centres), np.inf)
        last_match = top_matches.at(self.count - 1)
        last_candidate = shortlist.at(shortlist_size - 1)
        cutoff_distances[last_match.centre] = last_match.distance
        unresolved = last_candidate.centre[
            cutoff_distances[last_candidate.centre] >= last_candidate.distance
        ]
        return top_matches.take(~np.isin(top_matches.centre, unresolved)), unresolved

    def best_within(self, probe_idx: int, radius: float) -> Matches:
        """Return one probe's top matches among all tracks within ``radius``. Used when its shortlist is too short."""
        neighbours = self.places.around(self.centres[probe_idx], radius)
        competitor_slice = slice(*self._rival_edges[probe_idx : probe_idx + 2])
        nearest_centre = Points(self.places.vectors[neighbours]).owners(
            self._rival_centres[competitor_slice]
        )
        members = neighbours[
            self._rival_clusters[competitor_slice][nearest_centre]
            == self._clusters[probe_idx]
        ]
        distances = distance(self.centres[probe_idx], self.places.vectors[members])
        return self.best(
            self.unheard_at(
                Matches(np.full(len(members), probe_idx), members, distances)
            )
        )

    def _codes(self, tracks: Matches) -> np.ndarray:
        return tracks.centre * len(self._ids) + self._ids[tracks.point]
