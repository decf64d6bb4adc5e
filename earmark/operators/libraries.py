"""Listener libraries, stored in normalized form as user-playlist rows and playlist items.

Joining the two sides for a chart playlist that a third of all listeners follow would cause a huge fan-out.
Every view here therefore pre-aggregates items per playlist, and most avoid the full join altogether.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from earmark import limits
from earmark.functions.sql import named_exprs
from earmark.operators.counting import count_distinct_positions
from earmark.operators.skew import (
    GroupSizes,
    prefilter_by_join_key,
    prepare_skew_join_lookup,
    salted_join,
)
from earmark.schemas import LISTING_SIZE
from earmark.sources.scratch import checkpoint

ENTRIES_PER_CLUSTER = 10
# SQL expression for a library's target cluster count, given its number of ``entries``.
TARGET_CLUSTERS_SQL = (
    f"((entries + {ENTRIES_PER_CLUSTER - 1}) div {ENTRIES_PER_CLUSTER})"
)

# 2 ** 13 registers give a standard error of about 1.2%.
_SKETCH_PRECISION = 13


@dataclass(frozen=True)
class Libraries:
    """Listener libraries, backed by a user-playlist mapping and a table of playlist items.

    ``places`` (user_id, playlist_pos, playlist_id) is the mapping and has no duplicate rows.
    ``items`` (playlist_id, item_pos, id, added_at) may contain duplicates.
    An entry is a user-playlist row joined with one distinct item of that playlist.
    """

    places: DataFrame
    items: DataFrame

    @classmethod
    def from_saved(
        cls,
        playlists: DataFrame,
        items: DataFrame,
        max_playlists: int | None = LISTING_SIZE,
    ) -> "Libraries":
        """Build from stored tables that may contain duplicates. ``max_playlists=None`` keeps every playlist."""
        if max_playlists is not None:
            playlists = playlists.filter(f"playlist_pos < {max_playlists}")
        return cls(playlists.filter("playlist_id IS NOT NULL").distinct(), items)

    @property
    def tracks(self) -> DataFrame:
        """The items with a non-null id."""
        return self.items.filter("id IS NOT NULL")

    def of(self, listeners: DataFrame) -> "Libraries":
        """Filter the libraries to the ``user_id`` values in ``listeners``."""
        user_ids = listeners.select("user_id").distinct()
        return replace(
            self, places=checkpoint(self.places.join(user_ids, "user_id", "left_semi"))
        )

    def largest(self) -> str | None:
        """Return the id of the listener with the most entries, breaking ties by lowest id."""
        sizes = (
            self.spread(count_items(self.items))
            .groupBy("user_id")
            .agg(*named_exprs(entries="sum(count)"))
        )
        return sizes.selectExpr("min_by(user_id, struct(-entries, user_id))").first()[0]

    def spread(self, per_playlist: DataFrame) -> DataFrame:
        """Join rows derived from the items to the user-playlist rows on ``playlist_id``, salting skewed keys."""
        return salted_join(
            self.places,
            per_playlist,
            ["playlist_id"],
            right_sizes=count_items(self.items),
        )

    def holdings(self, keep_null_ids: bool = False) -> DataFrame:
        """Return (user_id, id, weight), where ``weight`` is the entry count per listener and track."""
        entries = self.spread(
            count_items(
                self._listed(self.items if keep_null_ids else self.tracks), "id"
            )
        )
        return entries.groupBy("user_id", "id").agg(*named_exprs(weight="sum(count)"))

    def dated_entries(self, keep_null_ids: bool = False) -> DataFrame:
        """Return partial entry counts (user_id, id, added_on, count) per track and day; the day may be null."""
        items = self._listed(self.items if keep_null_ids else self.tracks)
        return self.spread(
            count_items(
                items.selectExpr("*", "date(added_at) AS added_on"), "id", "added_on"
            )
        )

    def track_ids(self) -> DataFrame:
        """Return the distinct track ids across all libraries."""
        playlist_ids = prepare_skew_join_lookup(
            self.places.select("playlist_id").distinct()
        )
        return (
            self.tracks.join(playlist_ids, "playlist_id", "left_semi")
            .select("id")
            .distinct()
        )

    def track_entries(self) -> DataFrame:
        """Return (id, entries) with each track's entry count across all libraries."""
        tracks = self._tracks_with_followers(followers="count(*)")
        return tracks.groupBy("id").agg(*named_exprs(entries="sum(count * followers)"))

    def track_reach(self) -> DataFrame:
        """Return (id, entries, listeners), estimating listeners by merging one HyperLogLog sketch per playlist."""
        sketch = f"hll_sketch_agg(xxhash64(user_id), {_SKETCH_PRECISION})"
        tracks = self._tracks_with_followers(followers="count(*)", sketch=sketch)
        totals = named_exprs(
            entries="sum(count * followers)",
            estimate="hll_sketch_estimate(hll_union_agg(sketch))",
        )
        reach = tracks.groupBy("id").agg(*totals)
        return reach.selectExpr(
            "id", "entries", "least(greatest(estimate, 1), entries) AS listeners"
        )

    def _listed(self, items: DataFrame) -> DataFrame:
        """Drop items whose playlist is not in any library. Counting the rest per playlist needs no further shuffle.

        The prefilter drops most of them before the shuffle. The exact semi join would send an oversized playlist
        to a single task, so it is skipped if there is one, and ``spread`` drops the remaining unmatched items.
        """
        prefiltered = prefilter_by_join_key(items, self.places, "playlist_id")
        if (
            GroupSizes.measure(
                items, ["playlist_id"], limits.WINDOW_ROWS.of(items)
            ).oversized
            is not None
        ):
            return prefiltered
        return prefiltered.join(
            self.places.select("playlist_id").distinct(), "playlist_id", "left_semi"
        )

    def _tracks_with_followers(self, **aggregates: str) -> DataFrame:
        followers = prepare_skew_join_lookup(
            self.places.groupBy("playlist_id").agg(*named_exprs(**aggregates))
        )
        return count_items(self.tracks, "id").join(followers, "playlist_id")


def count_items(items: DataFrame, *columns: str) -> DataFrame:
    """Return partial counts (playlist_id, *columns, count) of the distinct items."""
    return count_distinct_positions(items, ["playlist_id", *columns], "item_pos")


def target_cluster_counts(holdings: DataFrame) -> DataFrame:
    """Return (user_id, entries, k_wanted) for each listener. ``holdings`` must include null ids."""
    entries = holdings.groupBy("user_id").agg(*named_exprs(entries="sum(weight)"))
    return entries.selectExpr("*", f"{TARGET_CLUSTERS_SQL} AS k_wanted")


def cluster_counts(holdings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return (user_id, entries, k_wanted, vectors, k), capping ``k`` at the number of distinct vectors.

    ``vectors`` is the catalog's (id, vector) or, if already available, its join with the holdings, with ``user_id``.
    """
    if "user_id" in vectors.columns:
        with_vectors = holdings.unionByName(
            vectors.select("user_id", "vector"), allowMissingColumns=True
        )
    else:
        with_vectors = holdings.join(vectors, "id", "left")
    return (
        with_vectors.groupBy("user_id")
        .agg(*named_exprs(entries="sum(weight)", vectors="count(DISTINCT vector)"))
        .selectExpr(
            "user_id", "entries", f"{TARGET_CLUSTERS_SQL} AS k_wanted", "vectors"
        )
        .selectExpr("*", "least(k_wanted, vectors) AS k")
    )


def coverage(
    listeners: DataFrame, holdings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Break down each listener's entries by whether they are in the catalog. ``holdings`` must include null ids."""
    counts = (
        holdings.join(catalog.selectExpr("id", "true AS known"), "id", "left")
        .groupBy("user_id")
        .agg(
            *named_exprs(
                entries="sum(weight)",
                null_entries="sum(IF(id IS NULL, weight, 0))",
                known_ids="count(known)",
                unknown_ids="count(id) - count(known)",
                repeats="sum(IF(id IS NULL, 0, weight - 1))",
            )
        )
    )
    all_listeners = listeners.join(counts, "user_id", "left").fillna(0)
    return all_listeners.selectExpr("*", f"{catalog.count()} - known_ids AS candidates")


def library_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return entry change counts (user_id, added, removed) for every listener in the ``new`` holdings."""
    return (
        new.selectExpr("user_id", "id", "weight AS change", "true AS is_new")
        .unionByName(
            old.selectExpr("user_id", "id", "-weight AS change", "false AS is_new")
        )
        .groupBy("user_id", "id")
        .agg(
            *named_exprs(change="sum(IF(id IS NULL, 0, change))", is_new="any(is_new)")
        )
        .groupBy("user_id")
        .agg(
            *named_exprs(
                added="sum(greatest(change, 0))",
                removed="sum(greatest(-change, 0))",
                seen="any(is_new)",
            )
        )
        .filter("seen")
        .drop("seen")
    )


def frequent_tracks(items: DataFrame, min_share: float) -> DataFrame:
    """Return (id, estimate, total) for tracks that make up at least ``min_share`` of all items with a non-null id."""
    counts = checkpoint(
        count_items(items, "id")
        .dropna()
        .groupBy("id")
        .agg(*named_exprs(estimate="sum(count)"))
    )
    (total,) = counts.selectExpr("coalesce(sum(estimate), 0)").first()
    return counts.selectExpr("*", f"{total}L AS total").filter(
        expr("try_divide(estimate, total)") >= min_share
    )
