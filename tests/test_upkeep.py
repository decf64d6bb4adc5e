"""Tests for the upkeep jobs, using a week of synthetic track and playlist changes with hand-computed results."""

import pytest

from earmark.plans import upkeep
from earmark.sources.tables import TableStore
from tests import handmade
from tests.handmade import at, make_audio_features
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    saved_tracks = {"shrunk": "aab", "emptied": "a", "half fetched": "b"}
    return handmade.write_tables(
        tmp_path_factory.mktemp("week"),
        catalog_tracks=[("a", 10), ("b", 20)],
        catalog_features=[make_audio_features("a"), make_audio_features("b")],
        saved_items=[
            (playlist_id, *item, None)
            for playlist_id in saved_tracks
            for item in enumerate(saved_tracks[playlist_id])
        ],
        responses=[
            handmade.make_page("shrunk", ["c", "a"], 2),
            handmade.make_page("emptied", [], 0),
            handmade.make_page("half fetched", ["c"] * 100, 150),
            *(
                handmade.make_track_lookup([("a", popularity)], second=second)
                for second, popularity in enumerate([11, 11, 12, 11])
            ),
            handmade.make_track_lookup([("c", 30)]),
            handmade.make_feature_lookup(
                [make_audio_features("a"), make_audio_features("c")]
            ),
        ],
    )


def test_catalog_merge_upserts_lookups(spark, source):
    merged_df = upkeep.catalog_merge(spark, source).select("id", "popularity", "action")
    assert collect_sorted_tuples(merged_df) == [
        ("a", 11, "updated"),
        ("b", 20, "unchanged"),
        ("c", 30, "inserted"),
    ]


def test_only_fully_fetched_playlists_are_updated(spark, source):
    merged_rows = collect_sorted_tuples(
        upkeep.saved_items_merge(spark, source).drop("added_at")
    )
    assert merged_rows == [
        ("half fetched", 0, "b", False),
        ("shrunk", 0, "c", True),
        ("shrunk", 1, "a", True),
    ]
    assert collect_sorted_tuples(upkeep.playlist_changes(spark, source)) == [
        ("emptied", "a", 1, 0, "removed"),
        ("shrunk", "a", 2, 1, "recounted"),
        ("shrunk", "b", 1, 0, "removed"),
        ("shrunk", "c", 0, 1, "added"),
    ]


def test_reverted_popularity_starts_new_validity_period(spark, source, tmp_path):
    upkeep.popularity_history(spark, source, tmp_path)
    assert sorted(
        collect_sorted_tuples(
            TableStore(spark, tmp_path).table("popularity_history").read()
        )
    ) == [
        ("a", at(0), at(2), 11, 2),
        ("a", at(2), at(3), 12, 1),
        ("a", at(3), None, 11, 1),
        ("c", at(0), None, 30, 1),
    ]
