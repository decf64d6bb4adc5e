"""Test that the main recommendation jobs fit converged k-means models and derive their picks from them."""

import json
from datetime import date
from math import ceil

import pytest
from earmark.plans.datasets import ListenerDatasets
from tests import brute_force, handmade
from tests.support import frame, get_executed_plan, collect_rows

pytestmark = pytest.mark.usefixtures("scalable_plans")

MONDAY = date(2024, 1, 8)
LEAP_DAY = date(2024, 2, 29)


def check_picks(result, track_pool, entries, features, num_picks, k=None):
    vectors = brute_force.vectors_by_id(track_pool, features)
    candidates = [
        (row["id"], vectors[row["id"]]) for row in track_pool if row["in_catalog"]
    ]
    libraries = brute_force.count_entries(entries)
    models = brute_force.group_rows(collect_rows(result), "user_id", "cluster")
    assert set(models) == {
        user
        for user, track_counts in libraries.items()
        if vectors.keys() & track_counts
    }
    for user, clusters in models.items():
        track_counts, centres = libraries[user], [row["centroid"] for row in clusters]
        training_ids = [track for track in track_counts if track in vectors]
        points = [vectors[track] for track in training_ids]
        weights = [track_counts[track] for track in training_ids]
        brute_force.assert_converged(
            points, weights, centres, k or ceil(track_counts.total() / 10)
        )
        assert [(row["cluster"], row["k"]) for row in clusters] == [
            (c, len(centres)) for c in range(len(centres))
        ]
        for row, expected in zip(
            clusters,
            brute_force.compute_expected_picks(
                candidates, track_counts, centres, num_picks
            ),
        ):
            assert row["picks"] == [track for _, track in expected]
            assert row["distances"] == pytest.approx(
                [distance for distance, _ in expected], abs=1e-9
            )


def test_single_listener_listing_and_page_filters_are_pushed_down(spark, odd_tables):
    pushed_filters = get_executed_plan(
        ListenerDatasets(spark, odd_tables, "ann").parse()
    ).partition("PushedFilters")[2]
    assert "And(EqualTo(kind,listing),EqualTo(request_key,ann))" in pushed_filters
    assert "And(EqualTo(kind,page),In(request_key" in pushed_filters


def write_two_cluster_tables(output_dir, listeners):
    """Write tables where each listener saves tracks with tempos 100, 102, 160 and 162; all other features are equal."""
    tempos = {"a": 100, "b": 102, "c": 160, "d": 162}
    tempos |= {"s1": 104, "s2": 104, "s3": 110, "f1": 161.5, "f2": 163, "f3": 140}
    responses = [
        handmade.make_page("mix", list("abcd") * 3, 12),
        *(handmade.make_listing(user, ["mix"]) for user in listeners),
    ]
    return handmade.write_tables(
        output_dir,
        responses=responses,
        catalog_tracks=[(track, 10) for track in tempos],
        catalog_features=[
            handmade.make_audio_features("same", id=track, tempo=tempo)
            for track, tempo in tempos.items()
        ],
    )


def make_playlists_df(spark, as_of, *listeners):
    df = frame(
        spark,
        "user_id string, as_of date",
        [(listener, as_of) for listener in listeners],
    )
    return df.selectExpr("*", "array(user_id) AS uris")
