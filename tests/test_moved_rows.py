"""Test that jobs avoid unnecessary shuffles and checkpoints of large tables."""

import re

import numpy as np
import pytest

from earmark import limits
from earmark.operators.libraries import Libraries, cluster_counts
from earmark.operators.picks import closest_unheard
from earmark.operators.skew import prefilter_by_join_key
from earmark.operators.track_index import find_similar_tracks
from earmark.streaming import models as streams
from tests.support import (
    FORCE_INDEX_CONF,
    assert_same_rows,
    run_reference_query,
    frame,
    get_executed_plan,
    settings,
    collect_sorted_tuples,
)

TRACKS_SCHEMA = "id string, vector array<double>"
POINTS = np.random.default_rng(0).normal(size=(200, 2))


@pytest.fixture
def checkpoints(spark, monkeypatch) -> list:
    """Record every DataFrame checkpointed during the test."""
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        checkpointed_dfs.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return checkpointed_dfs


def make_tracks_df(spark, points: np.ndarray):
    return frame(
        spark,
        TRACKS_SCHEMA,
        [(f"t{i:03}", point) for i, point in enumerate(points.tolist())],
    )


def test_index_does_not_checkpoint_catalog(spark, checkpoints):
    tracks_df = make_tracks_df(spark, POINTS)
    centres = {"ann": [0.5, 0.0], "bob": [-1.0, 1.0]}
    models = [(user, 0, centre) for user, centre in centres.items()]
    centroids_df = frame(
        spark, "user_id string, cluster int, centroid array<double>", models
    )
    with settings(spark, {limits.CELL_ROWS: 50, **FORCE_INDEX_CONF}):
        picks_df = closest_unheard(
            centroids_df,
            frame(spark, f"user_id string, {TRACKS_SCHEMA}", []),
            tracks_df,
            2,
            1,
        )
    expected = [
        (user, f"t{np.linalg.norm(POINTS - centre, axis=1).argmin():03}")
        for user, centre in centres.items()
    ]
    assert collect_sorted_tuples(picks_df.select("user_id", "id")) == expected
    assert max(df.count() for df in checkpoints) < len(POINTS)


def test_cluster_counts_reuse_prejoined_vectors(spark):
    tracks_df = frame(spark, TRACKS_SCHEMA, [("a", [1.0]), ("b", [1.0]), ("c", [2.0])])
    rows = [
        ("ann", "a", 20),
        ("ann", "b", 1),
        ("ann", "c", 1),
        ("ann", None, 9),
        ("bob", "unknown", 3),
    ]
    holdings_df = frame(spark, "user_id string, id string, weight bigint", rows)
    counts_df = cluster_counts(
        holdings_df, spark.createDataFrame(holdings_df.join(tracks_df, "id").toArrow())
    )
    assert "Join" not in get_executed_plan(counts_df)
    assert collect_sorted_tuples(counts_df) == [
        ("ann", 31, 4, 2, 2),
        ("bob", 3, 1, 0, 0),
    ]
    assert collect_sorted_tuples(counts_df) == collect_sorted_tuples(
        cluster_counts(holdings_df, tracks_df)
    )


def make_small_libraries(spark) -> Libraries:
    playlists = [("ann", 0, "p"), ("ann", 1, "p"), ("bob", 0, "p")]
    items = [
        ("p", 0, "a"),
        ("p", 0, "a"),
        ("p", 70, "a"),
        ("p", 1, None),
        ("unlisted", 0, "b"),
    ]
    items_df = frame(
        spark, "playlist_id string, item_pos int, id string", items
    ).selectExpr("*", "NULL AS added_at")
    return Libraries(
        frame(spark, "user_id string, playlist_pos int, playlist_id string", playlists),
        items_df,
    )


def has_count_shuffle(df) -> bool:
    return bool(
        re.search(
            r"Exchange hashpartitioning\(playlist_id#\d+, id#", get_executed_plan(df)
        )
    )


@pytest.mark.parametrize("is_overlong", [False, True])
def test_holdings_reshuffle_items_only_for_oversized_playlists(spark, is_overlong):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            limits.WINDOW_ROWS: 2 if is_overlong else 9,
        },
    ):
        holdings_df = make_small_libraries(spark).holdings()
        assert has_count_shuffle(holdings_df) == is_overlong
        assert collect_sorted_tuples(holdings_df) == [("ann", "a", 4), ("bob", "a", 2)]


def test_dated_entries_are_counted_without_extra_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        entries_df = make_small_libraries(spark).dated_entries(keep_null_ids=True)
        assert not has_count_shuffle(entries_df)
        assert collect_sorted_tuples(entries_df.groupBy("user_id").sum("count")) == [
            ("ann", 6),
            ("bob", 3),
        ]


@pytest.mark.parametrize("has_many_vectors", [False, True])
def test_stream_top_picks_checkpoints_tracks_once(
    spark, odd_tables, checkpoints, monkeypatch, has_many_vectors
):
    if has_many_vectors:
        monkeypatch.setattr(streams, "_FEW_VECTORS", 1)
    assert_same_rows(
        streams.stream_top_picks(spark, odd_tables),
        run_reference_query(odd_tables, "stream_top_picks"),
    )
    track_schemas = [df.columns for df in checkpoints if "user_id" not in df.columns]
    assert [
        columns for columns in track_schemas if {"vector", "tempo"} & set(columns)
    ] == [["id", "vector"]]


@pytest.mark.parametrize("broadcast_keys", [1, 9])
def test_similar_tracks_checkpoint_catalog_only_with_many_duplicated_vectors(
    spark, checkpoints, broadcast_keys
):
    points = np.vstack([POINTS, *[POINTS[:2]] * 6, POINTS[2:9]])
    with settings(
        spark,
        {
            limits.CELL_ROWS: 50,
            limits.BROADCAST_KEYS: broadcast_keys,
            **FORCE_INDEX_CONF,
        },
    ):
        actual = collect_sorted_tuples(
            find_similar_tracks(make_tracks_df(spark, points), 2, 2).drop("distance")
        )
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    nearest = np.ndenumerate(distances.argsort(axis=1, kind="stable")[:, :2])
    assert actual == [
        (f"t{track:03}", rank + 1, f"t{neighbour:03}")
        for (track, rank), neighbour in nearest
    ]
    assert sum(df.count() >= len(POINTS) for df in checkpoints) == (broadcast_keys == 1)


@pytest.mark.parametrize("words, most", [(1, 5_000), (100, 650)])
def test_join_key_prefilter_has_no_false_negatives_even_when_saturated(
    spark, words, most
):
    df = spark.range(5_000).selectExpr("string(id) AS key")
    with settings(spark, {limits.BROADCAST_KEYS: words}):
        filtered_rows = collect_sorted_tuples(
            prefilter_by_join_key(df, df.filter("key LIKE '%0'"), "key")
        )
    assert {(str(key),) for key in range(0, 5_000, 10)} <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) <= most


def test_unlisted_playlist_items_are_filtered_before_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(make_small_libraries(spark).holdings())
    filter_subplan = re.search(
        r"BroadcastHashJoin[^\n]*filter_bits(.*?)Scan[^\n]*item_pos", plan, re.DOTALL
    )
    assert filter_subplan and "Exchange" not in filter_subplan[1]
