"""Test that skewed groups are split without changing results. Low limits simulate large datasets."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from earmark import limits
from earmark.operators import listener_models, lloyd
from earmark.operators.geometry import Points, to_matrix
from earmark.operators.ordering import Ordering, number_all
from earmark.operators.picks import closest_unheard
from earmark.operators.skew import TileInput, Tiles, broadcast_if_small, salted_join
from earmark.operators.track_index import (
    Extent,
    SearchSpec,
    TrackIndex,
    select_top_matches,
)
from earmark.sources.scratch import checkpoint
from tests import brute_force
from tests.support import (
    FORCE_INDEX_CONF,
    assert_same_rows,
    frame,
    get_executed_plan,
    collect_rows,
    settings,
    collect_sorted_tuples,
)

SMALL_LIMITS_CONF = {
    limits.BROADCAST_KEYS: 1,
    limits.JOIN_ROWS: 4,
    limits.WINDOW_ROWS: 5,
    limits.TILE_ROWS: 24,
    limits.FIT_ROWS: 40,
    limits.CELL_ROWS: 32,
    **FORCE_INDEX_CONF,
}
CENTROIDS_SCHEMA = "user_id string, cluster int, centroid array<double>"
TRAINING_SCHEMA = "user_id string, id string, vector array<double>, weight bigint"


def make_skewed_df(spark, num_rows: int, value_expr: str):
    """Build a DataFrame where about a third of the rows have key 0 and a tenth have a null key."""
    return spark.range(num_rows).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key", value_expr
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = make_skewed_df(spark, 300, "id AS a")
    right_df = make_skewed_df(spark, 120, "1 AS b").coalesce(1)
    with settings(spark, {limits.JOIN_ROWS: 5}):
        assert_same_rows(
            salted_join(left_df, right_df, ["key"], how),
            left_df.join(right_df, "key", how),
        )


def test_tiles_are_bounded_and_cover_every_pair_once(spark):
    left, right = (
        TileInput(make_skewed_df(spark, 3000, "id").dropna(), 200) for _ in range(2)
    )
    sizes_df = Tiles.by_key(left, right, ["key"]).apply(
        lambda left_table, right_table: pa.table(
            {"l": [left_table.num_rows], "r": [right_table.num_rows]}
        ),
        "l int, r int",
    )
    sizes = np.array(collect_sorted_tuples(sizes_df))
    assert (
        sizes.max() < 300
        and sizes.prod(axis=1).sum() == left.frame.join(right.frame, "key").count()
    )


def test_broadcasts_only_within_key_limit(spark):
    keys_df = spark.range(5)
    with settings(
        spark, {limits.BROADCAST_KEYS: 5, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "Broadcast" in get_executed_plan(
            keys_df.join(broadcast_if_small(keys_df, 5), "id")
        )
        assert "Broadcast" not in get_executed_plan(
            keys_df.join(broadcast_if_small(keys_df, 6), "id")
        )


def test_range_partitioned_row_numbers_match_window_function(spark):
    df = make_skewed_df(spark, 2000, "hash(id) AS value").dropna()
    with settings(spark, {limits.WINDOW_ROWS: 100}):
        ordering = Ordering.within(df, ["key"])
    key_counts, expected = Counter(), []
    for key, value in collect_sorted_tuples(df):
        expected.append((key, value, key_counts[key]))
        key_counts[key] += 1
    assert (
        ordering.ranges
        and collect_sorted_tuples(ordering.number(df, ["value"], "n")) == expected
    )


@pytest.mark.parametrize("size", [3, 2000])
def test_assigns_global_row_numbers(spark, size):
    df = make_skewed_df(spark, size, "hash(id) AS value").dropna()
    expected = [
        (*row, row_number) for row_number, row in enumerate(collect_sorted_tuples(df))
    ]
    assert collect_sorted_tuples(number_all(df, ["key", "value"], "n")) == expected


def test_distributed_fit_matches_single_task_fit_for_large_libraries(spark):
    rng = np.random.default_rng(1)
    points = {
        "whale": rng.normal(size=(600, 2)),
        "copies": np.eye(3, 2)[np.arange(90) % 3],
        "small": np.eye(2),
    }
    requested_k = {"whale": 25, "copies": 9, "small": 1}
    rows = [
        (user, f"t{i}", point, 1 + i % 4)
        for user in points
        for i, point in enumerate(points[user].tolist())
    ]
    with settings(
        spark, {limits.FIT_ROWS: 50, limits.TILE_ROWS: 200, limits.WINDOW_ROWS: 200}
    ):
        counts_df = frame(spark, "user_id string, k_wanted int", requested_k.items())
        fitted = collect_rows(
            listener_models.fit_per_listener(
                frame(spark, TRAINING_SCHEMA, rows), counts_df, 2, seed=4
            )
        )
    assert_same_rows(
        fitted,
        listener_models.fit_per_listener(
            frame(spark, TRAINING_SCHEMA, rows), counts_df, 2, seed=4
        ),
    )
    models = brute_force.group_rows(fitted, "user_id", "cluster")
    for user, library in points.items():
        weights, clusters = 1 + np.arange(len(library)) % 4, models[user]
        labels = brute_force.assert_converged(
            library, weights, [row["centroid"] for row in clusters], requested_k[user]
        )
        assert [(row["cluster"], row["weight"]) for row in clusters] == list(
            enumerate(np.bincount(labels, weights))
        )
        assert {(row["k"], row["total_weight"]) for row in clusters} == {
            (len(clusters), weights.sum())
        }


def test_distributed_refinement_completes_many_iterations(spark):
    points = np.arange(400.0)[:, None] ** 1.1
    centres = points[:8]
    training_df = frame(
        spark,
        TRAINING_SCHEMA,
        [("ann", f"t{i}", point, 1) for i, point in enumerate(points.tolist())],
    )
    initial_df = frame(
        spark,
        CENTROIDS_SCHEMA,
        [("ann", cluster, centre) for cluster, centre in enumerate(centres.tolist())],
    )
    for _ in range(20):
        previous_centres, labels = (
            centres,
            brute_force.find_nearest_centres(points, centres)[0],
        )
        centres = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(8)]
        )
    with settings(spark, {limits.FIT_ROWS: 50, limits.TILE_ROWS: 200}):
        refined = collect_rows(
            listener_models.refine_per_listener(training_df, initial_df, 1, 20).orderBy(
                "cluster"
            )
        )
    assert not np.allclose(previous_centres, centres)
    np.testing.assert_allclose([row["centroid"] for row in refined], centres)


def test_distributed_and_local_fits_reseed_empty_clusters_identically(spark):
    points = [[float(x)] for x in (0, 1, 2, 10, 11, 30)]
    training_df = frame(
        spark,
        TRAINING_SCHEMA,
        [("ann", f"t{i}", point, 1) for i, point in enumerate(points)],
    )
    initial_df = frame(
        spark,
        CENTROIDS_SCHEMA,
        [("ann", 0, [5.0]), ("ann", 1, [5.0]), ("ann", 2, [-99.0])],
    )
    fitted_df = listener_models.converge_distributed(
        training_df, initial_df, 1, Ordering.within(training_df, ["user_id"])
    )
    centres = [row["centroid"] for row in collect_rows(fitted_df.orderBy("cluster"))]
    brute_force.assert_converged(points, 1, centres, 3)
    initial_centres = np.array([[5.0], [5.0], [-99.0]])
    local_centres, _ = lloyd.converge(
        Points(np.array(points)), np.ones(6), initial_centres, listener_models.TOLERANCE
    )
    np.testing.assert_allclose(centres, local_centres)


@pytest.mark.parametrize("reach", [1.0, 0.5])
def test_probe_searches_only_nearby_cells_when_home_cell_has_too_few_matches(
    spark, reach
):
    def find_nearest(probes, tracks, count):
        return Points(to_matrix(tracks["vector"])).closest(
            to_matrix(probes["vector"]), count
        )

    points = np.random.default_rng(3).random((512, 2))
    rows = [(f"t{i}", point) for i, point in enumerate(points.tolist())]
    tracks_df = frame(spark, "id string, vector array<double>", rows)
    probes_df = frame(spark, "origin string, vector array<double>", rows[:20])
    with settings(spark, {limits.CELL_ROWS: 2, **FORCE_INDEX_CONF}):
        spec = SearchSpec(["origin"], 10, find_nearest, reach)
        matches_df = checkpoint(
            TrackIndex(tracks_df, Extent.of(tracks_df, 2), 20).search(probes_df, spec)
        )
    nearest = np.linalg.norm(points[:20, None] - points, axis=2).argsort()[:, :10]
    expected = sorted(
        (f"t{origin}", f"t{track}")
        for origin, neighbours in enumerate(nearest)
        for track in neighbours
    )
    assert (
        collect_sorted_tuples(
            select_top_matches(matches_df, ["origin"], 10).select("origin", "id")
        )
        == expected
    )
    # Every track in a visited cell is a match here, so the row count measures how many were scanned.
    assert matches_df.count() < 20 * len(points) / 10


@pytest.mark.parametrize(
    "bounds",
    [
        pytest.param(
            {limits.PROBE_MAX_COMPETITORS: 20, limits.PROBE_MAX_HEARD_TRACKS: 2},
            id="short lists",
        ),
        pytest.param(
            {limits.PROBE_MAX_COMPETITORS: 3, limits.PROBE_MAX_HEARD_TRACKS: 2},
            id="crowded model",
        ),
        pytest.param(
            {limits.PROBE_MAX_COMPETITORS: 3, limits.TILE_ROWS: 60},
            id="crowded model in parts",
        ),
        pytest.param(
            {limits.TILE_ROWS: 24, limits.CELL_ROWS: 150, **FORCE_INDEX_CONF},
            id="split listener",
        ),
        pytest.param(
            {limits.CELL_ROWS: 1, limits.TREE_LEVELS: 7, **FORCE_INDEX_CONF},
            id="too few matches at home",
        ),
        pytest.param(
            {"spark.sql.execution.arrow.maxRecordsPerBatch": 7},
            id="scan in many batches",
        ),
    ],
)
def test_picks_match_brute_force_when_most_tracks_are_heard(spark, bounds):
    rng = np.random.default_rng(2)
    points = np.where(
        np.arange(600)[:, None] % 3 == 0, 0.25, rng.normal(size=(600, 3)).round(1)
    )
    tracks = [(f"t{i % 560}", point) for i, point in enumerate(points.tolist())]
    models = {
        "whale": rng.normal(size=(40, 3)).round(1).tolist() * 2,
        "small": [[0.2, 0.2, 0.2], [40.0, 0.0, 0.0]],
    }
    heard_ids = {"whale": {track for track, _ in tracks[20:500]}, "small": {"t0"}}
    centroids = [
        (user, cluster, centre)
        for user in models
        for cluster, centre in enumerate(models[user])
    ]
    heard_rows = [
        (user, track, point, 1)
        for user in heard_ids
        for track, point in tracks
        if track in heard_ids[user]
    ]
    expected = [
        {
            "user_id": user,
            "cluster": cluster,
            "rank": rank,
            "id": track,
            "distance": distance,
        }
        for user in models
        for cluster, picks in enumerate(
            brute_force.compute_expected_picks(tracks, heard_ids[user], models[user], 3)
        )
        for rank, (distance, track) in enumerate(picks, 1)
    ]
    catalog_df = checkpoint(frame(spark, "id string, vector array<double>", tracks))
    with settings(spark, bounds):
        picks_df = closest_unheard(
            frame(spark, CENTROIDS_SCHEMA, centroids),
            frame(spark, TRAINING_SCHEMA, heard_rows),
            catalog_df,
            3,
            3,
        )
    assert_same_rows(picks_df, expected)
