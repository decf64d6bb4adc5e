"""Test that a catalog sweep's shuffle volume does not scale with listeners times tracks."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from earmark import limits
from earmark.operators import catalog_sweep
from earmark.operators.geometry import distance, to_vector_column
from tests.support import frame, settings, collect_sorted_tuples

POINTS = np.random.default_rng(0).normal(size=(600, 2))
MODELS = {f"listener {i}": POINTS[2 * i : 2 * i + 2] for i in range(100)}


def make_tracks_and_centroids(spark):
    tracks = [(f"t{i}", point) for i, point in enumerate(POINTS.tolist())]
    centroids = [
        (user, cluster, centre)
        for user in MODELS
        for cluster, centre in enumerate(MODELS[user].tolist())
    ]
    return (
        frame(spark, "id string, vector array<double>", tracks),
        frame(spark, "user_id string, cluster int, centroid array<double>", centroids),
    )


def gaps(user: str) -> np.ndarray:
    return np.linalg.norm(POINTS[:, None] - MODELS[user], axis=2)


def test_count_closer_tracks_returns_one_count_per_target_across_tiles(spark):
    tracks_df, centroids_df = make_tracks_and_centroids(spark)
    rows = [
        (user, f"m{i}", radius)
        for user in MODELS
        for i, radius in enumerate([1.5, 0.0, 0.5, 1.5])
    ]
    targets_df = frame(spark, "user_id string, id string, distance double", rows)
    with settings(spark, {limits.TILE_ROWS: 10}):
        counts_df = catalog_sweep.count_closer_tracks(
            targets_df, centroids_df, tracks_df, len(POINTS)
        )
    expected = [
        (user, target, int((gaps(user).min(axis=1) < radius).sum()))
        for user, target, radius in rows
    ]
    assert collect_sorted_tuples(counts_df) == sorted(expected)


def test_candidate_profiles_limit_catalog_replication(spark, monkeypatch):
    tracks_df, centroids_df = make_tracks_and_centroids(spark)
    tracks_df = tracks_df.selectExpr("*", "1L AS weight", "vector AS values")
    heard_df = frame(
        spark, "user_id string, id string", [(user, "t0") for user in MODELS]
    )
    original_apply = catalog_sweep.Tiles.apply
    replication_factors = []

    def spy_apply(tiles, *args):
        replication_factors.append(tiles.right.count() / len(POINTS))
        return original_apply(tiles, *args)

    monkeypatch.setattr(catalog_sweep.Tiles, "apply", spy_apply)
    with settings(spark, {limits.TILE_ROWS: 4}):
        profiles_df = catalog_sweep.candidate_profiles(
            centroids_df, heard_df, tracks_df, 2
        )
    expected = [
        (user, c, int((gaps(user)[1:].argmin(axis=1) == c).sum()))
        for user in MODELS
        for c in (0, 1)
    ]
    assert collect_sorted_tuples(
        profiles_df.select("user_id", "cluster", "candidates")
    ) == sorted(expected)
    assert max(replication_factors) < 25


@pytest.mark.parametrize("far_off", [3.0, 1e6, 1e25])
def test_ranks_are_exact_for_near_ties_without_shuffling_track_ids(
    spark, monkeypatch, far_off
):
    points = np.vstack([POINTS, POINTS, POINTS + 1e-8])
    centres = np.vstack([POINTS[:2], [far_off, 0]])
    tracks_df = frame(
        spark,
        "id string, vector array<double>",
        [(f"t{i}", row) for i, row in enumerate(points.tolist())],
    )
    model = [
        ("ann", cluster, centre) for cluster, centre in enumerate(centres.tolist())
    ]
    centroids_df = frame(
        spark, "user_id string, cluster int, centroid array<double>", model
    )
    min_distances = distance(points[:, None], centres).min(axis=1)
    rows = [("ann", f"t{i}", min_distances[i]) for i in range(0, len(points), 7)]
    original_apply = catalog_sweep.Tiles.apply
    shuffled_columns = []

    def spy_apply(tiles, *args):
        shuffled_columns.extend(tiles.right.columns)
        return original_apply(tiles, *args)

    monkeypatch.setattr(catalog_sweep.Tiles, "apply", spy_apply)
    targets_df = frame(spark, "user_id string, id string, distance double", rows)
    counts_df = catalog_sweep.count_closer_tracks(
        targets_df, centroids_df, tracks_df, len(points)
    )
    assert collect_sorted_tuples(counts_df) == sorted(
        (user, target, int((min_distances < radius).sum()))
        for user, target, radius in rows
    )
    assert "vector" in shuffled_columns and "id" not in shuffled_columns


@pytest.mark.parametrize("k", [1, 2])
def test_aggregate_tile_excludes_heard_tracks_without_dense_mask(k):
    rng = np.random.default_rng(k)
    points = rng.integers(257, size=(400_000, 1)) / 256
    ids = np.arange(400_000).astype(str)
    models = points[:96].reshape(-1, k, 1)
    amounts = np.c_[np.ones(len(points)), points]
    heard = [
        [len(points) - 1, *rng.integers(len(points), size=i), 0]
        for i in range(len(models))
    ]
    clusters = [
        [{"cluster": c, "centroid": list(model[c])} for c in range(k)]
        for model in models
    ]
    model_table = pa.table(
        {
            "user_id": ids[: len(models)],
            "model": clusters,
            "heard": [ids[idx].tolist() for idx in heard],
        }
    )
    track_table = pa.table(
        {
            "id": ids,
            "vector": to_vector_column(points),
            "amounts": to_vector_column(amounts),
        }
    )
    expected = []
    for model, heard_indices in zip(models, heard):
        labels = distance(points[:, None], model).argmin(axis=1)
        labels[heard_indices] = -1
        expected += [((labels == c) @ amounts).tolist() for c in range(k)]
    tracemalloc.start()
    try:
        totals, (_, peak_bytes) = (
            catalog_sweep._aggregate_tile(model_table, track_table),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert totals["amounts"].to_pylist() == expected
    assert peak_bytes < len(models) * len(points)
