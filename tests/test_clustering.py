"""Test that clustering jobs produce converged k-means models and report on them correctly."""

from dataclasses import astuple
from math import ceil, isfinite

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from earmark.operators import shared_models
from earmark.operators.scaling import Scaler
from earmark.schemas import FEATURES
from earmark.sources.tables import TableStore
from tests import brute_force
from tests.support import frame, collect_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("scalable_plans")


def check_stored_model(
    spark, output_dir, table_name, centres, tracks, features, method
):
    """Assert that the table stores ``centres``, the scaling method and statistics of ``tracks`` in ``features`` order."""
    model_df = TableStore(spark, output_dir).table(table_name).read()
    assert sorted(row["centroid"] for row in collect_rows(model_df)) == sorted(centres)
    assert collect_sorted_tuples(model_df.select("scaling.method").distinct()) == [
        (method,)
    ]
    stored_stats = Scaler.from_model(model_df).spreads
    values = brute_force.scaled(tracks, features, "raw")
    assert tuple(stored_stats) == features
    expected_stats = np.array(
        [values.mean(0), values.std(0, ddof=1), values.min(0), values.max(0)]
    ).T
    np.testing.assert_allclose(
        [astuple(stats) for stats in stored_stats.values()], expected_stats, atol=1e-9
    )


def check_labels(rows, tracks, centres):
    vectors = brute_force.vectors_by_id(tracks, FEATURES, "unit_std")
    assert sorted(row["id"] for row in rows) == sorted(vectors)
    points = [vectors[row["id"]] for row in rows]
    np.testing.assert_allclose([row["scaled"] for row in rows], points)
    assert [row["cluster"] for row in rows] == list(
        brute_force.find_nearest_centres(points, centres)[0]
    )
    assert all(row["centroid"] == centres[row["cluster"]] for row in rows)
    return points


def extract_centres(rows):
    return [
        centroid
        for _, centroid in sorted(
            {row["cluster"]: row["centroid"] for row in rows}.items()
        )
    ]


def make_points_df(spark, points):
    return frame(
        spark,
        "id int, vector array<double>",
        enumerate(np.asarray(points, float).tolist()),
    )


def test_shared_model_cost_is_no_worse_than_mllib(spark):
    rng = np.random.default_rng(0)
    points_df = make_points_df(
        spark, rng.normal(size=(6000, 3)) + 6 * np.eye(4, 3)[rng.integers(4, size=6000)]
    ).cache()
    (model,) = shared_models.fit_shared_models(points_df, [("vector", 4)], seed=1)
    features_df = points_df.withColumn("features", array_to_vector("vector"))
    mllib_model = KMeans(k=4, seed=1).fit(features_df)
    assert model.error <= 1.001 * mllib_model.summary.trainingCost

    (repartitioned_model,) = shared_models.fit_shared_models(
        points_df.repartition(3), [("vector", 4)], seed=1
    )
    np.testing.assert_allclose(repartitioned_model.centres, model.centres)


def test_shared_model_finds_rare_vectors_among_duplicates(spark):
    points_df = make_points_df(spark, [[0.1, 0.1]] * 500 + [[5, 5], [9, 0]])
    models = shared_models.fit_k_range(points_df, "vector", 5, seed=1)
    assert [model.k for model in models] == [1, 2, 3] and sorted(models[2].sizes) == [
        1,
        1,
        500,
    ]


def test_error_does_not_increase_with_k_despite_poor_initial_centres(
    spark, monkeypatch
):
    initial_centres = {
        1: [[0.0]],
        2: [[1.0], [100.0]],
        3: [[1.0], [100.0], [140.0]],
        4: [[0.0], [1.0], [2.0], [120.0]],
    }
    monkeypatch.setattr(
        shared_models.SharedModel,
        "merged",
        lambda model, k, seed: np.array(initial_centres[k]),
    )
    models = shared_models.fit_k_range(
        make_points_df(spark, [[0], [1], [2], [100], [140]]), "vector", 4, seed=1
    )
    assert [model.error for model in models[1:]] == pytest.approx([802, 2, 0.5])
