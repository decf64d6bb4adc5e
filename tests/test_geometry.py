"""Test that matrix-product prefiltering never changes results, even with ties and outliers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from earmark.operators import lloyd, probes
from earmark.operators.cell_map import (
    compute_cell_bounds,
    cells_within,
    find_containing_cells,
)
from earmark.operators.geometry import Points, distance, to_vector_column
from tests import brute_force

# Sample from a small set of coordinates so duplicate vectors and tied distances are common.
coordinates = st.sampled_from(
    [-1.0, -0.0, 0.0, 0.1, 0.1 + 1e-7, 1 / 3, 1.0, 2.5, 900.0]
)
vectors = arrays(float, st.tuples(st.integers(1, 90), st.just(3)), elements=coordinates)
thorough_settings = settings(deadline=None, derandomize=True, max_examples=200)


@thorough_settings
@given(vectors, vectors)
def test_cluster_assignments_match_brute_force(points, centres):
    labels = distance(points[:, None], centres[None]).argmin(axis=1)
    assert list(Points(points).owners(centres)) == list(labels)
    ((_, membership_mask),) = Points(points).memberships(
        np.stack([centres[::-1], centres])
    )
    assert (membership_mask[1] == (np.arange(len(centres))[:, None] == labels)).all()


@thorough_settings
@given(vectors, vectors, st.integers(1, 6), st.sampled_from([0.0, 1.0, np.inf]))
def test_closest_matches_brute_force(points, centres, count, radius):
    expected = [
        (centre_idx, point_idx, distances[point_idx])
        for centre_idx, distances in enumerate(distance(centres[:, None], points[None]))
        for point_idx in np.argsort(distances, kind="stable")[:count]
        if distances[point_idx] <= radius
    ]
    assert list(zip(*Points(points).closest(centres, count, radius))) == expected


@thorough_settings
@given(vectors, vectors, st.integers(1, 5), st.sampled_from([0.0, 0.9, 3.0]))
def test_cells_within_covers_every_point_in_radius(sample, points, levels, radius):
    bounds = compute_cell_bounds(sample, levels)
    containing_cells = find_containing_cells(points, bounds)
    for point, cells in zip(
        points, cells_within(points, np.full(len(points), radius), bounds).to_pylist()
    ):
        assert set(containing_cells[distance(points, point) <= radius]) <= set(cells)


@thorough_settings
@given(vectors, st.integers(1, 70), st.integers(0, 9))
def test_fit_converges_regardless_of_input_order(points, k, seed):
    weights = np.random.default_rng(seed).integers(1, 50, len(points))
    centres, cluster_weights = lloyd.fit(points, weights, k, seed, 1e-3)
    assert list(cluster_weights) == list(
        np.bincount(brute_force.assert_converged(points, weights, centres, k), weights)
    )
    assert np.array_equal(
        lloyd.fit(points[::-1], weights[::-1], k, seed, 1e-3)[0], centres
    )


@thorough_settings
@given(vectors, vectors, st.integers(1, 30), st.integers(1, 4))
def test_probes_find_nearest_unheard_tracks_per_cluster(
    points, centres, count, heard_every
):
    tracks = pa.table(
        {
            "id": [f"t{i:02}" for i in range(len(points))],
            "vector": to_vector_column(points),
        }
    )
    is_heard = np.arange(len(points)) % heard_every == 1
    k = len(centres)
    model = {
        "user_id": ["ann"] * k,
        "cluster": range(k),
        "left_parts": [1] * k,
        "right_parts": [1] * k,
    }
    build_probes = probes.make_probe_builder(
        128, 128, np.array([points.min(axis=0), points.max(axis=0)])
    )
    probe_table = build_probes(
        pa.table({**model, "centroid": to_vector_column(centres)}),
        tracks.filter(is_heard),
    )
    matches = probes.candidates(
        probe_table.append_column("radius", [[np.inf] * len(probe_table)]),
        tracks,
        count,
    )

    distances = distance(centres[:, None], points[None])
    labels = np.where(is_heard, -1, distances.argmin(axis=0))
    for cluster in range(k):
        expected = [
            i
            for i in np.argsort(distances[cluster], kind="stable")
            if labels[i] == cluster
        ][:count]
        assert (
            list(
                matches.point[
                    probe_table["cluster"].to_numpy()[matches.centre] == cluster
                ]
            )
            == expected
        )
