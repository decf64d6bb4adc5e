"""Brute-force reference implementations of scaling, cluster assignment and pick selection, used to verify results."""

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np


def scaled(rows: list[dict], features: Sequence[str], method: str) -> np.ndarray:
    values = np.array([[row[name] for name in features] for row in rows], dtype=float)
    has_variance = np.ptp(values, axis=0) > 0
    if method == "raw":
        return values
    if method == "minmax":
        return np.where(
            has_variance,
            (values - values.min(axis=0))
            / np.where(has_variance, np.ptp(values, axis=0), 1),
            0.5,
        )
    centred = values - values.mean(axis=0) if method == "zscore" else values
    return np.where(
        has_variance, centred / np.where(has_variance, values.std(axis=0, ddof=1), 1), 0
    )


def vectors_by_id(
    rows: list[dict], features: Sequence[str], method: str = "zscore"
) -> dict[str, np.ndarray]:
    return dict(zip((row["id"] for row in rows), scaled(rows, features, method)))


def group_rows(
    rows: list[dict], key: str, order_by: str | None = None
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]) if order_by else rows:
        groups[row[key]].append(row)
    return dict(groups)


def count_entries(entries: list[dict]) -> dict[str, Counter]:
    return {
        user: Counter(row["id"] for row in rows)
        for user, rows in group_rows(entries, "user_id").items()
    }


def find_nearest_centres(points, centroids) -> tuple[np.ndarray, np.ndarray]:
    distances = np.linalg.norm(
        np.asarray(points)[:, None] - np.asarray(centroids)[None], axis=2
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def assert_converged(points, weights, centroids, target_k: int) -> np.ndarray:
    """Assert that another k-means iteration would reduce the cost by at most 1%, and return the cluster labels."""
    points, weights = np.asarray(points), np.broadcast_to(weights, len(points))
    labels, distances = find_nearest_centres(points, centroids)
    assert len(centroids) == min(target_k, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(len(centroids)))
    means = [
        np.average(points[labels == c], axis=0, weights=weights[labels == c])
        for c in range(len(centroids))
    ]
    assert (
        weights @ find_nearest_centres(points, means)[1] ** 2
        >= 0.99 * (weights @ distances**2) - 1e-12
    )
    return labels


def compute_expected_picks(
    tracks: list[tuple[str, np.ndarray]], heard_ids, centroids, n: int
) -> list[list[tuple[float, str]]]:
    """Return the ``n`` nearest unheard tracks assigned to each centroid, as (distance, id) pairs."""
    min_distances = [{} for _ in centroids]
    for (track_id, _), label, distance in zip(
        tracks, *find_nearest_centres([vector for _, vector in tracks], centroids)
    ):
        if track_id not in heard_ids:
            min_distances[label][track_id] = min(
                distance, min_distances[label].get(track_id, np.inf)
            )
    return [
        sorted(
            (float(distance), track_id) for track_id, distance in candidates.items()
        )[:n]
        for candidates in min_distances
    ]
