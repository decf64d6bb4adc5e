"""A spherical k-means index that assigns unit vectors to cells, fitted on a bounded sample.

A single set of centroids cannot keep cells small as the table grows, so the index uses residual quantization:
each level clusters the residuals of the previous levels, and a cell is identified by one centroid per level.
Four levels of 256 centroids give four billion cells.
"""

from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np

_CENTROIDS_PER_LEVEL = 256
_ITERATIONS = 10
_ROWS_PER_BATCH = 256
# Number of sampled vectors used to estimate recall and to detect large groups of near-duplicates.
_TRIALS = 2_048
_MIN_CLIQUE_SIZE = 16


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow at extreme magnitudes. Zero rows stay zero."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def spherical_kmeans(
    unit_vectors: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids. An empty cluster keeps its previous centroid."""
    centroids = unit_vectors[rng.permutation(len(unit_vectors))[:k]]
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
    return centroids


@dataclass(frozen=True)
class SphericalIndex:
    """A multi-probe index that assigns each vector to its ``probes`` closest cells.

    ``recall`` is the fraction of trial pairs that shared a cell. A vector with cosine similarity of at least
    ``clique_cosine`` to one of the ``anchors`` is within half the threshold angle of it, so it matches every
    other such vector for that anchor.
    """

    levels: list[np.ndarray]
    probes: int
    recall: float
    anchors: np.ndarray
    clique_cosine: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_cells: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "SphericalIndex":
        """Fit about ``num_cells`` cells, adding probes until pairs at exactly ``threshold`` reach ``recall``."""
        rng = np.random.default_rng(seed)
        depth = max(ceil(log(num_cells, _CENTROIDS_PER_LEVEL)), 1)
        # Centroids are biased towards their training vectors, so estimate recall on a held-out set.
        levels = []
        residuals = sample[len(sample) // 8 :]
        held_out = sample[: max(len(sample) // 8, 1)]
        for _ in range(depth):
            levels.append(
                spherical_kmeans(
                    normalize_rows(residuals), ceil(num_cells ** (1 / depth)), rng
                )
            )
            dots = residuals @ levels[-1].T
            residuals = (
                residuals
                - np.maximum(dots.max(axis=1, keepdims=True), 0)
                * levels[-1][dots.argmax(axis=1)]
            )

        queries = rng.choice(held_out, _TRIALS)
        neighbors = _rotate_vectors(queries, threshold, rng)
        probes = 1
        while (
            estimated_recall := _estimate_recall(levels, probes, queries, neighbors)
        ) < recall:
            probes += max(probes // 4, 1)
        clique_cosine = sqrt((1 + threshold) / 2) + 1e-9
        return cls(
            levels,
            probes,
            estimated_recall,
            _find_anchors(sample[:_TRIALS], clique_cosine),
            clique_cosine,
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        return _closest_cells(self.levels, self.probes, unit_vectors)

    def cliques(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based index of each unit vector's closest anchor, or 0 if none is close enough."""
        return np.column_stack(
            [np.full(len(vectors), self.clique_cosine), vectors @ self.anchors.T]
        ).argmax(axis=1)


def _closest_cells(
    levels: list[np.ndarray], probes: int, vectors: np.ndarray
) -> np.ndarray:
    """Find the cells with the lowest quantization error for each unit vector, by beam search over the levels."""
    if len(vectors) > _ROWS_PER_BATCH:
        batches = np.array_split(vectors, ceil(len(vectors) / _ROWS_PER_BATCH))
        return np.vstack([_closest_cells(levels, probes, batch) for batch in batches])
    rows = np.arange(len(vectors))[:, None]
    cells = np.zeros((len(vectors), 1), np.int64)
    residuals = vectors[:, None, :]
    for centroids in levels:
        dots = np.tensordot(residuals, centroids.T, 1)
        errors = (
            (residuals * residuals).sum(axis=2, keepdims=True) - dots * np.abs(dots)
        ).reshape(len(vectors), -1)
        best = np.argpartition(errors, min(probes, errors.shape[1]) - 1)[:, :probes]
        beam, centroid = np.divmod(best, len(centroids))
        cells = cells[rows, beam] * len(centroids) + centroid
        residuals = (
            residuals[rows, beam]
            - np.maximum(dots[rows, beam, centroid, None], 0) * centroids[centroid]
        )
    return cells


def _rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector by ``arccos(cosine)`` towards another, since real near-duplicates vary along the data."""
    targets = rng.permutation(unit_vectors) + 1e-3 * rng.standard_normal(
        unit_vectors.shape
    )
    orthogonal = normalize_rows(
        targets - (targets * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return normalize_rows(cosine * unit_vectors + sqrt(1 - cosine**2) * orthogonal)


def _estimate_recall(
    levels: list[np.ndarray], probes: int, left: np.ndarray, right: np.ndarray
) -> float:
    left_cells, right_cells = (
        _closest_cells(levels, probes, side) for side in (left, right)
    )
    return float(
        (left_cells[:, :, None] == right_cells[:, None, :]).any(axis=(1, 2)).mean()
    )


def _find_anchors(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the unit centroids of the dense clusters in ``sample`` with at least ``_MIN_CLIQUE_SIZE`` members."""
    is_close = sample @ sample.T >= min_cosine
    sums = np.empty((0, sample.shape[1]))
    while (
        cluster_mask := is_close[is_close.sum(axis=1).argmax()].copy()
    ).sum() >= _MIN_CLIQUE_SIZE:
        sums = np.vstack([sums, sample[cluster_mask].sum(axis=0)])
        is_close[:, cluster_mask] = False
    return normalize_rows(sums)
