"""Euclidean distance and nearest-neighbour search over the vectors of one tile.

A matrix product computes all pairwise distances quickly but with rounding error, so it is only used as a
prefilter. Ambiguous cases are recomputed with ``distance``, which depends only on the two vectors. Equal
vectors therefore tie exactly, and results do not depend on how the data is partitioned into tiles.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Smaller distances are treated as zero: the mean of equal vectors can differ from them due to rounding.
DISTANCE_EPSILON = 1e-9

# Number of approximate distances computed per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 18
_PREFILTER_THRESHOLD = 512
# Above this count, centres are deduplicated first, as each duplicate would tie with its original.
_SMALL_CENTRE_COUNT = 64
# Use float64 once a point's norm reaches this value, as float32 would leave too many ambiguous candidates.
_OUTLIER_FACTOR = 100


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vector_column(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise Euclidean distance between two matrices, or between a matrix and one vector."""
    distances = np.sqrt(np.square(np.subtract(a, b, order="C")).sum(axis=-1))
    return np.where(distances < DISTANCE_EPSILON, 0.0, distances)


def ranks_within_runs(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in a sorted array."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def group_equal_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices that group equal vectors together, and the offsets of the group boundaries."""
    rows = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    order = np.argsort(rows, kind="stable")
    return order, np.flatnonzero(np.r_[True, rows[order[1:]] != rows[order[:-1]], True])


class Matches(NamedTuple):
    """Pairs of centre and point indices, sorted by centre, distance and point."""

    centre: np.ndarray
    point: np.ndarray
    distance: np.ndarray

    def take(self, selection: np.ndarray) -> "Matches":
        return Matches(*(values[selection] for values in self))

    def first(self, k: int) -> "Matches":
        """Return the ``k`` closest pairs for each centre."""
        return self.take(ranks_within_runs(self.centre) < k)

    def at(self, rank: int) -> "Matches":
        """Return the pair at zero-based ``rank`` for each centre, skipping centres with too few pairs."""
        return self.take(ranks_within_runs(self.centre) == rank)


NO_MATCHES = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


class Points:
    """Vectors preprocessed for repeated distance queries against different sets of centres."""

    def __init__(self, vectors: np.ndarray, precision: type = np.float32):
        self.vectors = vectors
        self._precision = precision

    def __len__(self) -> int:
        return len(self.vectors)

    @cached_property
    def _lifted(self) -> np.ndarray:
        sq_norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        precision = (
            self._precision
            if sq_norms.max(initial=0) < _OUTLIER_FACTOR**2
            else np.float64
        )
        augmented = np.ones((self.vectors.shape[1] + 2, len(self)), precision)
        augmented[:-2], augmented[-2] = self.vectors.T, sq_norms
        return augmented

    @cached_property
    def _largest(self) -> float:
        return float(self._lifted[-2].max(initial=0))

    def _lift(self, centres: np.ndarray) -> tuple[np.ndarray, np.floating]:
        """Augment the centres so that their product with the augmented points gives squared distances.

        Also returns an error margin greater than twice the rounding error of that product.
        """
        sq_norms = np.einsum("ij,ij->i", centres, centres)
        augmented = np.ones((len(centres), len(self._lifted)), self._lifted.dtype)
        augmented[:, :-2], augmented[:, -1] = -2 * centres, sq_norms
        margin = (
            3
            * (len(self._lifted) + 2)
            * np.finfo(augmented.dtype).eps
            * (1e-3 + self._largest + sq_norms.max())
        )
        return augmented, augmented.dtype.type(margin)

    def rough(self, centres: np.ndarray) -> tuple[np.ndarray, np.floating]:
        """Return approximate squared distances (centre, point) for a few centres, and their error margin."""
        augmented, margin = self._lift(centres)
        return augmented @ self._lifted, margin

    def screen(
        self, centres: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.floating]]:
        """Yield the results of ``rough`` for any number of centres, one chunk of points at a time."""
        augmented, margin = self._lift(centres)
        step = max(_CHUNK_SIZE // len(centres), 128)
        for start in range(0, len(self), step):
            chunk = slice(start, start + step)
            yield chunk, augmented @ self._lifted[:, chunk], margin

    def rough_least(self, models: np.ndarray) -> tuple[np.ndarray, np.floating]:
        """Return approximate squared distances (model, point) to the nearest centre, and their error margin.

        All models must have the same number of centres.
        """
        min_sq_dists = np.empty((len(models), len(self)), self._lifted.dtype)
        for chunk, sq_dists, margin in self.screen(np.concatenate(models)):
            min_sq_dists[:, chunk] = sq_dists.reshape(*models.shape[:2], -1).min(axis=1)
        return min_sq_dists, margin

    def around(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """Return the indices of all points within ``radius`` of the centre; may include some just outside it."""
        sq_dists, margin = self.rough(centre[None])
        return np.flatnonzero(~(sq_dists > radius**2 + margin))

    def owners(self, centres: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centre, breaking ties by lowest index."""
        if len(self) * len(centres) <= _PREFILTER_THRESHOLD:
            return distance(self.vectors[:, None], centres).argmin(axis=1)
        if len(centres) <= _SMALL_CENTRE_COUNT:
            return self._screened_owners(centres)
        order, offsets = group_equal_vectors(centres)
        unique_indices = np.sort(order[offsets[:-1]])
        return unique_indices[self._screened_owners(centres[unique_indices])]

    def _screened_owners(self, centres: np.ndarray) -> np.ndarray:
        augmented, margin = self._lift(centres)
        labels = np.empty(len(self), np.int64)
        step = max(_CHUNK_SIZE // len(centres), 64)
        for start in range(0, len(self), step):
            sq_dists = self._lifted[:, start : start + step].T @ augmented.T
            nearest = np.arange(len(sq_dists)), sq_dists.argmin(axis=1)
            labels[start : start + step], bound = nearest[1], sq_dists[nearest] + margin
            sq_dists[nearest] = np.inf
            (tied,) = np.nonzero(~(sq_dists.min(axis=1) > bound))
            if len(tied):
                sq_dists[nearest] = bound
                point, centre = np.nonzero(~(sq_dists[tied] > bound[tied, None]))
                best_pairs = _argmin_per_run(
                    point, distance(self.vectors[start + tied[point]], centres[centre])
                )
                labels[start + tied] = centre[best_pairs]
        return labels

    def memberships(self, models: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Assign points as ``owners`` does, for a stack of models with the same number of centres.

        Yields a slice and a boolean mask (model, centre, point) for each chunk of points.
        """
        for chunk, sq_dists, margin in self.screen(np.concatenate(models)):
            sq_dists = sq_dists.reshape(*models.shape[:2], -1)
            mask = ~(sq_dists > sq_dists.min(axis=1, keepdims=True) + margin)
            candidate_counts = mask.view(np.uint8).sum(
                axis=1, dtype=np.min_scalar_type(sq_dists.shape[1])
            )
            model, point = np.divmod(
                np.flatnonzero(candidate_counts > 1), sq_dists.shape[2]
            )
            tie, centre = np.nonzero(mask[model, :, point])
            best_pairs = _argmin_per_run(
                tie,
                distance(self.vectors[chunk][point[tie]], models[model[tie], centre]),
            )
            mask[model, :, point] = False
            mask[model, centre[best_pairs], point] = True
            yield chunk, mask

    def closest(
        self, centres: np.ndarray, k: int, radius: np.ndarray | float = np.inf
    ) -> Matches:
        """Return each centre's ``k`` nearest points within its ``radius``, breaking ties by lowest index."""
        radius = np.broadcast_to(radius, len(centres))
        chunk_matches = []
        # Points are bucketed round-robin. A bucket is scanned only if its minimum is within the bound, and
        # the k-th smallest bucket minimum is an upper bound on the k-th smallest distance.
        bucket_size = min(max(len(self) // (8 * k), 1), 16)
        num_buckets = -(-len(self) // bucket_size)
        step = min(max(_CHUNK_SIZE // len(self), 32), len(centres))
        padded = np.full((step, bucket_size * num_buckets), np.inf, self._lifted.dtype)
        for start in range(0, len(centres), step):
            augmented, margin = self._lift(centres[start : start + step])
            np.matmul(
                augmented, self._lifted, out=padded[: len(augmented), : len(self)]
            )
            sq_dists = padded[: len(augmented)].reshape(-1, bucket_size, num_buckets)
            minima = sq_dists.min(axis=1)
            bound = np.square(radius[start : start + step]) + margin
            if k < num_buckets:
                bound = np.minimum(
                    bound, np.partition(minima, k - 1, axis=1)[:, k - 1] + margin
                )
            centre, bucket = np.nonzero(~(minima > bound[:, None]))
            candidate, slot = np.nonzero(
                ~(sq_dists[centre, :, bucket] > bound[centre, None])
            )
            centre = start + centre[candidate]
            point = slot * num_buckets + bucket[candidate]
            centre = centre[point < len(self)]
            point = point[point < len(self)]
            pairs = Matches(
                centre, point, distance(centres[centre], self.vectors[point])
            )
            chunk_matches.append(
                pairs.take(np.lexsort((point, pairs.distance, centre))).first(k)
            )
        pairs = Matches(*map(np.concatenate, zip(*chunk_matches)))
        return pairs.take(pairs.distance <= radius[pairs.centre])


def _argmin_per_run(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the minimum value in each run of sorted ``group_ids``, breaking ties by lowest index."""
    return np.lexsort((values, group_ids))[ranks_within_runs(group_ids) == 0]
