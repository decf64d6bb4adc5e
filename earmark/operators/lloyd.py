"""In-memory k-means for a bounded set of points that fits in one task.

Implements Lloyd, "Least squares quantization in PCM" (1982), initialized as in Arthur and Vassilvitskii,
"k-means++: the advantages of careful seeding" (2007), but in a fixed number of rounds. ``listener_models``
contains the distributed implementation of the same steps.
"""

from typing import NamedTuple

import numpy as np

from earmark.operators.geometry import Points, distance

# Each round samples an equal share of the initial centres.
INIT_ROUNDS = 4
# The odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class LloydStep(NamedTuple):
    """The result of assigning points to their nearest centres.

    ``owner`` and ``distance`` are each point's cluster label and distance to its centre.
    ``mass`` and ``sums`` are each cluster's total weight and weighted vector sum.
    """

    owner: np.ndarray
    distance: np.ndarray
    mass: np.ndarray
    sums: np.ndarray


def lloyd_step(points: Points, weights: np.ndarray, centres: np.ndarray) -> LloydStep:
    labels, (k, dim) = points.owners(centres), centres.shape
    flat_indices = (labels[:, None] * dim + np.arange(dim)).ravel()
    sums = np.bincount(
        flat_indices, (points.vectors * weights[:, None]).ravel(), k * dim
    ).reshape(k, dim)
    return LloydStep(
        labels,
        distance(points.vectors, centres[labels]),
        np.bincount(labels, weights, k),
        sums,
    )


def exponential_sampling_keys(
    vectors: np.ndarray, rates: np.ndarray, seed: int, round_idx: int
) -> np.ndarray:
    """Return exponentially distributed keys for weighted sampling without replacement.

    Taking the smallest keys samples points in proportion to ``rates``. Each key is derived from a hash of
    the rounded vector, so it does not depend on which task processes the point.
    """

    def mix_bits(bits: np.ndarray) -> np.ndarray:
        for multiplier in _HASH_MULTIPLIERS:
            bits = (bits ^ (bits >> 31)) * multiplier
        return bits

    salts = np.arange(vectors.shape[1], dtype=np.uint64) + np.uint64(
        (seed * INIT_ROUNDS + round_idx) % 2**40 << 20
    )
    hashes = mix_bits(
        (np.round(vectors, 6) + 0.0).view(np.uint64) ^ salts * _HASH_MULTIPLIERS[0]
    ).sum(axis=1)
    return -np.log(((hashes >> 12) + 0.5) / 2**52) / rates


def _init_centres(points: Points, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Sample up to ``k`` initial centres, first by weight, then by weighted squared distance to the nearest centre."""
    centres = points.vectors[:0]
    dists = np.ones(len(points))
    for round_idx in range(INIT_ROUNDS):
        sample_size = -(-k * (round_idx + 1) // INIT_ROUNDS) - len(centres)
        if sample_size:
            if round_idx:
                dists = distance(points.vectors, centres[points.owners(centres)])
            candidates = points.vectors[dists > 0]
            keys = exponential_sampling_keys(
                candidates, (weights * dists * dists)[dists > 0], seed, round_idx
            )
            centres = np.concatenate(
                [centres, candidates[np.argsort(keys, kind="stable")[:sample_size]]]
            )
    return centres


def fit(
    vectors: np.ndarray, weights: np.ndarray, k: int, seed: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit k-means and return the centres and total weights of ``k`` non-empty clusters.

    ``k`` is capped at the number of distinct vectors. One more iteration would reduce the error by a
    fraction of at most ``tolerance``. The result does not depend on the order of the points.
    """
    order = np.lexsort(vectors.T[::-1])
    run_starts = np.flatnonzero(
        np.r_[True, np.diff(vectors[order], axis=0).any(axis=1)]
    )
    points = Points(vectors[order[run_starts]])
    weights = np.add.reduceat(weights[order], run_starts)
    means = refine(points, weights, _init_centres(points, weights, k, seed), 1)[1]
    return converge(points, weights, means, tolerance)


def converge(
    points: Points, weights: np.ndarray, centres: np.ndarray, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Run Lloyd iterations on distinct, sorted ``points`` until convergence.

    Stops when no cluster is empty and the relative error reduction is at most ``tolerance``.
    """
    previous = None
    while True:
        step = lloyd_step(points, weights, centres)
        error = weights @ np.square(step.distance)
        if previous and not error < (1 - tolerance) * previous[0]:
            return previous[1:]
        previous = (error, centres, step.mass) if step.mass.all() else None
        centres = (
            step.sums / step.mass[:, None]
            if previous
            else _reseed_empty_clusters(points, weights, centres, step)
        )


def _reseed_empty_clusters(
    points: Points, weights: np.ndarray, centres: np.ndarray, step: LloydStep
) -> np.ndarray:
    """Update the centres to their cluster means and reseed the empty clusters.

    Each empty cluster moves to the farthest point of a donor cluster, using the highest-error donors first.
    """
    k = len(centres)
    non_empty = step.mass > 0
    new_centres = centres.copy()
    new_centres[non_empty] = step.sums[non_empty] / step.mass[non_empty, None]
    sizes = np.bincount(step.owner, minlength=k)
    errors = np.bincount(step.owner, weights * step.distance * step.distance, k)
    farthest = np.lexsort((step.distance, step.owner))[np.cumsum(sizes) - 1]
    splittable = np.flatnonzero((sizes > 1) & (errors > 0))
    donors = splittable[np.argsort(-errors[splittable], kind="stable")][
        : k - non_empty.sum()
    ]
    new_centres[np.flatnonzero(~non_empty)[: len(donors)]] = points.vectors[
        farthest[donors]
    ]
    # With too few donors, the remaining empty clusters keep their centres until the next iteration.
    # With no donors, every point already coincides with its centre, so the empty clusters are dropped.
    return new_centres if len(donors) else new_centres[non_empty]


def refine(
    points: Points, weights: np.ndarray, centres: np.ndarray, iterations: int
) -> tuple[np.ndarray, ...]:
    """Run up to ``iterations`` Lloyd iterations from ``centres``, dropping empty clusters.

    Returns the original indices, centres, point counts and total weights of the remaining clusters.
    """
    indices = np.arange(len(centres))
    for _ in range(iterations):
        step = lloyd_step(points, weights, centres)
        non_empty = step.mass > 0
        indices = indices[non_empty]
        previous_centres = centres
        centres = step.sums[non_empty] / step.mass[non_empty, None]
        if np.array_equal(centres, previous_centres):
            break
    return (
        indices,
        centres,
        np.bincount(step.owner, minlength=len(non_empty))[non_empty],
        step.mass[non_empty],
    )
