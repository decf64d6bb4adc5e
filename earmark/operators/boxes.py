"""Nearest-neighbour search in a large tile, using bounding boxes to prune distance computations."""

from functools import cached_property
from itertools import product

import numpy as np

from earmark.operators.geometry import (
    NO_MATCHES,
    DISTANCE_EPSILON,
    Matches,
    Points,
    ranks_within_runs,
)

_BOX_ROWS = 2_048
# With fewer points or centres than this, brute-force search is faster than building the index.
_MIN_POINTS = 8 * _BOX_ROWS
_MIN_CENTRES = 256
_GAPS_PER_BATCH = 1 << 21
_CENTRES_PER_BATCH = 128


class _Box(Points):
    """A bounding box of tile points. ``members`` holds ascending indices to preserve the tile's tie-breaking."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray):
        super().__init__(vectors[members])
        self.members = members
        self._low, self._high = (
            self.vectors.min(axis=0)[:, None],
            self.vectors.max(axis=0)[:, None],
        )

    def gaps(self, centre_columns: np.ndarray) -> np.ndarray:
        """Return a conservative lower bound on the distance from each centre (one per column) to any member."""
        offsets = (
            np.minimum(np.maximum(centre_columns, self._low), self._high)
            - centre_columns
        )
        return (
            np.sqrt(np.einsum("ij,ij->j", offsets, offsets)) * (1 - 1e-9)
            - DISTANCE_EPSILON
        )

    def may_match(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a mask that is False for centres guaranteed to have no member within their radius."""
        mask = np.empty(len(centres), bool)
        for start in range(0, len(centres), _CENTRES_PER_BATCH):
            batch = slice(start, start + _CENTRES_PER_BATCH)
            approx_sq_distances, tolerance = self.rough(centres[batch])
            mask[batch] = ~(
                approx_sq_distances.min(axis=1) > np.square(radius[batch]) + tolerance
            )
        return mask


class BoxedPoints(Points):
    """Points with a bounding-box index. ``closest`` searches only nearby boxes and matches brute-force results."""

    @cached_property
    def _boxes(self) -> list[_Box]:
        stack, boxes = [np.arange(len(self))], []
        while stack:
            members = stack.pop()
            if len(members) <= _BOX_ROWS:
                boxes.append(_Box(self.vectors, members))
                continue
            values = self.vectors[
                members,
                self.vectors[members[:: len(members) // 256]].var(axis=0).argmax(),
            ]
            # Split on the mean: unlike the median, it separates a feature's rare values from its dominant one.
            above = values > values.mean()
            stack += (
                [members[above], members[~above]]
                if 0 < above.mean() < 1
                else np.array_split(members, 2)
            )
        return boxes

    def closest(
        self, centres: np.ndarray, count: int, radius: np.ndarray | float = np.inf
    ) -> Matches:
        if len(self) < _MIN_POINTS or len(centres) < _MIN_CENTRES:
            return super().closest(centres, count, radius)
        radius = np.broadcast_to(radius, len(centres))
        step = max(_GAPS_PER_BATCH // len(self._boxes), 1)
        matches = []
        for start in range(0, len(centres), step):
            pairs = self._closest_in_boxes(
                centres[start : start + step], count, radius[start : start + step]
            )
            matches.append(pairs._replace(centre=start + pairs.centre))
        return Matches(*map(np.concatenate, zip(*matches)))

    def _closest_in_boxes(
        self, centres: np.ndarray, count: int, radius: np.ndarray
    ) -> Matches:
        """Search each centre's nearest box first, shrinking the radius as matches are found to prune the rest."""
        centre_columns = np.ascontiguousarray(centres.T)
        radius = radius.astype(float)
        lower_bounds = np.array([box.gaps(centre_columns) for box in self._boxes])
        nearest_box = lower_bounds.argmin(axis=0)
        best_distances = np.repeat(radius[:, None], count, axis=1)
        matches = [NO_MATCHES]
        for is_nearest, (box_idx, box) in product(
            (True, False), enumerate(self._boxes)
        ):
            active = np.flatnonzero(
                ((nearest_box == box_idx) == is_nearest)
                & (lower_bounds[box_idx] <= radius)
            )
            active = active[box.may_match(centres[active], radius[active])]
            if len(active):
                centre_idx, point_idx, distances = box.closest(
                    centres[active], count, radius[active]
                )
                matches.append(
                    Matches(active[centre_idx], box.members[point_idx], distances)
                )
                merged = np.hstack(
                    [best_distances[active], np.full((len(active), count), np.inf)]
                )
                merged[centre_idx, count + ranks_within_runs(centre_idx)] = distances
                best_distances[active] = np.sort(merged, axis=1)[:, :count]
                radius[active] = best_distances[active, -1]
        pairs = Matches(*map(np.concatenate, zip(*matches)))
        pairs = pairs.take(pairs.distance <= radius[pairs.centre])
        return pairs.take(
            np.lexsort((pairs.point, pairs.distance, pairs.centre))
        ).first(count)
