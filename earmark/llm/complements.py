"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

The cost depends on the sequence capacity, not the corpus size: each pattern is repeated as often as the counts allow,
which exhausts or nearly exhausts one of its lengths. There are therefore only a few patterns per length.
"""

from collections import Counter
from itertools import product
from math import comb

import numpy as np

# Maps each piece length to the number of such pieces in one sequence.
Pattern = Counter[int]

_MAX_COMPLEMENT_PIECES = 3


def choose_patterns(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return (pattern, number of sequences) pairs that pack all ``counts[length]`` pieces of every length.

    The capacity is the last index of ``counts``. Triples and pairs fill the most gaps exactly, but they can exhaust
    short pieces needed to pack the remainder. Plans are therefore built with complements of up to three, two and one
    pieces, and the first plan with the fewest sequences is returned.
    """
    plans = (
        _plan_patterns(_Stock(counts, max_pieces))
        for max_pieces in range(_MAX_COMPLEMENT_PIECES, 0, -1)
    )
    return min(plans, key=lambda plan: sum(n_sequences for _, n_sequences in plan))


def _plan_patterns(pool: "_Stock") -> list[tuple[Pattern, int]]:
    """Select patterns that fill a sequence exactly, longest piece first, then pack the remainder by best fit.

    Pieces longer than half the capacity each need their own sequence anyway, so all of them are packed before
    shorter pieces are combined with each other.
    """
    capacity, plan = len(pool.counts) - 1, []
    for lower_bound, must_be_exact in product((capacity // 2, 0), (True, False)):
        for length in range(capacity, lower_bound, -1):
            while pool.counts[length]:
                pattern, gap = pool.fill_around(length)
                if gap and must_be_exact:
                    break
                plan.append((pattern, pool.consume(pattern)))
    return plan


class _Stock:
    """The pool of pieces still to be packed, indexed for finding complements of up to ``max_pieces`` pieces.

    ``sums[k][s]`` is the number of ordered k-tuples of available lengths that sum to s.
    """

    def __init__(self, counts: np.ndarray, max_pieces: int):
        self.counts, self.most = counts.copy(), max_pieces
        self.sums = [np.eye(1, len(counts), dtype=np.int64)[0]]
        for _ in range(self.most):
            self.sums.append(np.convolve(self.sums[-1], counts > 0)[: len(counts)])

    def fill_around(self, length: int) -> tuple[Pattern, int]:
        """Return a pattern containing ``length``, and its unused capacity.

        Best-fit pieces are added until the gap has an exact complement or no piece fits.
        """
        available = self.counts.copy()
        pattern = Counter()
        gap = len(self.counts) - 1
        copies = 1
        while True:
            pattern[length] += copies
            available[length] -= copies
            gap -= copies * length
            for n_pieces in range(self.most + 1):
                if (
                    complement := self._complement(gap, n_pieces, available)
                ) is not None:
                    return pattern + Counter(complement), 0
            candidates = np.flatnonzero(available[: gap + 1])
            if not len(candidates):
                return pattern, gap
            length = int(candidates[-1])
            copies = int(min(available[length], max(gap // length - self.most + 1, 1)))

    def consume(self, pattern: Pattern) -> int:
        """Apply ``pattern`` as often as the counts allow, removing its pieces. Return the number of sequences."""
        n_sequences = min(
            int(self.counts[length]) // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            self.counts[length] -= n_sequences * copies
            if not self.counts[length]:
                self._unindex(length)
        return n_sequences

    def _complement(
        self, gap: int, n_pieces: int, available: np.ndarray
    ) -> list[int] | None:
        """Find ``n_pieces`` available lengths that sum to ``gap``, or return None.

        The lengths are as balanced as possible, to save short pieces for small gaps.
        """
        if not self.sums[n_pieces][gap]:
            return None
        if n_pieces < 2:
            return [gap] * n_pieces if n_pieces == 0 or available[gap] else None
        candidates = np.arange(gap // n_pieces, 0, -1)
        for length in candidates[
            (available[candidates] > 0)
            & (self.sums[n_pieces - 1][gap - candidates] > 0)
        ]:
            available[length] -= 1
            rest = self._complement(int(gap - length), n_pieces - 1, available)
            available[length] += 1
            if rest is not None:
                return [int(length), *rest]
        return None

    def _unindex(self, length: int) -> None:
        """Remove ``length`` from ``sums`` by subtracting the tuples that contain it one, two or three times."""
        for size in range(1, self.most + 1):
            for copies in range(1, size + 1):
                self.sums[size][copies * length :] -= (
                    comb(size, copies) * self.sums[size - copies][: -copies * length]
                )
