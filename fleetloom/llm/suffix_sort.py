"""Suffix sorting with mergesort and prefix-hash comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. Many short
lists are sorted at once, with each step vectorized across all of them. Since hashes can collide,
the result is verified against the raw bytes and the sort is retried with another base on failure.
Some long strings, such as Thue-Morse words, collide under every base, so the final fallback is to
sort the raw bytes.
"""

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetloom.llm.arrays import parent_indices, positions_in_list

_PAIRS_PER_CHECK = 2**15
_HASH_BASES = [
    8 * int(value) + 5 for value in np.random.default_rng(0).integers(2**61, size=3)
]


class _HashCollisionError(Exception):
    """Raised when a hash collision between substrings corrupts the sort order."""


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    depth: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort lists of suffixes of ``data`` by their first ``depth`` bytes.

    ``starts`` holds the concatenated lists of suffix offsets, and ``sizes`` the list lengths. Every
    suffix must be at least ``depth`` bytes long. Returns the indices that sort within each list,
    and each suffix's LCP length with its predecessor in that order.
    """
    for base in bases or _HASH_BASES:
        try:
            order = _mergesort(_RollingHash(data, base), starts, sizes, depth)
            return order, _compute_verified_lcp(data, starts[order], sizes, depth)
        except _HashCollisionError:
            continue
    if bases:
        raise RuntimeError("The hashes collided under every base given")
    prefixes = [data[start : start + depth].tobytes() for start in starts]
    order = np.array(
        [
            row
            for *_, row in sorted(
                zip(parent_indices(sizes), prefixes, range(len(prefixes)))
            )
        ]
    )
    return order, _compute_verified_lcp(data, starts[order], sizes, depth)


class _RollingHash:
    def __init__(self, data: np.ndarray, base: int):
        self._data = data
        self._powers = _powers(base, 1 << len(data).bit_length())
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[: len(data)], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def precedes(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether ``left`` sorts before ``right`` within ``depth`` bytes, per suffix pair."""
        is_less = ~self._agree(left, right, depth)
        left, right = left[is_less], right[is_less]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range((depth - 1).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), depth - 1)
            lcp = np.where(self._agree(left, right, candidate_lcp), candidate_lcp, lcp)
        is_less[is_less] = self._data[left + lcp] < self._data[right + lcp]
        return is_less

    def _agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        # Each hash is scaled by the power at its start offset, so cross-multiply to compare them.
        left_hash = self._prefixes[left + length] - self._prefixes[left]
        right_hash = self._prefixes[right + length] - self._prefixes[right]
        return left_hash * self._powers[right] == right_hash * self._powers[left]


def _mergesort(
    hasher: _RollingHash, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort bottom-up, merging each right-run suffix into the left run by binary search."""
    order = np.arange(len(starts))
    positions = positions_in_list(sizes)
    width = 1
    while width < sizes.max(initial=0):
        is_right = (positions & width) > 0
        right = np.flatnonzero(is_right)
        suffixes = starts[order]
        run_offsets = positions[right] % width
        high = right - run_offsets
        low, active = high - width, np.arange(len(right))
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = hasher.precedes(suffixes[right[active]], suffixes[middle], depth)
            high[active[is_less]], low[active[~is_less]] = (
                middle[is_less],
                middle[~is_less] + 1,
            )
            active = active[low[active] < high[active]]
        targets = low + run_offsets
        if np.any(np.diff(targets) <= 0):
            raise _HashCollisionError
        merged = np.full(len(order), -1)
        merged[targets] = order[right]
        merged[merged < 0] = order[~is_right]
        order, width = merged, 2 * width
    return order


def _compute_verified_lcp(
    data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the LCP array from raw bytes, raising if adjacent suffixes are out of order."""
    lcp = np.zeros(len(suffixes), np.int64)
    non_first_rows = np.flatnonzero(positions_in_list(sizes))
    for offset in range(0, len(non_first_rows), _PAIRS_PER_CHECK):
        rows = non_first_rows[offset : offset + _PAIRS_PER_CHECK]
        prefixes = sliding_window_view(data, depth)
        previous = suffixes[rows - 1]
        current = suffixes[rows]
        mismatch = np.argmax(prefixes[previous] != prefixes[current], axis=1)
        if np.any(data[previous + mismatch] > data[current + mismatch]):
            raise _HashCollisionError
        lcp[rows] = np.where(
            data[previous + mismatch] == data[current + mismatch], depth, mismatch
        )
    return lcp


@lru_cache(maxsize=3)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
