"""Find the runs (maximal repetitions) of a sequence using Lyndon arrays.

Phase one of Baier's suffix sorter ("Linear-time Suffix Sorting", 2016) groups positions by the
longest Lyndon word that starts there, so it gives the Lyndon array without finishing the sort. By
the runs theorem (Bannai et al., 2017), each run has such a word as its period under either the
alphabet's order or its reverse. Extending that *root* in both directions gives the run.
"""

from array import array
from collections import defaultdict

import numpy as np

from fleetloom.llm.arrays import lengths_to_offsets

_SYMBOLS_PER_CHUNK = 2**20


def compute_lyndon_groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's longest Lyndon word length, and a group id shared by equal words.

    ``ranks`` are symbols numbered from 0. A position's *context* starts as its own symbol. Groups
    of equal contexts are finalized in descending order, and each is appended to the pending
    contexts that end where it starts. Those move to a new group directly above their old one.
    """
    by_rank = np.argsort(ranks, stable=True)
    offsets = lengths_to_offsets(np.bincount(ranks))
    group_ids = array("i", ranks.astype(np.intc).tobytes())
    lengths = array("i", [1]) * len(ranks)
    start_by_end = array("i", range(-1, len(ranks)))
    num_groups = len(offsets) - 1
    subgroups = defaultdict(list)

    for rank in reversed(range(num_groups)):
        stack = [(rank, by_rank[offsets[rank] : offsets[rank + 1]].tolist())]
        while stack:
            group, members = stack[-1]
            if group in subgroups:
                # The earliest subgroup sorts highest, so process it first.
                stack += reversed(subgroups.pop(group))
                continue
            stack.pop()
            append_counts = defaultdict(int)
            for start in members:
                if group_ids[start] == group:
                    prev_start = start_by_end[start + lengths[start]] = start_by_end[
                        start
                    ]
                    if prev_start >= 0:
                        lengths[prev_start] += lengths[start]
                        append_counts[prev_start] += 1
            splits = defaultdict(list)
            for start, count in append_counts.items():
                splits[-count, group_ids[start]].append(start)
            for (_, old_group), positions in sorted(splits.items()):
                subgroups[old_group].append((num_groups, positions))
                for start in positions:
                    group_ids[start] = num_groups
                num_groups += 1
    return np.array(lengths, np.int64), np.array(group_ids, np.int64)


def find_maximal_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return a (start, length, period) row for each qualifying run, sorted by start, then period.

    A run must have at least ``min_length`` symbols and ``min_repeats`` (two or more) full periods.
    """
    # A unique sentinel at each end stops every extension.
    alphabet, ranks = np.unique(symbols, return_inverse=True)
    ranks = np.concatenate([[1], ranks + 2, [0]])
    runs = np.concatenate(
        [
            _runs_from_roots(order, min_repeats)
            for order in (ranks, len(alphabet) + 1 - ranks)
        ]
    )
    start, length, period = runs.T
    valid_idx = np.flatnonzero(length >= np.maximum(min_length, min_repeats * period))
    return runs[valid_idx[np.lexsort((period[valid_idx], start[valid_idx]))]] - [
        1,
        0,
        0,
    ]


def _runs_from_roots(ranks: np.ndarray, min_repeats: int) -> np.ndarray:
    """Extend each chain of equal Lyndon words once, starting from its first word."""
    period, group = compute_lyndon_groups(ranks)
    root = np.arange(1, len(ranks) - 1)
    root = root[root + period[root] < len(ranks)]
    is_repeated = group[root] == group[root + period[root]]
    continues_chain = np.zeros(len(ranks), bool)
    continues_chain[(root + period[root])[is_repeated]] = True
    # Three periods contain two consecutive full roots, but two periods may contain only one.
    root = root[~continues_chain[root] & (is_repeated | (min_repeats == 2))]
    period = period[root]
    right_lce = _longest_common_extension(ranks, root, root + period, 1)
    left_lce = _longest_common_extension(ranks, root - 1, root + period - 1, -1)
    return np.stack([root - left_lce, left_lce + period + right_lce, period], axis=1)


def _longest_common_extension(
    ranks: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive matching symbols from each pair of positions, using growing strides."""
    lengths, active, stride = (
        np.zeros(len(starts_a), np.int64),
        np.arange(len(starts_a)),
        1,
    )
    while len(active):
        offsets = direction * (lengths[active, None] + np.arange(stride))
        windows = [
            ranks.take(starts[active, None] + offsets, mode="clip")
            for starts in (starts_a, starts_b)
        ]
        mismatches = windows[0] != windows[1]
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
        stride = min(2 * stride, _SYMBOLS_PER_CHUNK // (len(active) + 1) + 1)
    return lengths
