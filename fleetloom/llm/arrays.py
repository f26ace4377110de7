"""NumPy helpers for ragged arrays: variable-length lists concatenated into one flat array."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_list(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(is_run_start(*columns))


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal rows."""
    return np.diff(run_starts(*columns), append=len(columns[0]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
