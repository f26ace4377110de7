"""Conversions between Arrow list arrays and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]))


def matrices_by_length(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group lists by length and yield each group's indices and matrix. Skips null and empty lists."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        yield indices, to_matrix(vectors.take(indices))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. Inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
