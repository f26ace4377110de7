"""Cosine similarity estimation with 1-bit quantization (Gao and Long, "RaBitQ", 2024).

Each unit vector is randomly rotated, and its *code* stores the sign bits. Its *factor* is its
cosine similarity to the hypercube vertex those signs define. The vertex's inner product with any
other rotated vector, divided by the factor, is an unbiased estimate of the two vectors' cosine
similarity, with known tail bounds on the error. The other vector only needs low precision, so it is
quantized to 4-bit *levels* with stochastic rounding.
"""

from dataclasses import dataclass
from functools import lru_cache
from math import log, sqrt

import numpy as np
import pyarrow as pa

CODE_SCHEMA = "code binary, factor float, levels binary, step float"
CODE_COLUMNS = ["code", "factor", "levels", "step"]

# Vectors are zero-padded to a multiple of this, which keeps error bounds tight in low dimensions.
_WORD_BITS = 64
_LEVEL_MIDPOINT = 7.5


def encode(unit_vectors: np.ndarray, seed: int) -> dict[str, pa.Array]:
    """Quantize unit vectors to ``CODE_COLUMNS``, comparable only for equal dimension and seed."""
    rotation, dither = _random_rotation_and_offsets(unit_vectors.shape[1], seed)
    rotated = unit_vectors @ rotation
    step = np.abs(rotated).max(axis=1) / _LEVEL_MIDPOINT
    levels = np.clip(rotated / step[:, None] + _LEVEL_MIDPOINT + dither, 0, 15).astype(
        np.uint8
    )
    return {
        "code": _matrix_to_binary(np.packbits(rotated > 0, axis=1)),
        "factor": pa.array(
            np.abs(rotated).sum(axis=1) / sqrt(len(dither)), pa.float32()
        ),
        "levels": _matrix_to_binary(levels[:, ::2] << 4 | levels[:, 1::2]),
        "step": pa.array(step, pa.float32()),
    }


@dataclass(frozen=True)
class Codes:
    """Codes unpacked for matrix multiplication.

    ``corners`` holds the hypercube vertices and ``rough`` holds the dequantized 4-bit vectors.
    """

    corners: np.ndarray
    factors: np.ndarray
    rough: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Codes":
        """Unpack a non-empty batch of ``CODE_COLUMNS``."""
        signs = (
            np.unpackbits(_binary_to_matrix(batch["code"]), axis=1).astype(np.float32)
            * 2
            - 1
        )
        packed = _binary_to_matrix(batch["levels"])
        steps = batch["step"].to_numpy()
        levels = (
            np.stack([packed >> 4, packed & 15], axis=2)
            .reshape(signs.shape)
            .astype(np.float32)
        )
        dequantized = (levels - _LEVEL_MIDPOINT) * steps[:, None]
        return cls(
            signs / sqrt(signs.shape[1]), batch["factor"].to_numpy(), dequantized, steps
        )

    def __getitem__(self, rows: slice) -> "Codes":
        return Codes(
            self.corners[rows], self.factors[rows], self.rough[rows], self.steps[rows]
        )

    def estimates(self, others: "Codes") -> np.ndarray:
        """Estimate the pairwise cosine similarity between these vectors and ``others``."""
        return (self.corners / self.factors[:, None]) @ others.rough.T

    def margins(self, others: "Codes", cosine: float, risk: float) -> np.ndarray:
        """Return pairwise bounds on how far ``cosine`` may be underestimated.

        Each bound is exceeded with probability at most ``risk``. The binary quantization and
        rounding errors are both sub-Gaussian, so their variances add.
        """
        code_variance = (
            (1 - self.factors**2) * (1 - cosine**2) / (self.corners.shape[1] - 1)
        )
        std_devs = np.sqrt(np.add.outer(code_variance, others.steps**2 / 4))
        return std_devs * (sqrt(-2 * log(risk)) / self.factors[:, None])

    def may_reach(self, others: "Codes", threshold: float, risk: float) -> np.ndarray:
        """Return a mask of the candidate pairs that the error bound cannot prune.

        The margin at ``threshold`` is sufficient, since it only shrinks at higher similarities.
        """
        return self.estimates(others) >= threshold - self.margins(
            others, threshold, risk
        )


@lru_cache(maxsize=4)
def _random_rotation_and_offsets(
    length: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``length`` rows of a uniform random rotation, and per-coordinate dither."""
    rng = np.random.default_rng(seed)
    num_bits = -(-length // _WORD_BITS) * _WORD_BITS
    q, r = np.linalg.qr(rng.normal(size=(num_bits, length)))
    return (q * np.sign(np.diag(r))).T, rng.random(num_bits)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        pa.binary()
    )


def _binary_to_matrix(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )
