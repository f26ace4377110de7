"""Candidate generation for cosine similarity search using locality-sensitive hashing (LSH)."""

from dataclasses import dataclass
from math import acos, ceil, log, pi, sqrt

import numpy as np

from fleetloom.llm.vectors import normalize_rows

# Safety margin that guards core membership against floating-point rounding.
_TOLERANCE = 1e-9
_ROWS_PER_BLOCK = 256


@dataclass(frozen=True)
class SimilaritySearch:
    """A search that finds each pair at cosine ``threshold`` with probability at least ``recall``."""

    threshold: float
    recall: float
    seed: int

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")

    @property
    def code_risk(self) -> float:
        """The portion of the false-negative budget allocated to confidence bounds."""
        return (1 - self.recall) / 100

    def dealings(self, num_planes: int) -> int:
        """Return how many LSH tables of ``num_planes`` hyperplanes are needed for the target recall."""
        collision_prob = (1 - acos(self.threshold) / pi) ** num_planes
        return (
            1
            if collision_prob == 1
            else ceil(log(1 - self.recall - self.code_risk, 1 - collision_prob))
        )

    def buckets(self, unit_vectors: np.ndarray, num_planes: int) -> np.ndarray:
        """Return each vector's bucket id per LSH table, packed from its random projection signs."""
        rng = np.random.default_rng([self.seed, 1])
        buckets = []
        for _ in range(self.dealings(num_planes)):
            sign_bits = (
                unit_vectors @ rng.normal(size=(unit_vectors.shape[1], num_planes)) > 0
            )
            buckets.append(sign_bits @ (1 << np.arange(num_planes)))
        return np.stack(buckets, axis=1).astype(np.int32)

    def within_cores(
        self, unit_vectors: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        """Return whether each vector is within half the threshold angle of each centroid.

        By the triangle inequality, any two vectors this close to one centroid meet the threshold.
        """
        return unit_vectors @ centroids.T >= sqrt((1 + self.threshold) / 2) + _TOLERANCE

    def core_centres(self, sample: np.ndarray, min_members: int) -> np.ndarray:
        """Return centroids of cores with at least ``min_members`` sampled vectors, densest first."""
        blocks = np.split(sample, range(_ROWS_PER_BLOCK, len(sample), _ROWS_PER_BLOCK))
        adjacency = np.concatenate(
            [block @ sample.T >= self.threshold for block in blocks]
        )
        is_available = np.ones(len(sample), bool)
        centroids = [sample[:0]]
        for row in np.argsort(-adjacency.sum(axis=1), stable=True):
            neighbours = adjacency[row] & is_available
            if is_available[row] and neighbours.sum() >= min_members:
                centroid = normalize_rows(
                    sample[neighbours].mean(axis=0, keepdims=True)
                )
                members = is_available & self.within_cores(sample, centroid)[:, 0]
                if members.sum() >= min_members:
                    centroids.append(centroid)
                    neighbours = members
                is_available &= ~neighbours
        return np.concatenate(centroids)
