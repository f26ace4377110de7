"""Learn a vector space partitioning from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with few cut edges. A softmax classifier
then learns which partitions contain a point's neighbours, extending the partitioning to any vector.
A bounded sample supports a limited number of partitions, so large partitions are split further by
second-level routers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetloom.llm.arrays import lengths_to_offsets, positions_in_list
from fleetloom.llm.descent import minimize_adam

_GRAPH_DEGREE = 10
_SMOOTHING_STEPS = 12
_ROWS_PER_BLOCK = 256
# Scaled features are clipped to this magnitude so that extreme outliers cannot overflow sums.
_MAX_SCALED_DISTANCE = 1e3


@dataclass(frozen=True)
class Router:
    """A linear classifier over partitions, for vectors normalized by ``centre`` and ``scale``."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Router":
        """Learn ``2 ** depth`` partitions from the rows of ``sample``."""
        centre = np.median(sample, axis=0)
        deviations = np.abs(sample - centre).mean(axis=1)
        scale = (
            float(np.median(deviations[deviations > 0])) if deviations.any() else 1.0
        )
        features = _inputs(sample, centre, scale)
        neighbours = build_knn_graph(features, min(_GRAPH_DEGREE + 1, len(sample)))
        labels = partition_knn_graph(features, neighbours, depth)
        return cls(centre, scale, _fit_softmax(features, labels[neighbours], 2**depth))

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return self.weights.shape[1]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log of the predicted fraction of each vector's neighbours per partition."""
        logits = _inputs(vectors, self.centre, self.scale) @ self.weights
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class HierarchicalRouter:
    """A ``top`` router with an optional ``inner`` router to split each of its partitions."""

    top: Router
    inner: Sequence[Router | None]

    @property
    def firsts(self) -> np.ndarray:
        """The first leaf partition id of each top-level partition, followed by the leaf count."""
        return lengths_to_offsets(
            [router.partitions if router else 1 for router in self.inner]
        )

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf partition, choosing the most probable one at each level."""
        top_ids = self.top.scores(vectors).argmax(axis=1)
        partition_ids = self.firsts[top_ids]
        for top_id in np.unique(top_ids):
            if router := self.inner[top_id]:
                mask = top_ids == top_id
                partition_ids[mask] += router.scores(vectors[mask]).argmax(axis=1)
        return partition_ids

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Sum ``Router.scores`` across both levels, then set each vector's best score to 0."""
        top_scores = self.top.scores(vectors)
        scores = np.hstack(
            [
                top_scores[:, [top_id]] + (router.scores(vectors) if router else 0)
                for top_id, router in enumerate(self.inner)
            ]
        )
        scores[np.arange(len(vectors)), scores.argmax(axis=1)] = 0
        return scores


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each point's ``k`` nearest neighbours, including itself."""
    squared_norms = (points**2).sum(axis=1)
    blocks = []
    for start in range(0, len(points), _ROWS_PER_BLOCK):
        distances = (
            squared_norms - 2 * points[start : start + _ROWS_PER_BLOCK] @ points.T
        )
        blocks.append(np.argpartition(distances, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(blocks)


def partition_knn_graph(
    points: np.ndarray, neighbours: np.ndarray, depth: int
) -> np.ndarray:
    """Partition the graph by recursive spectral bisection; partition sizes differ by at most one.

    Values start as projections onto each partition's principal direction. Repeated averaging over
    neighbours approximates the Fiedler vector, so splitting at the median cuts few edges.
    """
    sources = np.repeat(np.arange(len(points)), neighbours.shape[1])
    sources, targets = np.append(sources, neighbours), np.append(neighbours, sources)
    labels = np.zeros(len(points), np.int64)
    for _ in range(depth):
        is_internal = labels[sources] == labels[targets]
        sources = sources[is_internal]
        targets = targets[is_internal]
        sizes = np.bincount(labels)
        degrees = np.bincount(sources, minlength=len(points))
        values = np.zeros(len(points))
        for label in np.flatnonzero(sizes):
            centred = points[labels == label] - points[labels == label].mean(axis=0)
            values[labels == label] = centred @ _principal_direction(centred)
        for _ in range(_SMOOTHING_STEPS):
            values = (values + np.bincount(sources, values[targets], len(points))) / (
                1 + degrees
            )
        order = np.lexsort((values, labels))
        labels[order] = 2 * labels[order] + (
            2 * positions_in_list(sizes) >= sizes[labels[order]]
        )
    return labels


def _principal_direction(centred: np.ndarray) -> np.ndarray:
    direction = np.random.default_rng(0).standard_normal(centred.shape[1], np.float32)
    for _ in range(10):
        direction = centred.T @ (centred @ direction)
        direction /= np.abs(direction).max() or 1
    return direction


def _fit_softmax(
    features: np.ndarray, neighbour_labels: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Fit softmax weights that predict the fraction of a point's neighbours in each partition."""
    targets = np.zeros((len(features), n_partitions), np.float32)
    np.add.at(
        targets,
        (np.arange(len(features))[:, None], neighbour_labels),
        1 / neighbour_labels.shape[1],
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        logits = features @ weights
        exp_logits = np.exp(np.maximum(logits - logits.max(axis=1, keepdims=True), -30))
        return (
            features.T @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
            + weights
        )

    initial_weights = np.zeros((features.shape[1], n_partitions), np.float32)
    return minimize_adam(compute_gradient, initial_weights, steps=80, rate=0.1)


def _inputs(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    scaled = np.clip(
        (vectors - centre) / scale, -_MAX_SCALED_DISTANCE, _MAX_SCALED_DISTANCE
    )
    return np.column_stack([scaled, np.ones(len(vectors))]).astype(np.float32)
