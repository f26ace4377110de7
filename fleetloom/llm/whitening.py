"""PCA whitening for embeddings, with a covariance matrix that is exact until the final division.

Vectors are in fixed point, so all sums are integer sums, unaffected by partitioning or by a large
common offset. The first pass computes the mean. The second sums the squares of each centred
dimension and of each pairwise sum of dimensions, from which the polarisation identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

gives each covariance. Tasks pre-aggregate their rows, so only partial sums are shuffled, and the
driver holds one matrix per vector length.

Rounding that matrix to doubles loses precision in variances that are tiny relative to the largest,
which a single huge vector is enough to cause. Those variances are recomputed from the exact matrix.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    floor,
    forall,
    transform,
    when,
)

from fleetloom.llm.tasks import Batches, map_batches, prepare_session
from fleetloom.llm.vectors import to_list_array, matrices_by_length

# Below this magnitude, the difference between an entry and any mean still fits in 64 bits.
_ENTRY_LIMIT = 2**62
_LIMB_BITS = 62
_ROWS_PER_BLOCK = 1024
_EPSILON = np.finfo(float).eps
# One eigendecomposition keeps half the significant digits down to this fraction of the top variance.
_PRECISION_THRESHOLD = _EPSILON**0.5
_WHITENED_TYPE = pa.struct(
    {"whitened": pa.list_(pa.float64()), "deviation": pa.decimal128(38)}
)


@dataclass(frozen=True)
class CenteringStats:
    """The vector ``count`` and exact per-dimension ``sums`` used for mean centring."""

    count: int
    sums: np.ndarray

    @property
    def whole(self) -> np.ndarray:
        """The per-dimension mean, rounded to the nearest integer."""
        return ((2 * self.sums + self.count) // (2 * self.count)).astype(np.int64)

    @property
    def rest(self) -> np.ndarray:
        """The residual sums after subtracting ``whole`` from every vector."""
        return self.sums - self.count * self.whole.astype(object)


@dataclass(frozen=True)
class WhiteningModel:
    """The ``covariance`` matrix and leading principal ``axes`` (as columns) for one vector length."""

    centre: CenteringStats
    covariance: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / np.trace(self.covariance)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the vectors, project them onto the principal axes and scale to unit variance."""
        centre = self.centre
        centred = (vectors - centre.whole) - (centre.rest / centre.count).astype(float)
        return centred @ self.axes / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return squared distances from the mean, scaled by the squared count to be exact integers."""
        count = self.centre.count
        residual = self.centre.rest
        centred = vectors - self.centre.whole
        max_abs = _max_abs(centred)
        dtype = _select_int_dtype(len(residual) * max_abs * max(max_abs, count))
        centred = centred.astype(dtype)
        squares = (centred * centred).sum(axis=1)
        cross = centred @ residual.astype(dtype)
        return (
            count**2 * squares.astype(object)
            - 2 * count * cross.astype(object)
            + residual @ residual
        )


def to_fixed_point(vector: Column | str, scale: float) -> Column:
    """Multiply each entry by ``scale`` and round down. Non-finite or out-of-range entries become null."""

    def quantize(entry: Column) -> Column:
        value = entry.cast("double") * scale
        return when(F.abs(value) < _ENTRY_LIMIT, floor(value))

    return transform(vector, quantize)


def fit_whitening(
    df: DataFrame, vector_column: str = "embedding", components: int = 32
) -> dict[int, WhiteningModel]:
    """Fit one whitening model per vector length on vectors produced by ``to_fixed_point``.

    Uses the population covariance. Keeps the top ``components`` axes by variance, excluding those
    with zero variance, so a single vector yields no axes. Each axis is signed so that its
    largest-magnitude entry is positive. The basis is arbitrary where variances are tied.

    Vectors that are null, empty or contain a null are skipped. Duplicate rows are each counted,
    other columns are ignored, and empty input returns an empty mapping.
    """
    vectors = df.select(_valid_vector_or_null(vector_column).alias("vector"))
    centres = {
        length: CenteringStats(totals[0], totals[1:])
        for length, totals in _aggregate_exact_sums(vectors, _count_and_sums).items()
    }
    squares = (
        _aggregate_exact_sums(vectors, partial(_squared_pair_sums, centres))
        if centres
        else {}
    )
    return {
        length: _principal_axes(
            centre, _compute_scaled_covariance(centre, squares[length]), components
        )
        for length, centre in centres.items()
    }


def whiten(
    df: DataFrame,
    models: Mapping[int, WhiteningModel],
    vector_column: str = "embedding",
) -> DataFrame:
    """Add each vector's ``whitened`` coordinates, and its exact ``deviation`` as a decimal.

    The deviation is the sum over dimensions of (count * entry - sum) squared, or null if it exceeds
    38 digits. Both columns are null if the vector is null, empty, contains a null or has no model
    for its length. All rows are preserved, including duplicates, and empty input returns no rows.
    Existing columns are preserved unless they share a name with one of the two output columns.
    """
    prepare_session(df.sparkSession)

    def project(vectors: pa.Array) -> pa.Array:
        chunks = [pa.array([(None, None)], _WHITENED_TYPE)]
        positions = np.zeros(len(vectors), np.int64)
        for indices, matrix in matrices_by_length(vectors):
            if model := models.get(matrix.shape[1]):
                positions[indices] = sum(map(len, chunks)) + np.arange(len(indices))
                deviations = [
                    Decimal(x) if x < 10**38 else None for x in model.deviations(matrix)
                ]
                columns = [
                    to_list_array(model.apply(matrix)),
                    pa.array(deviations, pa.decimal128(38)),
                ]
                chunks.append(
                    pa.StructArray.from_arrays(columns, fields=_WHITENED_TYPE)
                )
        return pa.concat_arrays(chunks).take(positions)

    udf = arrow_udf(project, "whitened array<double>, deviation decimal(38, 0)")
    result = df.withColumn(
        "whitened", udf.asNondeterministic()(_valid_vector_or_null(vector_column))
    )
    return result.withColumns(
        {name: col("whitened")[name] for name in _WHITENED_TYPE.names}
    )


def identity_error(df: DataFrame, vector_column: str = "embedding") -> float:
    """Return the maximum absolute error between the covariance of ``whiten`` output and the identity.

    Each original vector length is measured separately. Returns 0 if there are no whitened rows.
    """

    def compute_moments(batches: Batches) -> Batches:
        totals = defaultdict(float)
        for batch in batches:
            for indices, matrix in matrices_by_length(batch["whitened"]):
                lengths = batch["length"].take(indices).to_numpy()
                for length in np.unique(lengths):
                    augmented = np.insert(matrix[lengths == length], 0, 1, axis=1)
                    totals[length] += augmented.T @ augmented
        for length, total in totals.items():
            yield _to_indexed_batch(length, total.ravel())

    whitened = df.select(array_size(vector_column).alias("length"), "whitened")
    partials = map_batches(
        whitened, compute_moments, "length long, place long, value double"
    )
    totals = (
        partials.groupBy("length", "place").agg(F.sum("value").alias("value")).toArrow()
    )
    lengths, _, values = (
        column.to_numpy() for column in totals.sort_by("place").columns
    )
    max_error = 0.0
    for length in np.unique(lengths):
        total = values[lengths == length]
        means = total.reshape(round(len(total) ** 0.5), -1) / total[0]
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        max_error = max(max_error, np.abs(covariance - np.eye(len(covariance))).max())
    return float(max_error)


def _valid_vector_or_null(vector_column: str) -> Column:
    vector = col(vector_column)
    max_entry = _ENTRY_LIMIT - 1
    # The bitwise operation rejects floats, which a cast would silently truncate to zeros.
    in_range = forall(
        vector, lambda entry: entry.bitwiseOR(0).between(-max_entry, max_entry)
    )
    return when(in_range, vector.cast("array<long>"))


def _aggregate_exact_sums(
    vectors: DataFrame, summarize: Callable[[np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """Apply ``summarize`` to each block of vectors and sum the integer results per vector length.

    Partial sums are shuffled as 62-bit limbs and added as decimals to prevent overflow.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        totals = defaultdict(int)
        for batch in batches:
            for _, matrix in matrices_by_length(batch["vector"]):
                for start in range(0, len(matrix), _ROWS_PER_BLOCK):
                    block = matrix[start : start + _ROWS_PER_BLOCK]
                    totals[matrix.shape[1]] += summarize(block).astype(object)
        for length, total in totals.items():
            for limb, digits in enumerate(_split_limbs(total)):
                yield _to_indexed_batch(length, digits).append_column(
                    "limb", np.full(len(digits), limb)
                )

    partials = map_batches(
        vectors, aggregate_partition, "length long, place long, value long, limb long"
    )
    sums = partials.groupBy("length", "place", "limb").agg(
        F.sum(partials.value.cast("decimal(38, 0)"))
    )
    totals = defaultdict(lambda: defaultdict(int))
    for length, index, limb, value in zip(*sums.toArrow().to_pydict().values()):
        totals[length][index] += int(value) << (limb * _LIMB_BITS)
    return {
        length: np.array([by_index[index] for index in sorted(by_index)], object)
        for length, by_index in totals.items()
    }


def _split_limbs(values: np.ndarray, bits: int = _LIMB_BITS) -> Iterator[np.ndarray]:
    while _max_abs(values) >> bits:
        yield (values % 2**bits).astype(np.int64)
        values = values >> bits
    yield values.astype(np.int64)


def _to_indexed_batch(length: int, values: np.ndarray) -> pa.RecordBatch:
    lengths = np.full(len(values), length, np.int64)
    indices = np.arange(len(values))
    return pa.record_batch({"length": lengths, "place": indices, "value": values})


def _count_and_sums(vectors: np.ndarray) -> np.ndarray:
    sums = vectors.astype(_select_int_dtype(len(vectors) * _max_abs(vectors))).sum(
        axis=0
    )
    return np.insert(sums, 0, len(vectors))


def _squared_pair_sums(
    centres: Mapping[int, CenteringStats], vectors: np.ndarray
) -> np.ndarray:
    """Return sums of squares for each dimension and each pairwise sum, as a flat upper triangle."""
    centred = vectors - centres[vectors.shape[1]].whole
    dimensions = centred.T.astype(
        _select_int_dtype(len(centred) * (2 * _max_abs(centred)) ** 2), order="C"
    )
    triangle = []
    for index, dimension in enumerate(dimensions):
        sums = dimensions[index:] + dimension
        sums[0] = dimension
        triangle.append(np.square(sums, out=sums).sum(axis=1))
    return np.concatenate(triangle)


def _compute_scaled_covariance(
    centre: CenteringStats, squares: np.ndarray
) -> np.ndarray:
    """Return the covariance matrix, scaled by twice the squared count so its entries are integers."""
    count, residual = centre.count, centre.rest
    i, j = np.triu_indices(len(residual))
    is_diagonal = i == j
    # Variances are scaled by the squared count. The residual term corrects for the rounded mean.
    variances = (
        count * squares
        - np.where(is_diagonal, residual[i], residual[i] + residual[j]) ** 2
    )
    diagonal = variances[is_diagonal]
    triangle = np.where(
        is_diagonal, 2 * variances, variances - diagonal[i] - diagonal[j]
    )
    scaled_cov = np.empty((len(residual), len(residual)), object)
    scaled_cov[i, j] = scaled_cov[j, i] = triangle
    return scaled_cov


def _principal_axes(
    centre: CenteringStats, scaled_cov: np.ndarray, components: int
) -> WhiteningModel:
    divisor = 2 * centre.count**2
    max_axes = min(components, centre.count - 1, len(scaled_cov))
    covariance = (scaled_cov / divisor).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    n_small = np.count_nonzero(variances < variances[-1] * _PRECISION_THRESHOLD)
    noise_floor = 0.0
    if len(scaled_cov) - n_small < max_axes:
        basis = axes[:, :n_small]
        variances[:n_small], rotation = np.linalg.eigh(
            basis.T @ _exact_matmul(scaled_cov, basis) / divisor
        )
        axes[:, :n_small] = basis @ rotation
        # Rounding error perturbs the subspace, so some of the larger variances leak into it.
        leakage = (_EPSILON * variances[-1]) ** 2 / variances[n_small]
        noise_floor = (
            100 * len(scaled_cov) * (leakage + _EPSILON * abs(variances[n_small - 1]))
        )
    selected = np.flatnonzero(variances > noise_floor)[::-1][:max_axes]
    axes = axes[:, selected]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(selected))])
    return WhiteningModel(centre, covariance, axes * signs, variances[selected])


def _exact_matmul(int_matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Compute ``int_matrix @ axes`` without cancellation, via limbs that multiply exactly as doubles."""
    bits = (53 - len(axes).bit_length()) // 2
    scale = 2**62
    axis_limbs = [
        limb.astype(float)
        for limb in _split_limbs(np.rint(axes * scale).astype(np.int64), bits)
    ]
    total = sum(
        (limb.astype(float) @ axis_limb).astype(np.int64).astype(object)
        << bits * (i + j)
        for i, limb in enumerate(_split_limbs(int_matrix, bits))
        for j, axis_limb in enumerate(axis_limbs)
    )
    return (total / scale).astype(float)


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max())


def _select_int_dtype(bound: int) -> type:
    """Return int64 if it can hold ``bound``, otherwise object for arbitrary-precision integers."""
    return np.int64 if bound < 2**63 else object
