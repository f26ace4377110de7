"""Tests for PCA whitening against exact rational arithmetic and NumPy."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from fleetloom.llm.queries import whitened_embeddings
from fleetloom.llm.whitening import (
    fit_whitening,
    to_fixed_point,
    identity_error,
    whiten,
)
from fleetloom.llm.whitening_files import load_whitening, save_whitening
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, table, with_colliding_columns


def make_vectors_df(spark, vectors, num_partitions: int = 3):
    return table(
        spark, enumerate(vectors), "vec_id long, embedding array<long>", num_partitions
    )


def make_correlated_vectors(
    count: int, dim: int, spread: float, offset: int = 0
) -> list[list[int]]:
    rng = np.random.default_rng(count)
    correlated = rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))
    return [[int(value * spread) + offset for value in row] for row in correlated]


def reference_covariance(vectors: list[list[int]]) -> np.ndarray:
    exact_matrix = np.array(vectors, object)
    centred = exact_matrix - exact_matrix.sum(axis=0) * Fraction(1, len(vectors))
    return (centred.T @ centred / len(vectors)).astype(float)


@pytest.mark.parametrize(
    ("spread", "offset"), [(9, 0), (9, -(10**18)), (1e12, 10**6), (1e17, 0)], ids=str
)
def test_covariance_is_exact_for_any_offset_scale_and_partitioning(
    spark, spread, offset
):
    vectors = make_correlated_vectors(1500, 5, spread, offset)
    for num_partitions in (1, 7):
        [model] = fit_whitening(
            make_vectors_df(spark, vectors, num_partitions)
        ).values()
        assert model.covariance.tolist() == reference_covariance(vectors).tolist()


@pytest.mark.parametrize("size", [10**8, 10**11])
def test_extreme_outlier_does_not_drop_or_distort_other_components(spark, size):
    inliers = make_correlated_vectors(400, 6, 9)
    # The last dimension duplicates the first, so one direction has zero variance.
    vectors = [[*row, row[0]] for row in [*inliers, [size * (n + 1) for n in range(6)]]]
    input_df = make_vectors_df(spark, vectors)
    models = fit_whitening(input_df)
    assert len(models[7].variances) == 6
    assert identity_error(whiten(input_df, models)) < 1e-5

    # Only the inliers contribute variance in the subspace orthogonal to the outlier.
    matrix = np.array(vectors, float)
    orthogonal_basis = np.linalg.svd(matrix[-1:])[2][1:]
    covariance = np.cov(orthogonal_basis @ matrix[:-1].T, bias=True) * 400 / 401
    assert models[7].variances[1:] == pytest.approx(
        np.linalg.eigvalsh(covariance)[:0:-1], rel=1e-6
    )


def test_reloaded_model_transforms_new_vectors_identically(spark, tmp_path):
    models = fit_whitening(
        make_vectors_df(spark, [*make_correlated_vectors(50, 4, 9, 10**18), [1, 2]])
    )
    save_whitening(spark, models, path := str(tmp_path / "whitening.json"))
    loaded = load_whitening(spark, path)
    new_vectors = np.array(make_correlated_vectors(9, 4, 9, 10**18))
    assert loaded[4].apply(new_vectors) == pytest.approx(
        models[4].apply(new_vectors), rel=1e-12
    )
    assert (
        loaded[4].deviations(new_vectors).tolist()
        == models[4].deviations(new_vectors).tolist()
    )
    assert loaded[2].apply(np.array([[3, 4]])).shape == (1, 0)
    with pytest.raises(FileExistsError):
        save_whitening(spark, {}, path)


@pytest.mark.parametrize("spread", [20, 1e11])
def test_whitened_rows_match_numpy_projection(spark, spread):
    vectors = make_correlated_vectors(300, 12, spread, 10**15)
    input_df = make_vectors_df(spark, vectors)
    models = fit_whitening(input_df, components=8)
    result_df = whiten(input_df, models)
    results = result_df.orderBy("vec_id").collect()

    scaled = 300 * np.array(vectors, object) - np.array(vectors, object).sum(axis=0)
    assert [int(row.deviation) for row in results] == (scaled**2).sum(axis=1).tolist()
    variances, eigenvectors = np.linalg.eigh(reference_covariance(vectors))
    expected = ((scaled / 300).astype(float) @ eigenvectors / np.sqrt(variances))[
        :, :-9:-1
    ]
    whitened = np.array([row.whitened for row in results])
    assert np.allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9
    )
    assert np.allclose(models[12].explained, variances[:-9:-1] / variances.sum())
    assert identity_error(result_df) < 1e-12


def test_identity_error_is_computed_from_input_rows(spark):
    vectors = make_correlated_vectors(200, 4, 50)
    models = fit_whitening(make_vectors_df(spark, vectors))
    doubled_df = make_vectors_df(
        spark, [[2 * value + 500 for value in row] for row in vectors]
    )
    assert identity_error(whiten(doubled_df, models)) == pytest.approx(3)


def test_drops_zero_variance_components_and_handles_tied_eigenvalues(spark):
    rank_deficient = [[a, b, a + b, 7] for a in (-1, 1) for b in (-1, 1)] * 2
    isotropic = [[-1, 0], [1, 0], [0, -1], [0, 1]]
    input_df = make_vectors_df(spark, [*rank_deficient, *isotropic, [5, 5, 5]])
    result_df = whiten(input_df, fit_whitening(input_df))
    assert [len(row.whitened) for row in result_df.orderBy("vec_id").collect()] == [
        2
    ] * 12 + [0]
    assert identity_error(result_df) < 1e-12


def test_handles_invalid_vectors_duplicates_column_collisions_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e300, 1.0],
    ]
    input_rows = [
        (None, [-0.3, 0.0]),
        (None, [-0.3, 0.0]),
        (1, [0.3, 0.0]),
        *zip(range(2, 9), invalid_vectors),
    ]
    float_df = with_colliding_columns(
        table(spark, input_rows, "vec_id long, embedding array<double>")
    )
    input_df = float_df.withColumns(
        {"deviation": to_fixed_point("embedding", 8), "whitened": float_df.size}
    )
    models = fit_whitening(input_df, "deviation")
    assert (models[2].centre.count, models[2].centre.sums.tolist()) == (3, [-4, 0])
    results = whiten(input_df, models, "deviation").orderBy("vec_id").collect()
    assert [row.deviation for row in results] == [
        25,
        25,
        100,
        *[None] * len(invalid_vectors),
    ]
    assert [row.whitened for row in results[2:]] == [
        [pytest.approx(2**0.5)],
        *[None] * len(invalid_vectors),
    ]
    assert {row[name] for row in results for name in COLLIDING_COLUMN_NAMES} == {"mine"}

    empty_df = make_vectors_df(spark, [])
    assert fit_whitening(empty_df) == {} and identity_error(whiten(empty_df, {})) == 0
    with pytest.raises(AnalysisException, match="DOUBLE"):
        fit_whitening(float_df)


def test_deviation_exceeding_38_digits_is_null(spark):
    input_df = make_vectors_df(spark, [[4 * 10**18], [-4 * 10**18], [0]])
    results = whiten(input_df, fit_whitening(input_df)).orderBy("vec_id").collect()
    assert [row.deviation for row in results] == [None, None, 0]
    assert results[0].whitened == [pytest.approx(1.5**0.5)]


def test_whitened_corpus_embeddings_have_identity_covariance(spark, sample_data):
    results = whitened_embeddings(spark, f"{sample_data}/sf0.01").collect()
    whitened = np.array([row.whitened for row in results])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(32), atol=1e-10)
