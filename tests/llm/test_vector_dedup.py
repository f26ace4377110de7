"""Tests for embedding deduplication against brute force, and for binary code error bounds."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from fleetloom.llm import vector_dedup
from fleetloom.llm.binary_codes import Codes, encode
from fleetloom.llm.queries import near_copy_embeddings
from fleetloom.llm.vector_buckets import SimilaritySearch
from fleetloom.llm.vector_dedup import (
    drop_near_duplicate_vectors,
    cluster_near_duplicate_vectors,
)
from fleetloom.llm.vectors import normalize_rows
from tests.llm.corpus import table, with_colliding_columns
from tests.support.landing import rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def random_unit_vectors(rng, count: int, dim: int = 64) -> np.ndarray:
    return normalize_rows(rng.normal(size=(count, dim)))


def rotate_to_cosines(rng, unit_vectors: np.ndarray, cosines) -> np.ndarray:
    """For each unit vector, return a random one with exactly the given cosine similarity."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_vector_cluster(
    rng, count: int, min_cosine: float, max_cosine: float
) -> np.ndarray:
    centre = np.repeat(random_unit_vectors(rng, 1), count, axis=0)
    return rotate_to_cosines(rng, centre, rng.uniform(min_cosine, max_cosine, count))


def encode_vectors(unit_vectors: np.ndarray, seed: int = 0) -> Codes:
    return Codes.of(pa.record_batch(encode(unit_vectors, seed)))


def reference_links(
    vectors: np.ndarray, labels: np.ndarray, threshold: float = 0.93
) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    ids = np.arange(len(vectors))
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    adjacency &= labels[:, None] == labels
    component_ids, previous_ids = ids, None
    while not np.array_equal(component_ids, previous_ids):
        previous_ids = component_ids
        component_ids = np.where(adjacency, component_ids, len(ids)).min(axis=1)
    return list(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, component_ids == ids)
    )


def make_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return table(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )


@pytest.mark.parametrize("length", [3, 64, 100])
def test_estimates_are_unbiased_over_rotations(length):
    rng = np.random.default_rng(length)
    cosines = [-0.5, 0.1, 0.7, 0.93, 1]
    vectors = np.eye(length)[[0] * len(cosines)]
    rotated = rotate_to_cosines(rng, vectors, cosines)
    estimates = [
        np.diag(encode_vectors(vectors, seed).estimates(encode_vectors(rotated, seed)))
        for seed in range(600)
    ]
    assert np.allclose(np.mean(estimates, axis=0), cosines, atol=0.012)


def test_bounds_limit_false_negatives_and_prune_most_unrelated_pairs():
    rng = np.random.default_rng(1)
    vectors = random_unit_vectors(rng, 3000)
    left = encode_vectors(vectors)
    right = encode_vectors(rotate_to_cosines(rng, vectors, 0.93))
    assert 0 < 1 - np.diag(left.may_reach(right, 0.93, risk=0.2)).mean() < 0.2
    is_candidate = left.may_reach(right, 0.93, risk=1e-6)
    assert np.diag(is_candidate).all() and is_candidate.sum() < 3000 + 200


@pytest.mark.parametrize("cuts", [1, 6, 16])
def test_lsh_meets_target_recall_for_any_bucket_count(cuts):
    rng = np.random.default_rng(cuts)
    search = SimilaritySearch(0.93, 0.99, seed=0)
    vectors = random_unit_vectors(rng, 20_000)
    collisions = search.buckets(vectors, cuts) == search.buckets(
        rotate_to_cosines(rng, vectors, 0.93), cuts
    )
    assert collisions.any(axis=1).mean() >= 0.985


@pytest.mark.parametrize("block_rows", [4096, 64])
def test_links_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    unrelated = random_unit_vectors(rng, 500)
    chain = [random_unit_vectors(rng, 1)]
    for _ in range(40):
        chain.append(rotate_to_cosines(rng, chain[-1], 0.95))
    borderline = rotate_to_cosines(
        rng, unrelated[:200], 0.93 + rng.uniform(-1e-9, 1e-9, 200)
    )
    tight_cluster = make_vector_cluster(rng, 400, 0.975, 1)
    loose_cluster = make_vector_cluster(rng, 200, 0.94, 0.99)
    unit_vectors = np.concatenate(
        [
            unrelated,
            borderline,
            *chain,
            tight_cluster,
            loose_cluster,
            tight_cluster[:30],
            unrelated[:9],
        ]
    )
    unit_vectors = rng.permutation(unit_vectors)
    vectors = unit_vectors * rng.choice([1e-3, 1, 50], (len(unit_vectors), 1))
    labels = rng.choice(3, len(unit_vectors), p=[0.9, 0.05, 0.05])
    input_df = make_embeddings_df(spark, vectors, labels)
    result_df = cluster_near_duplicate_vectors(
        input_df, label_column="label", block_rows=block_rows
    )
    assert rows(result_df) == reference_links(vectors, labels)


def test_tile_assignments_scale_linearly_with_skewed_cluster(spark):
    def measure_assignments_per_row(cluster_size: int, **options) -> float:
        rng = np.random.default_rng(3)
        captured_dfs = []
        assign_tiles = vector_dedup._seats
        vectors = np.concatenate(
            [
                make_vector_cluster(rng, cluster_size, 0.995, 1),
                random_unit_vectors(rng, 3000),
            ]
        )
        input_df = make_embeddings_df(spark, vectors[:3000], np.zeros(3000, int))
        with patch.object(
            vector_dedup,
            "_seats",
            lambda *args: captured_dfs.append(assign_tiles(*args)) or captured_dfs[0],
        ):
            result_df = cluster_near_duplicate_vectors(
                input_df, block_rows=64, recall=0.9, **options
            )
        assert rows(
            result_df.filter(f"vec_id < {cluster_size}")
            .drop("vec_id", "kept")
            .distinct()
        ) == [(cluster_size - 1, 0)]
        assert (
            captured_dfs[0].groupBy("tile").count().filter("count > 4 * 64").isEmpty()
        )
        return captured_dfs[0].count() / 3000

    assert measure_assignments_per_row(1000) < 1.5 * measure_assignments_per_row(2)


def test_handles_edge_case_vectors_null_keys_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    input_rows = [
        *[(1, [1.0, 0.0], 0)] * 2,
        (2, [1e-300, 1e-302], 0),
        (3, [1e300, -0.0], 0),
        (4, [1.0, 0.0], 1),
        *[(vec_id, [1.0, 0.0], None) for vec_id in (5, 6)],
        *[(vec_id, [1.0] * 3000 + [vec_id / 10], 0) for vec_id in (7, 8)],
        (None, [1.0, 0.0], 0),
        *[(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2, 10)],
    ]
    input_df = with_colliding_columns(table(spark, input_rows, SCHEMA)).selectExpr(
        "*", "1 AS family"
    )
    assert rows(cluster_near_duplicate_vectors(input_df, label_column="label")) == [
        (None, 0, None, True),
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        (3, 3, 1, False),
        *[(vec_id, 0, vec_id, True) for vec_id in (4, 5, 6)],
        (7, 1, 7, True),
        (8, 1, 7, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(10, 22)],
    ]
    assert (
        rows(cluster_near_duplicate_vectors(input_df.filter("vec_id < 7")), "n_links")
        == [(6,)] * 7
    )
    assert cluster_near_duplicate_vectors(table(spark, [], SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicate_vectors(input_df, threshold=0)


def test_dedup_keeps_lowest_id_per_component_and_preserves_columns(spark):
    expected_rows = [
        *[(1, [1.0, 0.0], 0)] * 2,
        (4, [1.0, 0.0], 1),
        (5, None, 0),
        (None, [1.0, 0.0], 0),
    ]
    # Vector 3 is linked to vector 1 only transitively, through vector 2.
    duplicate_rows = [(2, [1.0, 0.3], 0), (3, [1.0, 0.7], 0)]
    input_df = with_colliding_columns(
        table(spark, expected_rows + duplicate_rows, SCHEMA)
    )
    deduplicated_df = drop_near_duplicate_vectors(input_df, label_column="label")
    assert rows(deduplicated_df) == rows(
        with_colliding_columns(table(spark, expected_rows, SCHEMA))
    )


def test_corpus_embedding_clusters_match_brute_force(spark, sample_data):
    data_dir = f"{sample_data}/sf0.01"
    input_rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    vectors, labels = (
        np.array([row[name] for row in input_rows]) for name in ("embedding", "label")
    )
    assert rows(near_copy_embeddings(spark, data_dir)) == reference_links(
        vectors, labels
    )
