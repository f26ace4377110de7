"""Tests comparing the learned vector index with brute-force nearest-neighbour search."""

import numpy as np
import pytest

from fleetloom.llm.neighbours import VectorIndex, nearest_neighbours
from fleetloom.llm.queries import nearest_embeddings, read_table
from fleetloom.llm.router import partition_knn_graph, build_knn_graph
from tests.llm.corpus import table, with_colliding_columns
from tests.support.landing import rows

SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(6)
    centres = 6 * rng.standard_normal((32, 12))
    return (centres[np.arange(count) % 32] + rng.standard_normal((count, 12))).astype(
        np.float32
    )


def validate_and_compute_recall(results, vectors: np.ndarray) -> float:
    """Validate scores and ranking, then return recall@10. IDs are row indices into ``vectors``."""
    hits = []
    for query_id in {row.query_id for row in results}:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        ranked = sorted(
            (row.rank, row.score, row.vec_id)
            for row in results
            if row.query_id == query_id
        )
        ranks, scores, ids = map(list, zip(*ranked))
        assert ranks == list(range(1, 11)) and query_id not in ids
        assert ranked == sorted(ranked, key=lambda row: row[1:])
        assert scores == pytest.approx(distances[ids], rel=1e-12)
        distances[query_id] = np.inf
        hits += list(np.isin(np.argsort(distances, stable=True)[:10], ids))
    return np.mean(hits)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(2049)
    graph = build_knn_graph(points, 11)
    partition_ids = partition_knn_graph(points, graph, 4)
    assert set(np.bincount(partition_ids)) == {128, 129}
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.1


def test_clustered_vectors_need_few_probes_despite_skew(spark):
    points = make_clustered_vectors(4500)
    points[::3] = points[0]
    vectors_df = table(spark, enumerate(points.tolist()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    results = nearest_neighbours(
        vectors_df, queries_df, calibration_queries=90, cell_rows=200
    ).collect()
    assert len(results) == 1800 and validate_and_compute_recall(results, points) >= 0.9
    assert results[0].probes <= 8


def test_sample_corpus_meets_reported_recall(spark, sample_data):
    corpus_dir = f"{sample_data}/sf0.1"
    embeddings = rows(
        read_table(spark, corpus_dir, "embeddings"), "vec_id", "embedding"
    )
    results = nearest_embeddings(spark, corpus_dir).collect()
    assert (
        validate_and_compute_recall(
            results, np.array([vector for _, vector in embeddings])
        )
        >= results[0].recall
        >= 0.95
    )


def test_skips_invalid_vectors_and_handles_duplicates_and_large_values(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (1, [1.0, -2.0]),
        (3, [2.0**127, 0.0]),
    ]
    vectors_df = with_colliding_columns(
        table(
            spark,
            [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)],
            SCHEMA,
        )
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    assert rows(result_df, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 1, 2.0),
        (0, 2, 1, 2.0),
        (0, 3, 2, 2.0),
        (0, 4, 3, 2.0**127),
        (1, 1, 0, 2.0),
        (1, 2, 2, 4.0),
        (1, 3, 3, 2.0**127),
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    embeddings = [
        (0, [1.0]),
        (1, [4.0]),
        (100, [1.0, 1.0]),
        (101, [1.0, 3.0]),
        (7, [1.0, 1.0, 1.0]),
    ]
    vectors_df = table(spark, embeddings, SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 100 = 0"))
    assert rows(result_df, "query_id", "vec_id", "score") == [
        (0, 1, 3.0),
        (100, 101, 2.0),
    ]


def test_quadrupling_rows_at_most_doubles_rows_scanned_at_fixed_sample_size(spark):
    def measure_rows_scanned_per_query(count: int) -> float:
        rng = np.random.default_rng(3)
        centres = 20 * rng.standard_normal((count // 50, 12))
        noise = rng.standard_normal((count, 12))
        points = (centres[np.arange(count) % len(centres)] + noise).astype(np.float32)
        vectors_df = table(
            spark, enumerate(points.tolist()), "vec_id long, vector array<float>"
        )
        index = VectorIndex.build(
            vectors_df, count, 10, sample_size=2048, cell_rows=16_000
        )
        calibration = index.calibrate(vectors_df, 200, 10, 0.95)
        assert calibration.recall >= 0.9 and len(index.sizes) > count**0.5 / 2
        return calibration.rows_scanned

    assert measure_rows_scanned_per_query(80_000) <= 2 * measure_rows_scanned_per_query(
        20_000
    )


def test_ties_between_duplicates_break_by_smallest_id_excluding_query(spark):
    ids = [0] * 30 + [1] * 4 + list(range(2, 60))
    vectors_df = table(spark, [(vec_id, [1.0, 2.0]) for vec_id in ids], SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id IN (0, 59)"))
    neighbour_ids = [
        vec_id for *_, vec_id in rows(result_df, "query_id", "rank", "vec_id")
    ]
    assert neighbour_ids == [1, 1, 1, 1, 2, 3, 4, 5, 6, 7] + [0] * 10


def test_no_candidates_or_queries_returns_empty_result_with_same_schema(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(0, [1.0])], SCHEMA)
    result_dfs = [
        nearest_neighbours(*pair)
        for pair in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ]
    assert all(df.isEmpty() and df.dtypes == result_dfs[0].dtypes for df in result_dfs)
