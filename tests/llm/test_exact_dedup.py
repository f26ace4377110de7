"""Tests for exact deduplication against reference SQL and hand-written cases."""

from random import Random

import duckdb
import pytest

from fleetloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from fleetloom.llm.queries import (
    EXACT_DUPLICATE_GROUPS_SQL,
    exact_copy_groups,
    read_table,
)
from tests.llm.corpus import make_documents, with_colliding_columns
from tests.support.compare import describe_first_difference
from tests.support.landing import rows

EDGE_CASE_DOCS = [
    (1, "Same Text"),
    (2, "same text"),
    (2, "same text"),
    (None, "SAME TEXT"),
    (3, "École A"),
    (4, "école a"),
    (5, "École a"),
    (6, None),
    (7, ""),
    (None, "nameless"),
    (-(2**63), "x" * 2_000_000),
    (2**63 - 1, "X" * 2_000_000),
    (8, "x" * 2_000_000 + " "),
]


def run_reference_sql(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()


def test_sample_corpus_matches_reference_sql(spark, sample_data):
    corpus_dir = f"{sample_data}/sf0.01"
    expected = run_reference_sql(read_table(spark, corpus_dir, "documents"))
    assert (
        describe_first_difference(
            exact_copy_groups(spark, corpus_dir).toArrow(), expected
        )
        == ""
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 2), (7, 2), (10, 3)])
def test_result_is_independent_of_partitioning_and_fan_in(spark, partitions, fan_in):
    rng = Random(1)
    texts = ["hot" if n % 3 == 0 else f"Text {rng.randrange(300)}" for n in range(900)]
    docs = make_documents(spark, [*enumerate(texts, 10), *EDGE_CASE_DOCS], partitions)
    marked = mark_exact_duplicates(
        with_colliding_columns(docs), keep="largest", fan_in=fan_in, run_length=16
    )
    assert (
        describe_first_difference(
            marked.drop("text_key").toArrow(), run_reference_sql(docs)
        )
        == ""
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_colliding_columns(make_documents(spark, EDGE_CASE_DOCS))
    deduplicated = drop_exact_duplicates(docs, keep="largest")
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "kept") == [
        (n, "mine") for n in (None, 2, 4, 5, 7, 8, 2**63 - 1)
    ]
    assert rows(drop_exact_duplicates(docs), "doc_id") == [
        (n,) for n in (None, -(2**63), 1, 3, 4, 6, 8)
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr("fleetloom.llm.exact_dedup._DIGEST_BITS", 1)
    marked = mark_exact_duplicates(make_documents(spark, enumerate("abcdefabc")))
    assert rows(marked, "doc_id", "keep_id") == [(n, n % 6) for n in range(9)]


def test_empty_input_returns_empty_output(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
