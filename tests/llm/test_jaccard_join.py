"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from fleetloom.llm import jaccard_join
from fleetloom.llm.jaccard_join import (
    SearchPlan,
    drop_near_duplicates,
    link_near_duplicates,
)
from fleetloom.llm.queries import near_copy_classes, read_table
from fleetloom.llm.shingles import (
    MINHASH_NUM_PERMUTATIONS,
    signatures,
    count_sketch_matches,
)
from tests.llm.corpus import make_documents, prose, with_colliding_columns
from tests.support.landing import rows

COLUMNS = ["doc_id", "class_id", "n_links"]


def brute_force_classes(docs):
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        } - {()}
    classes, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if (overlap := len(shingles_a & shingles_b)) and 5 * overlap >= 4 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if classes[a] is not classes[b]:
                classes |= dict.fromkeys(merged := classes[a] | classes[b], merged)
    return sorted(
        (doc_id, min(classes[doc_id]), link_counts[doc_id]) for doc_id in shingles
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def test_dense_clusters_chains_and_boilerplate_match_brute_force(spark):
    rng = Random(4)
    base_text = prose(rng, 120)
    boilerplate = prose(rng, 30)
    texts = [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(150)]
    texts += [f"{boilerplate} {prose(rng, 40)}" for _ in range(150)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-20:]]
    texts += [make_numbered_words(5 * n, 5 * n + 60) for n in range(12)]
    docs = list(zip(rng.sample(range(9999), len(texts)), texts))
    actual = link_near_duplicates(make_documents(spark, docs), bucket_size=24)
    assert rows(actual, *COLUMNS) == brute_force_classes(docs)


def test_large_cluster_includes_single_link_nodes_when_link_counting_is_disabled(spark):
    rng = Random(18)
    base_text = prose(rng, 400)
    core_texts = [apply_random_edits(rng, base_text, 3) for _ in range(120)]
    docs = list(
        enumerate(
            core_texts + [apply_random_edits(rng, text, 8) for text in core_texts[:30]]
        )
    )
    actual = link_near_duplicates(
        make_documents(spark, docs), bucket_size=10, count_links=False
    )
    expected = brute_force_classes(docs)
    assert sum(n_links == 1 for *_, n_links in expected) > 10
    assert rows(actual, "doc_id", "class_id") == [row[:2] for row in expected]


def test_dense_cluster_has_exact_link_counts_with_few_shingle_lookups(spark):
    rng, num_docs = Random(7), 3000
    base_text = prose(rng, 200)
    docs = make_documents(
        spark, enumerate(apply_random_edits(rng, base_text, 1) for _ in range(num_docs))
    )
    with patch.object(
        jaccard_join, "_with_shingles", wraps=jaccard_join._with_shingles
    ) as shingles_spy:
        actual = rows(link_near_duplicates(docs, bucket_size=64), *COLUMNS)
    assert actual == [(doc_id, 0, num_docs - 1) for doc_id in range(num_docs)]
    assert shingles_spy.call_args.args[0].count() < num_docs / 10


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = [
        make_numbered_words(100 * n, 100 * n + size)
        for n in range(300)
        for size in (54, 44 - n % 2)
    ]
    actual = rows(
        link_near_duplicates(make_documents(spark, enumerate(texts))), *COLUMNS
    )
    assert [n_links for *_, n_links in actual] == [1, 1, 0, 0] * 150


def test_handles_edge_case_documents(spark):
    long_text = prose(Random(5), 60_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  WORDS"),
        (4, "Two  WORDS"),
        (None, "two\twords"),
    ]
    docs += [
        (5, "two words more"),
        (6, long_text),
        (7, long_text + " end"),
        (8, long_text[: len(long_text) // 2]),
    ]
    docs_df = with_colliding_columns(make_documents(spark, docs))
    assert rows(link_near_duplicates(docs_df), *COLUMNS) == [
        (None, 4, 2),
        *[(n, n, 0) for n in (1, 2, 3)],
        *[(4, 4, 2)] * 2,
        (5, 5, 0),
        (6, 6, 1),
        (7, 6, 1),
        (8, 8, 0),
    ]
    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    assert rows(deduplicated, "doc_id") == [(n,) for n in (1, 2, 3, 4, 5, 6, 8)]


def test_empty_input_returns_empty_output(spark):
    assert link_near_duplicates(make_documents(spark, [])).isEmpty()


def test_sketch_match_counts_have_binomial_mean_and_variance():
    pairs = (
        [make_numbered_words(100 * n, 100 * n + size) for size in (54, 44)]
        for n in range(1500)
    )
    sketches = (signatures(5, pa.array(pair)).field("sketch") for pair in pairs)
    match_counts = np.array([count_sketch_matches(pair)[0, 1] for pair in sketches])
    assert match_counts.mean() == pytest.approx(
        0.8 * MINHASH_NUM_PERMUTATIONS, rel=0.01
    )
    assert match_counts.var() == pytest.approx(
        0.8 * 0.2 * MINHASH_NUM_PERMUTATIONS, rel=0.15
    )


def test_higher_recall_requires_more_runs():
    runs = [SearchPlan.reaching(recall, 0.8).runs for recall in (0.9, 0.999, 0.99999)]
    assert runs == sorted(set(runs))
    with pytest.raises(ValueError, match="too short"):
        SearchPlan.reaching(0.9999, 0.01)


def test_sample_corpus_matches_brute_force(spark, sample_data):
    corpus_dir = f"{sample_data}/sf0.01"
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    assert rows(near_copy_classes(spark, corpus_dir), *COLUMNS) == brute_force_classes(
        docs
    )
