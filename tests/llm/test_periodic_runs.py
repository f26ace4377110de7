"""Tests comparing periodic run detection with a brute-force reference. All texts are synthetic."""

from fractions import Fraction
from itertools import product
from random import Random

import numpy as np
import pytest

from fleetloom.llm.lyndon import compute_lyndon_groups, find_maximal_runs
from fleetloom.llm.periodic_runs import find_periodic_runs, most_repeated_run
from fleetloom.llm.queries import collapsed_loops
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    make_documents,
    prose,
    with_colliding_columns,
)


def find_runs_brute_force(
    words: list, min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Find runs by trying every period at every position, keeping each span's smallest period."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_length, min_repeats * period):
                    period_by_span.setdefault((start, end - start), period)
                start = end - period + 1
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse_runs(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def make_repetitive_words(rng: Random, depth: int = 2) -> list[str]:
    """Generate nested repetitions, some truncated, separated by random filler words."""
    words = []
    for _ in range(rng.randint(1, 3)):
        unit = rng.choices(["a", "b", "é", "a\xa0b", "A"], k=rng.randint(1, 9))
        if depth > 1 and rng.random() < 0.2:
            unit = make_repetitive_words(rng, depth - 1)[:40]
        words += (unit * 30)[: rng.randint(1, 4 * len(unit) + 26)]
        words += prose(rng, rng.randint(0, 3)).split()
    return words


def test_lyndon_lengths_and_groups_match_suffix_order():
    rng = Random(1)
    random_ranks = [rng.choices(range(rng.randint(1, 4)), k=60) for _ in range(300)]
    for ranks in [*map(list, product(range(3), repeat=6)), *random_ranks]:
        lengths, groups = compute_lyndon_groups(np.array(ranks))
        ends = [
            next(
                end
                for end in range(start + 1, len(ranks) + 1)
                if ranks[end:] < ranks[start:]
            )
            for start in range(len(ranks))
        ]
        assert (lengths + np.arange(len(ranks))).tolist() == ends
        words = [tuple(ranks[start:end]) for start, end in enumerate(ends)]
        assert len(set(zip(words, groups))) == len(set(words)) == len(set(groups))


@pytest.mark.parametrize("min_repeats", [2, 3])
def test_runs_match_brute_force_on_short_sequences_and_fibonacci_word(min_repeats):
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    for symbols in [[], [7], fibonacci, *product(range(2), repeat=11)]:
        runs = find_maximal_runs(np.array(symbols, int), 0, min_repeats)
        assert list(map(tuple, runs)) == find_runs_brute_force(symbols, 0, min_repeats)


@pytest.mark.parametrize(
    ("min_length", "min_repeats"), [(24, 3), (1, 2), (7, 2), (10, 5)]
)
def test_runs_and_collapsed_texts_match_brute_force(spark, min_length, min_repeats):
    rng = Random(min_length)
    word_lists = [make_repetitive_words(rng) for _ in range(300)]
    separators = [" ", " ", "\n\n", "\t", "\x0b\x0c", "\r\n"]
    texts = [
        rng.choice(separators) + "".join(w + rng.choice(separators) for w in word_list)
        for word_list in word_lists
    ]
    results = find_periodic_runs(
        make_documents(spark, enumerate(texts)), "text", min_length, min_repeats
    )
    results = (
        results.withColumn("best", most_repeated_run("runs"))
        .orderBy("doc_id")
        .collect()
    )
    assert sum(len(row.runs) > 1 for row in results) > 20
    for words, row in zip(word_lists, results, strict=True):
        runs = find_runs_brute_force(words, min_length, min_repeats)
        assert list(map(tuple, row.runs)) == runs
        assert row.collapsed.encode().split() == [
            word.encode() for word in reference_collapse_runs(words, runs)
        ]
        assert row.best == max(runs, key=lambda run: Fraction(*run[1:]), default=None)


def test_collapsing_preserves_whitespace_and_runs_do_not_span_documents(spark):
    repetitive_text = "Title\n\n" + "buy now " * 20 + "\n\nThe end.\n"
    docs_df = make_documents(
        spark,
        [(1, repetitive_text), (2, "ha " * 23), (3, "ha " * 23), (4, "ha " * 24)],
        1,
    )
    assert [
        row.collapsed for row in find_periodic_runs(docs_df).orderBy("doc_id").collect()
    ] == [
        "Title\n\nbuy now \n\nThe end.\n",
        "ha " * 23,
        "ha " * 23,
        "ha ",
    ]


def test_long_texts_and_periods_are_not_truncated(spark):
    passage = " ".join(f"w{number}" for number in range(50_000))
    docs_df = make_documents(
        spark, [(1, "x " * 400_000), (2, f"intro {passage} {passage} {passage} w0")]
    )
    results = find_periodic_runs(docs_df).orderBy("doc_id").collect()
    assert [row.runs for row in results] == [[(0, 400_000, 1)], [(1, 150_001, 50_000)]]
    assert [row.collapsed for row in results] == ["x ", f"intro {passage}"]


def test_handles_nulls_blanks_duplicates_column_collisions_and_empty_input(spark):
    input_rows = [(None, "a " * 30), (None, "a " * 30), (1, None), (2, ""), (3, " \n ")]
    docs_df = with_colliding_columns(make_documents(spark, input_rows)).selectExpr(
        "*", "1 AS runs", "2 AS collapsed"
    )
    results = find_periodic_runs(docs_df).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text) for row in results] == input_rows
    assert [(len(row.runs), row.collapsed) for row in results] == [
        *[(1, "a ")] * 2,
        *[(0, "")] * 2,
        (0, " \n "),
    ]
    assert {row[name] for row in results for name in COLLIDING_COLUMN_NAMES} == {"mine"}
    overwritten_df = find_periodic_runs(
        docs_df.selectExpr("text AS runs").filter("text LIKE 'a%'"), "runs"
    )
    assert overwritten_df.first().collapsed == "a "
    assert find_periodic_runs(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(docs_df, min_repeats=1)


def test_run_detection_is_evaluated_once_and_only_changes_texts_with_runs(
    spark, sample_data, capsys
):
    result_df = collapsed_loops(spark, f"{sample_data}/sf0.01")
    result_df.explain()
    assert capsys.readouterr().out.count("over_slices(") == 1
    docs_df = spark.read.parquet(f"{sample_data}/sf0.01/documents.parquet")
    joined_df = result_df.join(docs_df, "doc_id")
    flags = joined_df.selectExpr("collapsed != text", "size(runs) > 0").collect()
    assert len(flags) == docs_df.count() and all(
        is_changed == has_runs for is_changed, has_runs in flags
    )
