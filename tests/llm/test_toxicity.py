"""Tests for the toxicity model trained on document-level labels. The toxic words are synthetic."""

import math
import re
from random import Random

import numpy as np
import pytest

from fleetloom.llm import toxicity
from fleetloom.llm.queries import is_holdout, read_table, toxicity_scores
from fleetloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import make_documents, prose, table, with_colliding_columns
from tests.support.landing import rows

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["grumbix", "grumbixes", "grumbixed", "snarq"]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(12)

    def make_text(toxic: bool) -> str:
        return f" {rng.choice(TOXIC_WORDS) if toxic else 'kind'} ".join(
            prose(rng, 40) for _ in "abc"
        )

    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    docs = [(n, make_text(toxic)) for n, toxic in labels] + [
        (None, "snarq"),
        (400, None),
        (401, ""),
    ]
    labels += [(None, 1), (1, None), (0, 0), (400, 0), (401, 0), (999, 1)]
    return fit_toxicity(
        with_colliding_columns(make_documents(spark, docs)),
        table(spark, labels, LABEL_SCHEMA),
    )


def test_toxic_sentences_are_located_and_combined_by_noisy_or(spark, model):
    text = "Fine 😀 start. You “GRUMBIXING” grumbix!\nAll is well. What a snarq, snarq"
    [row] = score_toxicity(make_documents(spark, [(1, text)]), model).collect()
    assert [text[start:end] for start, end, _ in row.sentences] == [
        "You “GRUMBIXING” grumbix!",
        "What a snarq, snarq",
    ]
    p_first_nontoxic, p_second_nontoxic = (
        1 - sentence.score for sentence in row.sentences
    )
    assert 1 - row.score == pytest.approx(
        p_first_nontoxic * p_second_nontoxic, rel=0.02
    )


def test_scores_match_reference_noisy_or_over_sentences(spark, model):
    weights = dict(zip(model.cues.to_pylist(), model.weights))

    def compute_reference_score(text: str) -> float:
        p_nontoxic = 1 / (1 + math.exp(model.leak))
        for sentence in re.split(r"[.!?\n]", text.lower()):
            words = re.findall(r"[^\W_]+", sentence)
            prefixes = [
                word[:size]
                for word in words
                for size in range(3, min(len(word), 8) + 1)
            ]
            weight_sum = sum(
                weights.get(feature, 0)
                for feature in [*prefixes, *(f"{word}$" for word in words)]
            )
            p_nontoxic *= (1 + math.exp(-2)) / (1 + math.exp(weight_sum - 2))
        return 1 - p_nontoxic

    rng = Random(14)
    fragments = [
        *TOXIC_WORDS,
        "SNARQ",
        "snar",
        "un-grumbix",
        "!",
        "\n",
        *prose(rng, 60).split(),
    ]
    texts = [" ".join(rng.choices(fragments, k=size)) for size in range(120)]
    scored = rows(
        score_toxicity(make_documents(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    assert [score for _, score in scored] == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_distributed_gradients_converge_to_reference_loss_minimum(spark):
    rng, examples = Random(15), []
    for _ in range(300):
        bag = sorted(
            (rng.randrange(3), rng.randrange(5)) for _ in range(rng.randrange(4))
        )
        p_toxic = max([0.05, *((0.9, 0.6, 0.3, 0, 0)[feature] for _, feature in bag)])
        examples.append((rng.random() < p_toxic, bag))

    def compute_reference_loss(params: np.ndarray) -> float:
        *weights, leak = params
        loss = sum(weights) + math.log(1 + math.exp(leak))
        for toxic, bag in examples:
            p_nontoxic = 1 / (1 + math.exp(leak))
            for sentence in range(3):
                weight_sum = sum(
                    weights[feature]
                    for sentence_id, feature in bag
                    if sentence_id == sentence
                )
                p_nontoxic *= (1 + math.exp(-2)) / (1 + math.exp(weight_sum - 2))
            loss -= math.log(1 - p_nontoxic if toxic else p_nontoxic)
        return loss

    bags_df = table(
        spark, examples, "toxic boolean, bag array<struct<sentence: int, cue: int>>"
    )
    fitted = np.append(*toxicity._fit_noisy_or(bags_df, n_cues=5, sparsity=1.0))
    perturbed = [fitted + step for step in np.vstack([np.eye(6), -np.eye(6)]) / 20]
    assert compute_reference_loss(fitted) < min(
        compute_reference_loss(candidate)
        for candidate in perturbed
        if min(candidate[:-1]) >= 0
    )


def test_scores_and_filters_edge_case_documents(spark, model):
    long_text = prose(Random(13), 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "?!\n"),
        (None, long_text),
        (4, f"{long_text} snarq snarq"),
    ] * 2
    docs_df = with_colliding_columns(make_documents(spark, docs))
    scored = score_toxicity(docs_df, model).select("doc_id", "score").collect()
    assert len(scored) == 10 and len(set(scored)) == 5
    assert all(
        0 < score <= 1 and (score >= 0.5) == (doc_id == 4) for doc_id, score in scored
    )
    assert rows(drop_toxic(docs_df, model)) == rows(
        docs_df.filter("doc_id IS DISTINCT FROM 4")
    )


def test_model_trained_on_empty_data_drops_no_documents(spark):
    empty_df = make_documents(spark, [])
    model = fit_toxicity(empty_df, table(spark, [], LABEL_SCHEMA))
    assert (
        drop_toxic(make_documents(spark, [(1, "snarq"), (2, None)], 2), model).count()
        == 2
    )
    assert score_toxicity(empty_df, model).isEmpty()


def test_sample_corpus_holdout_meets_precision_and_recall_thresholds(
    spark, sample_data
):
    corpus_dir = f"{sample_data}/sf0.1"
    predictions_df = toxicity_scores(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    precision, recall = (
        predictions_df.filter("held_out")
        .selectExpr(
            "avg(IF(predicted = 1, toxic, NULL))", "avg(IF(toxic = 1, predicted, NULL))"
        )
        .first()
    )
    assert precision > 0.9 and recall > 0.85


def test_holdout_labels_do_not_leak_into_training(spark, sample_data, tmp_path):
    corpus_dir = f"{sample_data}/sf0.001"
    labels_df = read_table(spark, corpus_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_holdout().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, corpus_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(toxicity_scores(spark, str(tmp_path))) == rows(
        toxicity_scores(spark, corpus_dir)
    )
