"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

A sentence's probability is a logistic function of its features (*cues*): its words and their stems.
Sentences are combined with a noisy-OR, so the weights can be learned from document-level labels and
then used to locate toxic sentences. Weights are sparse and non-negative, and a sentence without
features contributes nothing, so benign padding cannot mask toxic content. Weak features do
accumulate, however, so a text with very many sentences that each contain one can reach the threshold.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, xxhash64

from fleetloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    sigmoid,
)
from fleetloom.llm.descent import minimize_rprop
from fleetloom.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    slice_batches,
    sanitize_text,
)
from fleetloom.llm.words import Words
from fleetloom.session import materialize, materialize_with_totals

STEM_LENGTHS = range(3, 9)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+[.!?\s]*|[.!?\s]+")
_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
)

# Baseline log odds of a sentence, before its feature weights are added.
_SENTENCE_BIAS = -2.0
# Feature selection thresholds: toxic document frequency, and toxic-to-clean relative frequency ratio.
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 3
_TRAINING_SLICE_BYTES = 2**20
_TRAINING_STEPS = 40
_FEATURES_PER_TASK = 250_000


@dataclass(frozen=True)
class ToxicityModel:
    """Features (``cues``), their ``weights``, and the log odds (``leak``) that a text with none is toxic."""

    cues: pa.Array
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        """Return each text's score and its sentences that score at least ``sentence_threshold``."""
        parsed = _SentenceBatch(texts)
        word_features = parsed.cues_by_word(self.cues)
        word_weights = np.bincount(
            word_features.value_parent_indices(),
            self.weights[word_features.values],
            len(word_features),
        )
        sentence_weights = np.bincount(
            parsed.sentence_of_word, word_weights[parsed.words.codes], len(parsed.text)
        )
        hazard = _hazard(sentence_weights)
        total_hazard = np.bincount(parsed.text, hazard, len(texts)) + np.logaddexp(
            0, self.leak
        )
        scores = -np.expm1(-hazard)
        is_toxic = scores >= sentence_threshold
        toxic_spans = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(parsed.text[is_toxic], minlength=len(texts))
            ),
            pa.StructArray.from_arrays(
                [parsed.start[is_toxic], parsed.end[is_toxic], scores[is_toxic]],
                ["start", "end", "score"],
            ),
        )
        return pa.StructArray.from_arrays(
            [-np.expm1(-total_hazard), toxic_spans], ["score", "sentences"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_labels: int = 40_000,
    sparsity: float = 1.0,
) -> ToxicityModel:
    """Fit a model on up to ``max_labels`` ids sampled from ``labels``, where ``toxic`` is 0 or 1.

    Spark selects the discriminative features and converts each text to a bag of them. Training
    examples stay on the executors, which return only summed gradients. ``sparsity`` is the L1
    penalty that suppresses spurious features. Null ids and labels are ignored, identical texts are
    deduplicated, and conflicting labels resolve to toxic. Without toxic examples, all texts score low.
    """
    sampled_labels = (
        labels.select(col(id_column).alias("doc_id"), col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    examples, class_counts = materialize_with_totals(
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy(sanitize_text("text").alias("text"))
        .agg((F.max("toxic") > 0).alias("toxic")),
        toxic="count_if(toxic)",
        clean="count_if(NOT toxic)",
    )
    features = _select_features(examples, class_counts["toxic"], class_counts["clean"])
    bag = map_texts(
        docs.sparkSession,
        "text",
        partial(_build_feature_bags, features),
        "array<struct<sentence: int, cue: int>>",
    )
    bags, bag_totals = materialize_with_totals(
        examples.select("toxic", bag.alias("bag")), cues="sum(size(bag))"
    )
    # Every training step scans all bags, so coalesce to avoid the overhead of nearly empty tasks.
    bags = materialize(
        bags.coalesce(1 + (bag_totals["cues"] or 0) // _FEATURES_PER_TASK)
    )
    weights, leak = _fit_noisy_or(bags, len(features), sparsity)
    return ToxicityModel(features.filter(weights > 0), weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    sentence_threshold: float = 0.25,
) -> DataFrame:
    """Add each text's ``score`` from 0 to 1 and its toxic ``sentences`` (start, end, score).

    Offsets are in code points, with an exclusive end. Null and empty texts get the model's base
    rate, and long texts are not truncated. Scores depend only on the text, so duplicate rows and
    null ids need no special handling. Empty input yields empty output, and existing columns with
    the same names are overwritten.
    """
    scored_df = docs.withColumn(
        "score", _predict_toxicity(docs, model, text_column, sentence_threshold)
    )
    return scored_df.withColumns(
        {name: col("score")[name] for name in ("score", "sentences")}
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, with columns unchanged.

    Empty input yields empty output.
    """
    return docs.filter(
        _predict_toxicity(docs, model, text_column, np.inf)["score"] < threshold
    )


class _SentenceBatch:
    """Sentences from a batch of texts, each with its ``text`` index, ``start``, ``end`` and ``words``."""

    def __init__(self, texts: pa.Array):
        sentences_by_text = [
            _SENTENCE_PATTERN.findall(text) for text in texts.to_pylist()
        ]
        counts = np.array([len(sentences) for sentences in sentences_by_text])
        all_sentences = pa.array(
            list(chain.from_iterable(sentences_by_text)), pa.string()
        )
        offsets = lengths_to_offsets(pc.utf8_length(all_sentences).to_numpy())
        self.text = parent_indices(counts)
        self.start = offsets[:-1] - offsets[lengths_to_offsets(counts)][self.text]
        self.end = (
            self.start
            + pc.utf8_length(pc.utf8_rtrim_whitespace(all_sentences)).to_numpy()
        )
        self.words = Words.of(pc.ascii_split_whitespace(all_sentences))
        self.sentence_of_word = parent_indices(np.diff(self.words.offsets))
        self._word_of_cue, self.cues = _extract_features(self.words.distinct)

    def cues_by_word(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the ``vocabulary`` indices of each distinct word's features."""
        feature_idx = pc.index_in(self.cues, vocabulary).fill_null(-1).to_numpy()
        word_idx = self._word_of_cue[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        counts = np.bincount(word_idx, minlength=len(self.words.distinct))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), feature_idx[np.argsort(word_idx, stable=True)]
        )

    def occurrences(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature indices of every ``vocabulary`` match, in text order."""
        matches = self.cues_by_word(vocabulary).take(self.words.codes)
        return (
            self.sentence_of_word[matches.value_parent_indices()],
            matches.flatten().to_numpy(),
        )


def _extract_features(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return aligned word indices and features: each alphanumeric token plus '$', and its stems."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    token_to_word = token_lists.value_parent_indices().to_numpy()
    tokens = token_lists.flatten()
    lengths = pc.utf8_length(tokens).to_numpy()
    word_idx = [token_to_word[lengths > 0]]
    features = [pc.binary_join_element_wise(tokens.filter(lengths > 0), "$", "")]
    for length in STEM_LENGTHS:
        word_idx.append(token_to_word[lengths >= length])
        features.append(
            pc.utf8_slice_codeunits(tokens.filter(lengths >= length), 0, length)
        )
    return np.concatenate(word_idx), pa.concat_arrays(features)


def _count_features(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _TRAINING_SLICE_BYTES):
        parsed = _SentenceBatch(batch["text"])
        features = parsed.cues.unique()
        sentence_idx, feature_idx = parsed.occurrences(features)
        pair_keys = np.sort(parsed.text[sentence_idx] * len(features) + feature_idx)
        text_idx, feature_idx = np.divmod(
            pair_keys[is_run_start(pair_keys)], max(len(features), 1)
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        counts = [
            np.bincount(feature_idx[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([features, *counts], ["cue", "toxic", "clean"])


def _select_features(examples: DataFrame, n_toxic: int, n_clean: int) -> pa.Array:
    """Select features that are substantially more frequent in toxic examples than in clean ones."""
    toxic, clean = col("toxic"), col("clean")
    candidates = materialize(
        map_batches(examples, _count_features, "cue string, toxic long, clean long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (toxic >= _MIN_TOXIC_TEXTS)
            & (toxic * n_clean >= _MIN_LIFT * clean * n_toxic)
        )
    )
    # Drop stems that match no more toxic texts than a longer feature; they can only add false positives.
    exploded_df = candidates.select(
        "*", explode(lit(list(STEM_LENGTHS))).alias("length")
    )
    redundant_stems = exploded_df.filter("length < length(cue)").selectExpr(
        "left(cue, length) AS cue", "toxic"
    )
    features = (
        candidates.join(redundant_stems, ["cue", "toxic"], "left_anti")
        .select("cue")
        .toArrow()["cue"]
    )
    return features.combine_chunks().cast(pa.string()).sort()


def _build_feature_bags(cues: pa.Array, texts: pa.Array) -> pa.ListArray:
    parsed = _SentenceBatch(texts)
    sentence_idx, feature_idx = parsed.occurrences(cues)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(
            np.bincount(parsed.text[sentence_idx], minlength=len(texts))
        ),
        pa.StructArray.from_arrays(
            [sentence_idx.astype(np.int32), feature_idx], ["sentence", "cue"]
        ),
    )


def _hazard(sentence_weights: np.ndarray) -> np.ndarray:
    """Return -log P(non-toxic) for each sentence. These terms are additive under noisy-OR."""
    return np.logaddexp(0, _SENTENCE_BIAS + sentence_weights) - np.logaddexp(
        0, _SENTENCE_BIAS
    )


def _fit_noisy_or(
    bags: DataFrame, n_cues: int, sparsity: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and leak term by L1-regularized maximum likelihood."""

    def loss_gradient(values: np.ndarray) -> np.ndarray:
        partial_sums = map_batches(
            bags, partial(_sum_gradients, values), "place long, slope double"
        ).toArrow()
        gradient = np.bincount(
            partial_sums["place"].to_numpy(),
            partial_sums["slope"].to_numpy(),
            len(values),
        )
        # One clean pseudo-observation keeps the leak low when there are no examples.
        return gradient + np.append(np.full(n_cues, sparsity), sigmoid(values[-1]))

    initial_values = np.append(np.ones(n_cues), -5.0)
    lower_bounds = np.append(np.zeros(n_cues), -12.0)
    values = minimize_rprop(
        loss_gradient, initial_values, _TRAINING_STEPS, lower_bounds
    )
    return values[:-1], float(values[-1])


def _sum_gradients(values: np.ndarray, batches: Batches) -> Batches:
    gradient = np.zeros_like(values)
    for batch in batches:
        gradient += _compute_gradient(values[:-1], values[-1], batch)
    yield pa.record_batch(
        {"place": np.flatnonzero(gradient), "slope": gradient[gradient != 0]}
    )


def _compute_gradient(
    weights: np.ndarray, leak: float, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the batch's negative log-likelihood gradient with respect to the weights and leak."""
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    text_idx = parent_indices(batch["bag"].value_lengths().to_numpy())
    sentence_idx, feature_idx = (
        field.to_numpy().astype(np.intp) for field in batch["bag"].flatten().flatten()
    )
    is_sentence_start = is_run_start(text_idx, sentence_idx)
    sentence_idx = np.cumsum(is_sentence_start) - 1
    text_idx = text_idx[is_sentence_start]
    sentence_weights = np.bincount(sentence_idx, weights[feature_idx])
    total_hazard = np.bincount(
        text_idx, _hazard(sentence_weights), len(is_toxic)
    ) + np.logaddexp(0, leak)
    hazard_grad = np.where(
        is_toxic, np.exp(-total_hazard) / np.expm1(-total_hazard), 1.0
    )
    sentence_grad = hazard_grad[text_idx] * sigmoid(_SENTENCE_BIAS + sentence_weights)
    weight_grad = np.bincount(feature_idx, sentence_grad[sentence_idx], len(weights))
    return np.append(weight_grad, hazard_grad.sum() * sigmoid(leak))


def _predict_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str, sentence_threshold: float
) -> Column:
    predict = partial(model.judge, sentence_threshold=sentence_threshold)
    return map_texts(docs.sparkSession, text_column, predict, _PREDICTION_SCHEMA)
