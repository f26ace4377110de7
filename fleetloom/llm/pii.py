"""Detect PII using weak supervision, without labelled training data.

Regex, gazetteer and context labelers vote on every candidate span in the corpus.
Expectation-maximisation estimates each labeler's reliability from how often they agree, turning the
votes into soft labels. These train a logistic regression classifier that also uses the span's kind
and shape as features. Spans are aggregated by feature vector, so training covers all documents
while only the counts are collected to the driver.
"""

from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from fleetloom.llm.arrays import sigmoid
from fleetloom.llm.pii_labelers import (
    KINDS,
    LABELERS,
    NO,
    YES,
    Candidate,
    find_candidates,
)
from fleetloom.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    slice_batches,
    sanitize_text,
)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Prior labeler accuracy and its pseudo-count. Estimates are clipped to stay above chance.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 50
_RELIABILITY_RANGE = (0.55, 0.99)
# The soft label of a candidate on which every labeler abstains.
_NO_VOTE_PROBABILITY = 0.05
_L2_PENALTY = 0.01

_VOTE_BITS = 2 * len(LABELERS)
_SHAPE_FEATURES = (
    lambda span: len(span.value) >= 16,
    lambda span: span.value.isalnum(),
    lambda span: span.value.isdigit(),
    lambda span: span.before.rstrip(" \"'").endswith((":", "=")),
    lambda span: span.before.rstrip(" ")[-1:] in ".!?\n",
)
_FEATURE_BITS = _VOTE_BITS + len(_SHAPE_FEATURES) + len(KINDS)


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanModel:
    """A fitted PII model: labeler ``reliabilities``, classifier ``weights`` and ``threshold``."""

    reliabilities: dict[str, float]
    weights: np.ndarray
    threshold: float

    def spans(self, text: str) -> list[Span]:
        """Return rule-based and classifier-accepted spans, ordered by kind and start offset."""
        return [
            Span(span.kind.name, span.start, span.end)
            for span in find_candidates(text)
            if span.kind.rule
            or sigmoid(self.weights @ _extract_features(span)) >= self.threshold
        ]

    def redact(self, text: str) -> str:
        """Replace each span or group of overlapping spans with a placeholder such as '[EMAIL]'."""
        parts, offset = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span.start, -span.end)
        ):
            if start >= offset:
                parts += [text[offset:start], f"[{kind.upper()}]"]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]])


def fit_span_model(
    docs: DataFrame, text_column: str = "text", threshold: float = 0.6
) -> SpanModel:
    """Fit the labeler reliabilities and the span classifier to the votes from all documents.

    If the corpus has no candidates, the resulting model reports only rule-based spans.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    partial_counts = map_batches(
        texts, _count_feature_vectors, "traits long, spans long"
    )
    rows = sorted(partial_counts.groupBy("traits").agg(F.sum("spans")).collect())
    bitmasks, counts = np.array(rows, np.int64).reshape(-1, 2).T
    features = (bitmasks[:, None] >> np.arange(_FEATURE_BITS) & 1).astype(float)
    votes = features[:, 0:_VOTE_BITS:2] - features[:, 1:_VOTE_BITS:2]
    reliabilities, posteriors = estimate_reliabilities(votes, counts)
    labels = np.where(votes.any(axis=1), posteriors, _NO_VOTE_PROBABILITY)
    weights = _fit_logistic_regression(features, labels, counts)
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), weights, threshold)


def find_pii(docs: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """Add or replace a ``spans`` column with the PII spans (kind, start, end) in each full text.

    Email addresses, IPv4 addresses, card numbers and international phone numbers are rule-based and
    always reported; the classifier detects the other ``KINDS``. Null and empty texts have no spans.
    Detection depends only on the text, so duplicate rows and null ids need no special handling.
    Empty input produces empty output.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.spans(text) for text in texts.to_pylist()], _SPANS_ARROW_TYPE
        )

    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.withColumn(
        "spans", map_texts(docs.sparkSession, text_column, find_spans, return_type)
    )


def redact_pii(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder, leaving null and PII-free texts unchanged.

    Texts and spans may be any length. All rows and other columns are preserved, and empty input
    produces empty output.
    """

    def redact(texts: pa.Array) -> pa.Array:
        pairs = ((text, model.redact(text)) for text in texts.to_pylist())
        return pa.array(
            [new if new != old else None for old, new in pairs], pa.string()
        )

    redacted_text = map_texts(docs.sparkSession, text_column, redact, "string")
    return docs.withColumn(text_column, coalesce(redacted_text, text_column))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, n_iterations: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the probability that each row of ``votes`` is PII.

    Each row holds 1, -1 or 0 per labeler and is weighted by its span count in ``counts``. Uses the
    one-coin model of Dawid and Skene (1979), assuming independent labeler errors and a uniform
    class prior.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    n_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    for _ in range(n_iterations):
        posteriors = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        n_correct = (counts * posteriors) @ (votes == YES) + (
            counts * (1 - posteriors)
        ) @ (votes == NO)
        n_correct += _PRIOR_RELIABILITY * _PRIOR_VOTES
        reliabilities = np.clip(n_correct / n_votes, *_RELIABILITY_RANGE)
    return reliabilities, posteriors


def _extract_features(span: Candidate) -> list[bool]:
    votes = [labeler(span) for labeler in LABELERS.values()]
    return [
        *(vote == label for vote in votes for label in (YES, NO)),
        *(has_shape(span) for has_shape in _SHAPE_FEATURES),
        *(kind is span.kind for kind in KINDS),
    ]


def _count_feature_vectors(batches: Batches) -> Batches:
    counts = Counter()
    for batch in slice_batches(batches, "text"):
        for text in batch["text"].to_pylist():
            counts.update(
                tuple(_extract_features(span)) for span in find_candidates(text)
            )
    bitmasks = [
        sum(feature << bit for bit, feature in enumerate(features))
        for features in counts
    ]
    columns = [
        pa.array(bitmasks, pa.int64()),
        pa.array(list(counts.values()), pa.int64()),
    ]
    yield pa.record_batch(columns, ["traits", "spans"])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit soft labels by Newton's method, log-scaling counts so common kinds do not dominate."""
    weights = np.zeros(_FEATURE_BITS)
    sample_weights = np.log2(1 + counts)
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + _L2_PENALTY * weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features
        weights -= 0.5 * np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(_FEATURE_BITS), gradient
        )
    return weights
