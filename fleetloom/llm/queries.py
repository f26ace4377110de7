"""Queries that run the corpus operators with production settings on a corpus directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_extract,
    sha2,
    size,
    to_json,
    transform,
)

from fleetloom.llm.exact_dedup import mark_exact_duplicates
from fleetloom.llm.jaccard_join import link_near_duplicates
from fleetloom.llm.main_text import extract_main_text
from fleetloom.llm.neighbours import nearest_neighbours
from fleetloom.llm.packing import pack_pieces
from fleetloom.llm.passage_dedup import remove_repeated_passages
from fleetloom.llm.periodic_runs import find_periodic_runs
from fleetloom.llm.piece_codec import encode_texts
from fleetloom.llm.pii import find_pii, fit_span_model
from fleetloom.llm.pii_labelers import RULE_BASED_KINDS
from fleetloom.llm.token_pieces import tokenize_into_chunks
from fleetloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fleetloom.llm.url_filter import Rule, filter_urls, parse_url_parts
from fleetloom.llm.vector_dedup import cluster_near_duplicate_vectors
from fleetloom.llm.whitening import fit_whitening, to_fixed_point, whiten
from fleetloom.operators.costly import repartition_for_parsing

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# Fixed-point scale factor, matching float32 precision for the components of a unit vector.
EMBEDDING_SCALE = 2**24

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# DuckDB reference query for ``exact_copy_groups``. The tests compare their results.
EXACT_DUPLICATE_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY text)
"""


def read_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def is_holdout() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are never trained on."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the holdout set."""
    labels = read_table(spark, corpus, "labels").filter(~is_holdout())
    return fit_toxicity(read_table(spark, corpus, "documents"), labels)


def build_token_chunks(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize documents into chunks of up to ``SEQUENCE_LENGTH`` tokens, each with a checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizers)
    chunks = tokenize_into_chunks(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def exact_copy_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    docs = read_table(spark, corpus, "documents")
    return mark_exact_duplicates(docs, keep="largest").drop("text_key")


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    Labels are keyed by document, so pages are joined to them on the document id at the end of the
    URL path. A page is bad if its document is toxic or low quality. Pages without a matching label
    have no outcome.
    """
    pages = read_table(spark, corpus, "pages").select("page_id", "url")
    url_doc_id = regexp_extract(
        parse_url_parts(col("url"))["path"], r"/([0-9]+)(\.\w+|/)?\z", 1
    )
    labels = (
        read_table(spark, corpus, "labels")
        .groupBy("doc_id")
        .agg(expr("bool_or(greatest(quality = 0, toxic = 1))").alias("bad"))
    )
    outcomes = pages.withColumn("doc_id", url_doc_id.try_cast("long")).join(
        labels, "doc_id"
    )
    return filter_urls(pages, outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Return per-document stats on removing passages of 50+ bytes seen in an earlier document."""
    return remove_repeated_passages(
        _read_documents(spark, corpus), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each with an id divisible by 100."""
    vectors = read_table(spark, corpus, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def page_main_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_main_text(
        repartition_for_parsing(read_table(spark, corpus, "pages"))
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def packed_pieces(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a packed sequence of ``SEQUENCE_LENGTH`` tokens."""
    chunks = build_token_chunks(_read_documents(spark, corpus), tokenizers)
    return pack_pieces(chunks.drop("token_ids"), SEQUENCE_LENGTH)


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based spans."""
    docs = _read_documents(spark, corpus)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ],
        sha2(format_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_copy_classes(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's class and near-duplicate links (5-word shingles, Jaccard >= 0.8)."""
    return link_near_duplicates(
        _read_documents(spark, corpus), width=5, threshold=0.8
    ).drop("text_key")


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Train on non-holdout labels and return each document's toxicity and offending sentences."""
    return score_toxicity(
        _read_documents(spark, corpus), train_toxicity_model(spark, corpus)
    ).select(
        "doc_id",
        is_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json("sentences").alias("offending_sentences"),
    )


def sentencepiece_ids(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with parity and round-trip check results."""
    encoded = encode_texts(
        _read_documents(spark, corpus),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizers),
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "parity", "round_trip")


def whitened_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Project embeddings onto the top 32 principal components, whitened to unit variance."""
    fixed_point = to_fixed_point("embedding", EMBEDDING_SCALE).alias("embedding")
    vectors = read_table(spark, corpus, "embeddings").select("vec_id", fixed_point)
    return whiten(vectors, fit_whitening(vectors, components=32)).select(
        "vec_id", "whitened"
    )


def near_copy_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each embedding's same-label links (cosine >= 0.93) and its connected component."""
    vectors = read_table(spark, corpus, "embeddings")
    return cluster_near_duplicate_vectors(vectors, label_column="label", threshold=0.93)


def collapsed_loops(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's periodic runs (24+ words, 3+ repeats) and its collapsed text."""
    docs_with_runs = find_periodic_runs(
        _read_documents(spark, corpus), min_length=24, min_repeats=3
    )
    return docs_with_runs.select("doc_id", "runs", "collapsed")


def _read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    return repartition_for_parsing(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )
