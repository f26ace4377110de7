"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve the input columns. Null and empty texts pass the toxicity filter, are deduplicated to one
row, and that row is packed as a single end token. Duplicate rows are reduced to one, long texts are
not truncated, and empty input produces empty output at every stage. Extra columns pass through the
first four stages regardless of their names and are dropped by packing.
"""

import argparse
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from fleetloom.llm.exact_dedup import drop_exact_duplicates
from fleetloom.llm.jaccard_join import drop_near_duplicates
from fleetloom.llm.packing import pack_pieces
from fleetloom.llm.pii import fit_span_model, redact_pii
from fleetloom.llm.queries import (
    SEQUENCE_LENGTH,
    read_table,
    build_token_chunks,
    train_toxicity_model,
)
from fleetloom.llm.toxicity import drop_toxic
from fleetloom.location import Location
from fleetloom.operators.costly import repartition_for_parsing
from fleetloom.session import build_session, get_checkpoint_dir
from fleetloom.sources.arrivals import compute_listing_digest


def remove_toxic(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(
        repartition_for_parsing(docs), train_toxicity_model(spark, corpus)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Deduplicate identical texts, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(repartition_for_parsing(docs), width=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    docs = repartition_for_parsing(docs)
    redacted_df = redact_pii(docs, fit_span_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a packed sequence."""
    return pack_pieces(
        build_token_chunks(repartition_for_parsing(docs)), SEQUENCE_LENGTH
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, corpus: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the corpus documents and return the packed chunks.

    Each stage writes Parquet to a new directory named after it under ``output``, which the next
    stage reads. Without ``output``, results go to the cluster's shared checkpoint directory.

    Rerunning with the same ``output`` resumes after the last completed stage, or raises
    ``ValueError`` if the documents or labels have changed.
    """
    output_root = Location(
        spark, output or f"{get_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    )
    if output:
        _record_or_validate_inputs(output_root, corpus)
    docs = read_table(spark, corpus, "documents")
    for name, stage in STAGES:
        stage_dir = _resolve_stage_dir(output_root, name)
        if not stage_dir.exists():
            stage(spark, docs, corpus).write.parquet(stage_dir.path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _record_or_validate_inputs(root: Location, corpus: str) -> None:
    """Record the input listing's digest under ``root``, or raise if a different one is stored."""
    digest_file = root / "_inputs"
    digest = compute_listing_digest(root.spark, corpus, ["documents", "labels"])
    if not digest_file.exists():
        digest_file.create_text(str(digest))
    elif digest_file.read_text() != str(digest):
        raise ValueError(
            f"{root.path} was made from other input files; choose a new output folder"
        )


def _resolve_stage_dir(root: Location, name: str) -> Location:
    """Return the stage's completed output directory or an unused path, skipping failed attempts."""
    attempt_dirs = (
        root / (f"{name}-{attempt}" if attempt > 1 else name) for attempt in count(1)
    )
    return next(
        path
        for path in attempt_dirs
        if not path.exists() or (path / "_SUCCESS").exists()
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--corpus", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' results"
    )
    run(build_session(), **vars(parser.parse_args()))
