"""Exact deduplication by tree-merging sorted runs of digests, using only DataFrame functions.

Each input partition (``lane``) sorts its text digests into *runs*. Partitions are merged in a
binomial tree: each round merges the runs of ``fan_in`` adjacent partitions into the first one,
keeping only the smallest id per text. A partition's runs cover disjoint buckets (``slice``) of the
digest range, and the buckets narrow as partitions are merged. As a result, no run greatly exceeds
``run_length``, the last round is as parallel as the first, and even a heavily duplicated text
contributes at most ``fan_in`` entries to a merge. The texts themselves are never shuffled.
"""

from collections.abc import Callable
from math import ceil, log2
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode_outer,
    flatten,
    get,
    inline_outer,
    isnull,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from fleetloom.llm.documents import fold_ascii_case, filter_by_marks, text_key
from fleetloom.operators.joins import skew_join
from fleetloom.session import materialize

_DIGEST_BITS = 63

# To guard against digest collisions, duplicates must also match on SHA-256 and length.
_FINGERPRINT_COLUMNS = ("digest", "sha256", "n_bytes")


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] = fold_ascii_case,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 16,
    run_length: int = 16_384,
) -> DataFrame:
    """Group rows by normalized text and mark the smallest or largest id as kept, per ``keep``.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and text_key; other columns are ignored.
    Null text is treated as empty, and empty texts are duplicates of each other. A null id is kept
    only if its group has no non-null id. Rows with the same id and text are each counted and get
    the same result. Texts are never truncated, and empty input produces an empty result.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    # Bitwise NOT reverses the sort order of the ids, and applying it again restores them.
    rank_fn = bitwise_not if keep == "largest" else col
    fingerprints = materialize(
        _compute_fingerprints(docs, id_column, text_column, normalize)
    )
    sort_key = struct(
        isnull("doc_id").alias("no_id"), rank_fn("doc_id").alias("rank"), "text_key"
    )
    groups = _tree_merge(
        fingerprints.withColumn("claim", sort_key), fan_in, run_length
    ).filter("copies > 1")
    return (
        skew_join(fingerprints, groups, _FINGERPRINT_COLUMNS, "left")
        .withColumn("winner", coalesce("claim", sort_key))
        .select(
            "doc_id",
            rank_fn("winner.rank").alias("keep_id"),
            coalesce("copies", lit(1)).alias("group_size"),
            (col("winner") == sort_key).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
            "text_key",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return one row per text, with all columns. See ``mark_exact_duplicates`` for options."""
    marks = mark_exact_duplicates(docs, id_column, text_column, **options)
    return filter_by_marks(docs, marks.filter("group_size > 1"), id_column, text_column)


def _compute_fingerprints(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    normalize: Callable[[Column], Column],
) -> DataFrame:
    return docs.select(
        col(id_column).alias("doc_id"),
        text_key(text_column).alias("text_key"),
        normalize(coalesce(text_column, lit(""))).alias("text"),
    ).select(
        "doc_id",
        "text_key",
        shiftrightunsigned(xxhash64("text"), 64 - _DIGEST_BITS).alias("digest"),
        unhex(sha2("text", 256)).alias("sha256"),
        octet_length("text").alias("n_bytes"),
        spark_partition_id().alias("lane"),
    )


def _tree_merge(fingerprints: DataFrame, fan_in: int, run_length: int) -> DataFrame:
    """Return each fingerprint with its minimum sort key (``claim``) and row count (``copies``)."""
    max_partition_id, max_rows = (
        fingerprints.groupBy("lane").count().agg(F.max("lane"), F.max("count")).first()
    )

    def make_bucket_fn(partitions_merged: int) -> Callable[[Column], Column]:
        bucket_bits = ceil(
            log2(max(1, (max_rows or 0) * partitions_merged / run_length))
        )
        return lambda digest: shiftright(digest, max(0, _DIGEST_BITS - bucket_bits))

    runs = _build_leaf_runs(fingerprints, make_bucket_fn(1))
    span = 1
    while span <= (max_partition_id or 0):
        span *= fan_in
        runs = _merge_round(runs, span, make_bucket_fn(span))
    return runs.select(inline_outer("run"))


def _build_leaf_runs(
    fingerprints: DataFrame, bucket_fn: Callable[[Column], Column]
) -> DataFrame:
    return (
        fingerprints.groupBy("lane", *_FINGERPRINT_COLUMNS)
        .agg(F.min("claim").alias("claim"), F.count("*").alias("copies"))
        .groupBy("lane", bucket_fn(col("digest")).alias("slice"))
        .agg(
            sort_array(
                collect_list(struct(*_FINGERPRINT_COLUMNS, "claim", "copies"))
            ).alias("run")
        )
    )


def _merge_round(
    runs: DataFrame, span: int, bucket_fn: Callable[[Column], Column]
) -> DataFrame:
    """Split runs into finer buckets and merge each group of ``span`` partitions into its first."""
    sub_runs = _group_consecutive(col("run"), lambda entry: bucket_fn(entry["digest"]))
    exploded = runs.select(
        (col("lane") - col("lane") % span).alias("lane"),
        explode_outer(sub_runs).alias("part"),
    )
    # Spark sorts arrays with Timsort, which detects the presorted runs and only has to merge them.
    merged = exploded.groupBy(
        "lane", bucket_fn(col("part")[0]["digest"]).alias("slice")
    ).agg(sort_array(flatten(collect_list("part"))).alias("entries"))

    def merge_duplicates(group: Column) -> Column:
        count = aggregate(
            group, lit(0).cast("long"), lambda acc, entry: acc + entry["copies"]
        )
        return group[0].withField("copies", count)

    groups = _group_consecutive(
        col("entries"),
        lambda entry: struct(
            *[entry[name].alias(name) for name in _FINGERPRINT_COLUMNS]
        ),
    )
    return merged.select("lane", transform(groups, merge_duplicates).alias("run"))


def _group_consecutive(run: Column, key: Callable[[Column], Column]) -> Column:
    """Split a non-empty array into groups of consecutive elements with the same ``key``."""
    size = F.size(run)
    starts = F.filter(
        sequence(lit(0), size - 1),
        lambda i: ~key(run[i]).eqNullSafe(key(get(run, i - 1))),
    )
    ends = array_append(F.slice(starts, 2, size), size)
    return zip_with(
        starts,
        ends,
        lambda start, end: transform(sequence(start, end - 1), lambda i: run[i]),
    )
