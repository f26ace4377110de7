"""Text column expressions and helpers for applying deduplication results to the source rows."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    count,
    length,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from fleetloom.operators.joins import broadcast_if_small


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def text_key(text: Column | str) -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(text)


def filter_by_marks(
    docs: DataFrame, marks: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Filter ``docs`` by ``marks`` (doc_id, text_key, kept), preserving all columns.

    Rows with the same id and text are deduplicated. Only the keys of dropped or repeated rows are
    joined, so the texts are not shuffled as long as those keys are small enough to broadcast.
    """
    affected_keys = broadcast_if_small(
        marks.groupBy(struct("doc_id", "text_key").alias("row"))
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    join_key = struct(
        docs[id_column].alias("doc_id"), text_key(docs[text_column]).alias("text_key")
    )
    unique_docs = docs.join(
        affected_keys, join_key == affected_keys["row"], "left_anti"
    )
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = docs.join(
        duplicate_keys, join_key == duplicate_keys["row"], "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates([id_column, text_column]))
