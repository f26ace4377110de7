"""Deduplication and top-N selection per key.

Spark applies a rank limit both before and after the shuffle, so each task sends at most N rows per
key, and even a key with billions of duplicates does not overload a single partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, row_number, struct

Deduplicator = Callable[[DataFrame, Sequence[str]], DataFrame]


def top_n_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return frame.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= n
    )


def earliest_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order``."""
    return top_n_per_key(frame, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key."""
    return earliest_per_key(frame, keys, [desc(name) for name in order])


def drop_superseded(
    candidates: DataFrame, all_rows: DataFrame, key: str, order: str
) -> DataFrame:
    """Return the latest row per key in ``candidates``, unless ``all_rows`` has a newer one.

    This is equivalent to filtering after ``latest_per_key``, but allows predicate pushdown: for all
    other rows, only the key and order columns are read.
    """
    max_order_by_key = all_rows.groupBy(key).agg(F.max(order).alias("_newest"))
    joined = latest_per_key(candidates, [key], [order]).join(max_order_by_key, key)
    return joined.filter(col(order) >= col("_newest")).drop("_newest")


def drop_copies(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, assuming rows that share a key are duplicates."""
    return earliest_per_key(frame, keys, keys[:1])


def latest_with_aggregates(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key with per-key aggregates, which replace same-named columns."""
    value_columns = [name for name in frame.columns if name not in {*keys, *aggregates}]
    latest_row = max_by(struct(*value_columns), struct(*order)).alias("_latest")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        frame.groupBy(*keys)
        .agg(latest_row, *agg_exprs)
        .select(*keys, "_latest.*", *aggregates)
    )
