"""Joins for skewed keys, point-in-time lookups and multiple facets of one entity."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
)

from fleetloom.functions.times import to_micros
from fleetloom.session import materialize_with_totals

MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on ``keys`` that may be heavily skewed in ``left``.

    Spark broadcasts ``right`` if it is under the size threshold, and otherwise splits skewed
    partitions across tasks. Splitting requires both sides to be read directly from a shuffle, but a
    side just grouped by the same keys would not be shuffled again. Adding the keys' hash to the
    join condition forces that shuffle without changing the result.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Join keys have different types on the two sides: {mismatched_keys}"
        )
    right_aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    predicates = [
        f"{key} {equality_op} {alias}" for key, alias in right_aliases.items()
    ]
    predicates.append(
        f"hash({', '.join(right_aliases)}) = hash({', '.join(right_aliases.values())})"
    )
    on = expr(" AND ".join(predicates))
    if condition is not None:
        on &= condition
    return left.join(right.withColumnsRenamed(right_aliases), on, how).drop(
        *right_aliases.values()
    )


def hint_sort_merge(frame: DataFrame) -> DataFrame:
    """Mark ``frame`` for a sort-merge join, regardless of Spark's size estimate for either side.

    Spark estimates sizes from compressed files and ignores exploded rows, so it can broadcast a
    gigabyte through the driver to every task based on an estimate of a few megabytes.
    """
    return frame.hint("merge")


def broadcast_if_small(
    frame: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``frame`` and mark it for broadcast if its measured size is within ``max_bytes``.

    Adaptive query execution would choose the same join, but only after shuffling the other side. A
    larger DataFrame falls back to ``hint_sort_merge``. Either way, the other side is not broadcast.
    """
    size_sql = f"sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    materialized, totals = materialize_with_totals(frame, size=size_sql)
    return (
        broadcast(materialized)
        if (totals["size"] or 0) <= max_bytes
        else hint_sort_merge(materialized)
    )


def join_facets(base: DataFrame, facets: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join each of ``facets`` to ``base`` on ``key``, keeping the first of duplicate columns."""
    for facet in facets:
        duplicate_columns = set(facet.columns) & set(base.columns) - {key}
        base = base.join(facet.drop(*duplicate_columns), key, "left")
    return base


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time: str,
    state_time: str,
    period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, or nulls if none.

    ``states`` must have one row per key and time. Each state is exploded into every time bucket of
    length ``period`` in which it is valid, so an event is compared with the few states in its own
    bucket instead of its key's whole history. ``period`` does not affect the result; the typical
    interval between states performs best.
    """

    def to_time_bucket(time_col: str) -> Column:
        return floor(unix_micros(time_col) / to_micros(period))

    # Nothing changes after the latest state, so all later events can share its bucket.
    last_bucket = lit(states.agg(F.max(to_time_bucket(state_time))).first()[0]).cast(
        "bigint"
    )
    bucketed_states = states.withColumn(
        "_until", lead(state_time).over(Window.partitionBy(key).orderBy(state_time))
    ).withColumn(
        "_period",
        explode(
            sequence(
                to_time_bucket(state_time),
                coalesce(to_time_bucket("_until"), last_bucket),
            )
        ),
    )
    event_ts = col(event_time)
    valid_until = col("_until")
    in_valid_range = (col(state_time) <= event_ts) & (
        valid_until.isNull() | (event_ts < valid_until)
    )
    bucketed_events = events.withColumn(
        "_period", least(to_time_bucket(event_time), last_bucket)
    )
    joined = skew_join(
        bucketed_events,
        hint_sort_merge(bucketed_states),
        [key, "_period"],
        "left",
        in_valid_range,
    )
    return joined.drop("_period", "_until")
