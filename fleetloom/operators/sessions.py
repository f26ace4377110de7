"""Sessionization: split each key's events wherever inactivity exceeds a given gap.

Events are pre-aggregated into time buckets as wide as the gap, so all events in a bucket belong to
the same session. Only the buckets are sorted, so the work per key is bounded by its time span,
regardless of its event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from fleetloom.functions.times import floor_timestamp, to_micros, micros_between
from fleetloom.operators.joins import skew_join
from fleetloom.session import materialize


def sessionize(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return one row per session, with the keys, ``started_at``, ``ended_at`` and ``events``."""
    return (
        _build_session_buckets(events_df, keys, time_col, gap)
        .groupBy(*keys, "started_at")
        .agg(F.max("_last").alias("ended_at"), F.sum("_events").alias("events"))
    )


def with_session_start(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add each event's session start time as ``started_at``, for downstream aggregation."""
    events_df = materialize(
        events_df.withColumn("_cell", floor_timestamp(time_col, gap))
    )
    session_starts_df = _build_session_buckets(events_df, keys, time_col, gap).select(
        *keys, "_cell", "started_at"
    )
    return skew_join(
        events_df, session_starts_df, [*keys, "_cell"], match_nulls=True
    ).drop("_cell")


def _build_session_buckets(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    buckets_df = events_df.groupBy(
        *keys, floor_timestamp(time_col, gap).alias("_cell")
    ).agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        count("*").alias("_events"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_cell")
    idle_micros = micros_between(lag("_last").over(key_window), "_first")
    session_start = when(idle_micros <= to_micros(gap), None).otherwise(col("_first"))
    return buckets_df.withColumn("started_at", F.max(session_start).over(key_window))
