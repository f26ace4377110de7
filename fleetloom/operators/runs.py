"""Runs of consecutive events with the same outcome (gaps and islands)."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from fleetloom.functions.times import HOUR, floor_timestamp


def compute_outcome_runs(
    events_df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    outcome_col: str,
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Return one row per maximal run of equal outcomes for each key, ordered by time, then ID.

    Output columns: the key, the outcome, ``first_event_id``, ``started_at``, ``ended_at``,
    ``events``, ``closed_at`` (the time of the next event, if any) and ``pieces``, which summarizes
    the run as one segment per time bucket. A segment can be passed back in as an input row, with
    its ``ended_at`` and ``events``, in place of the events it summarizes.

    A hot key is never sorted in a single task. Runs are detected within each time bucket, and only
    a bucket's first and last segments, which may extend into adjacent buckets, are merged per key.
    """
    if "events" not in events_df.columns:
        events_df = events_df.withColumns({"ended_at": col(time_col), "events": lit(1)})
    bucket_window = Window.partitionBy(key, "_cell").orderBy(time_col, id_col)
    outcome_changed = ~col(outcome_col).eqNullSafe(lag(outcome_col).over(bucket_window))
    segments_df = (
        events_df.withColumn("_cell", floor_timestamp(time_col, bucket_size))
        .withColumns(
            {"_turns": outcome_changed, "_next": lead(time_col).over(bucket_window)}
        )
        .withColumn("_piece", count_if("_turns").over(bucket_window))
        .groupBy(key, "_cell", "_piece", outcome_col)
        .agg(
            F.min(struct(time_col, id_col)).alias("_first"),
            F.max(coalesce("ended_at", time_col)).alias("ended_at"),
            F.sum(coalesce("events", lit(1))).alias("events"),
            F.max("_next").alias("_next"),
            bool_or(isnull("_next")).alias("_closes"),
        )
        .withColumn(
            "_inside", when((col("_piece") > 1) & ~col("_closes"), col("_cell"))
        )
    )

    # Interior segments are complete runs and stay partitioned by bucket; boundary segments share
    # one partition per key.
    segment_window = Window.partitionBy(key, "_inside").orderBy("_cell", "_piece")
    continues_run = (lag("_cell").over(segment_window) < col("_cell")) & (
        lag(outcome_col).over(segment_window) == col(outcome_col)
    )
    next_segment_start = lead(col("_first")[time_col]).over(segment_window)
    next_event_time = when(col("_closes"), next_segment_start).otherwise(col("_next"))
    return (
        segments_df.withColumns(
            {"_opens": ~continues_run.eqNullSafe(True), "_next": next_event_time}
        )
        .withColumn("_run", count_if("_opens").over(segment_window))
        .groupBy(key, outcome_col, "_inside", "_run")
        .agg(
            F.min("_first")[id_col].alias("first_event_id"),
            F.min("_first")[time_col].alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            max_by("_next", "_cell").alias("closed_at"),
            collect_list(struct("_first.*", "ended_at", "events")).alias("pieces"),
        )
        .drop("_inside", "_run")
    )
