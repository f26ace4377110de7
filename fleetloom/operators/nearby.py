"""Count the events in a time window around each reference timestamp, without a range join."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lit,
    pmod,
    posexplode,
    timestamp_seconds,
    unix_seconds,
    when,
)

from fleetloom.functions.times import SECOND, floor_timestamp


def count_events_in_window(
    anchors_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    window_size: timedelta,
) -> DataFrame:
    """Count events with the same key up to ``window_size`` before and after each anchor timestamp.

    Anchors must be whole seconds; an event exactly at the anchor is excluded from both counts.
    Duplicate rows of ``anchors_df`` are collapsed into one, and the result gains the columns
    ``copies``, ``events_before`` and ``events_after``.

    Each event contributes to the anchors in two intervals, one on either side of it. Each interval
    becomes a positive delta at its start and a negative delta at its end, and a running sum gives
    the counts. Time is split into buckets of ``window_size`` that are summed independently, which
    spreads a hot key across partitions. Events are pre-aggregated per second, which bounds the rows
    per bucket and keeps a task from holding six deltas for every input event.
    """
    window_secs = window_size // SECOND
    floor_second = unix_seconds(time_col)
    ceil_second = floor_second + (
        floor_timestamp(time_col, SECOND) < col(time_col)
    ).cast("int")
    intervals_df = (
        events_df.groupBy(
            key,
            (floor_second + 1).alias("_later"),
            (ceil_second - window_secs).alias("_earlier"),
        )
        .agg(count("*").alias("_events"))
        .select(
            key,
            "_events",
            posexplode(array("_later", "_earlier")).alias("_side", "_from"),
        )
    )

    # An interval ends in the next bucket, so repeat its positive delta at the bucket boundary.
    start = col("_from")
    boundary = start - pmod(start, lit(window_secs)) + window_secs
    delta = when(col("_edge") < 2, 1).otherwise(-1) * col("_events")
    deltas_df = intervals_df.select(
        "*",
        posexplode(array(start, boundary, start + window_secs)).alias(
            "_edge", "_second"
        ),
    ).select(
        key,
        "_second",
        (delta * (1 - col("_side"))).alias("events_before"),
        (delta * col("_side")).alias("events_after"),
        lit(0).alias("copies"),
    )

    group_cols = [name for name in anchors_df.columns if name != time_col]
    count_cols = ["events_before", "events_after"]
    distinct_anchors_df = anchors_df.groupBy(
        *group_cols, floor_second.alias("_second")
    ).agg(count("*").alias("copies"), *map(lit(0).alias, count_cols))
    bucket_window = Window.partitionBy(
        key, floor(col("_second") / window_secs)
    ).orderBy("_second")
    return (
        distinct_anchors_df.unionByName(deltas_df, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(bucket_window) for name in count_cols})
        .filter("copies > 0")
        .withColumn(time_col, timestamp_seconds("_second"))
        .drop("_second")
    )
