"""Running aggregates per key in event-time order, without sorting a hot key in a single task."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    last,
    max_by,
    struct,
    when,
    zeroifnull,
)

from fleetloom.functions.times import HOUR, floor_timestamp
from fleetloom.operators.joins import hint_sort_merge, skew_join
from fleetloom.session import materialize


def with_running_aggregates(
    events_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    lasts: Mapping[str, Column] | None = None,
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Add running totals of ``sums`` and forward-filled values of ``lasts`` for each key.

    Both include the current row. The first ``order_by`` column must be a timestamp. Events are
    pre-aggregated into time buckets of ``bucket_size``, and only those aggregates are sorted per
    key. The running values within each bucket are then combined with those of earlier buckets.
    """
    lasts = lasts or {}
    bucketed_df = materialize(
        events_df.withColumns(
            {**sums, **lasts, "_cell": floor_timestamp(order_by[0], bucket_size)}
        )
    )

    def aggregate_over(window: Window) -> Column:
        return struct(
            *[zeroifnull(F.sum(name).over(window)).alias(name) for name in sums],
            *[last(name, ignorenulls=True).over(window).alias(name) for name in lasts],
        )

    bucket_totals_df = bucketed_df.groupBy(key, "_cell").agg(
        *[F.sum(name).alias(name) for name in sums],
        *[
            max_by(name, when(~isnull(name), struct(*order_by))).alias(name)
            for name in lasts
        ],
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = Window.partitionBy(key, "_cell").orderBy(*order_by)
    preceding = col("_before")
    current = col("_here")
    preceding_df = bucket_totals_df.select(
        key, "_cell", aggregate_over(preceding_window).alias("_before")
    )
    return (
        skew_join(bucketed_df, hint_sort_merge(preceding_df), [key, "_cell"])
        .withColumn(
            "_here",
            aggregate_over(bucket_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumns({name: preceding[name] + current[name] for name in sums})
        .withColumns({name: coalesce(current[name], preceding[name]) for name in lasts})
        .drop("_cell", "_before", "_here")
    )
