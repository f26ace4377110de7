"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, shiftright, when

from fleetloom.operators.joins import skew_join

_BAND_BITS = 16


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return a row per group with non-null values, and a linearly interpolated column per quantile.

    The built-in ``percentile`` holds all of a group's values in one task's memory. This instead
    buckets the integer ``value_col`` into bands of width 65,536, uses the band counts to find those
    containing a target rank, and sorts only their distinct values. Null keys form their own groups.
    """
    value_counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
        .withColumn("_band", shiftright(value_col, _BAND_BITS))
    )
    group_window = Window.partitionBy(*keys)
    bands_df = (
        value_counts_df.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(group_window.orderBy("_band")) - col("_size")
        )
        .withColumn("_total", F.sum("_size").over(group_window))
    )
    ranks = {
        name: (col("_total") - 1) * quantile for name, quantile in quantiles.items()
    }
    band_start = col("_below")
    band_size = col("_size")
    has_target_rank = reduce(
        or_,
        [
            (rank > band_start - 1) & (rank < band_start + band_size)
            for rank in ranks.values()
        ],
    )

    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    ranked_df = skew_join(
        value_counts_df,
        bands_df.filter(has_target_rank),
        [*keys, "_band"],
        match_nulls=True,
    ).withColumn("_reached", band_start + F.sum("_count").over(band_window))

    def interpolate(rank: Column) -> Column:
        low = F.min(when(col("_reached") > floor(rank), col(value_col)))
        high = F.min(when(col("_reached") > ceil(rank), col(value_col)))
        return low + (high - low) * (rank - floor(rank))

    percentile_cols = [interpolate(rank).alias(name) for name, rank in ranks.items()]
    return ranked_df.groupBy(*keys, "_total").agg(*percentile_cols).drop("_total")
