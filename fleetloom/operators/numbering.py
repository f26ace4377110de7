"""Gapless row numbers over a whole table."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from fleetloom.session import materialize

# monotonically_increasing_id stores the row offset within a partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    explode_col: str | None = None,
) -> DataFrame:
    """Number rows from 1 in ``order_by`` order, without a single-partition window.

    Rows are range-partitioned and sorted. ``output_col`` is a row's position in its partition plus
    the sizes of all preceding partitions. The sorted rows are materialized first, because range
    bounds are sampled and could change if the sort were recomputed. One count per partition is
    collected to the driver.

    ``explode_col`` names an array of structs whose elements become the rows to number. It is
    exploded after the sort, so the values of the parent row are shuffled only once.
    """
    sorted_df = materialize(df.orderBy(*order_by)).withColumn(
        "_partition", spark_partition_id()
    )
    row_weight = array_size(explode_col) if explode_col else lit(1)
    partition_sizes = dict(
        sorted_df.groupBy("_partition").agg(zeroifnull(F.sum(row_weight))).collect()
    )
    ordered_sizes = [
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    ]
    partition_starts = from_json(
        lit(json.dumps(list(accumulate(ordered_sizes, initial=1)))), "array<bigint>"
    )
    if explode_col:
        sorted_df = sorted_df.select("*", inline(explode_col)).drop(explode_col)
    row_offset = monotonically_increasing_id() % 2**_ROW_OFFSET_BITS
    return sorted_df.withColumn(
        output_col, get(partition_starts, "_partition") + row_offset
    ).drop("_partition")
