"""Deduplicate rows and cluster them by pull in a single shuffle."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    from_json,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    unix_seconds,
    xxhash64,
    zeroifnull,
)

from fleetloom.operators.dedupe import drop_copies

# A task sorts its rows twice: to rank them and, after parsing, to write them. At a third of an input
# split per task, both sorts together use less memory than sorting the whole split.
_TASKS_PER_SPLIT = 3

# A pull's most frequent keys, limited to those with enough duplicates to cause a straggler task.
_HOT_KEYS_SQL = "filter(approx_top_k(record, 100, 1000), one -> one.count > 1000).item"


def deduplicate_by_pull(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``drop_copies`` on ``keys`` that include ``pulled_at``, partitioned to write by pull.

    The keys are scanned first to size each pull and balance the partitions: small pulls share a
    task, and a large one is spread over many. One row per pull is collected to the driver. Hot keys
    are deduplicated beforehand, at the cost of another scan, to avoid skewing a partition.
    """
    pull_id = zeroifnull(unix_seconds("pulled_at"))
    key_hash = xxhash64(*keys)
    pull_stats = (
        df.select(pull_id, key_hash, spark_partition_id())
        .toDF("pull", "record", "split")
        .groupBy("pull")
        .agg(
            count("*").alias("size"),
            F.max("split").alias("last_split"),
            expr(_HOT_KEYS_SQL).alias("crowded"),
        )
        .collect()
    )
    if not pull_stats:
        return drop_copies(df, keys)
    if hot_keys := [hot_key for row in pull_stats for hot_key in row.crowded]:
        is_hot_key = key_hash.isin(hot_keys)
        df = df.filter(~is_hot_key).union(drop_copies(df.filter(is_hot_key), keys))

    pull_sizes = dict(sorted((row.pull, row.size) for row in pull_stats))
    num_partitions = _TASKS_PER_SPLIT * (max(row.last_split for row in pull_stats) + 1)
    partition_id = (
        _partition_position(pull_id, key_hash, pull_sizes)
        / sum(pull_sizes.values())
        * num_partitions
    ).cast("int")
    repartitioned = df.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )
    # Duplicates are already co-located. Adding _task to the keys lets Spark skip another shuffle.
    return drop_copies(repartitioned, [*keys, "_task"]).drop("_task")


def _partition_position(
    pull_id: Column, key_hash: Column, pull_sizes: Mapping[int, int]
) -> Column:
    """Map ``key_hash`` to a position in its pull's range, where pulls have consecutive ranges."""
    pull_ranges = zip(accumulate(pull_sizes.values(), initial=0), pull_sizes.values())
    pull_range = map_from_arrays(
        from_json(lit(json.dumps(list(pull_sizes))), "array<bigint>"),
        from_json(lit(json.dumps(list(pull_ranges))), "array<array<bigint>>"),
    )[pull_id]
    start, size = pull_range[0], pull_range[1]
    return start + pmod(key_hash, size)
