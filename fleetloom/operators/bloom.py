"""Bloom filters stored as rows, so any number can be built by aggregation and probed by a join.

Each filter is split into *blocks* of 20 words. A key's hash selects one block and one bit in each
of its words. At 24 keys per block, this takes under 7 bytes per key, with a false positive rate of
about 3 in a billion. The rate must be that low because a filter is probed with a whole batch of
keys at once.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, xxhash64

from fleetloom.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small, skew_join
from fleetloom.session import materialize_with_totals

KEYS_PER_BLOCK = 24

_POSITION_BITS = 31
_WORD_MASK_EXPRS = {
    f"word_{half}{n}": f"shiftleft(1L, int(shiftrightunsigned(bits_{half}, {6 * n}) & 63))"
    for half in "ab"
    for n in range(10)
}
_BYTES_PER_PROBE = 64
_MAX_PROBES_PER_KEY = 64


def build_bloom_filters(
    df: DataFrame, group_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build a Bloom filter on ``keys`` per group, sized by row count, with one row per block."""
    block_counts = df.groupBy(group_col).agg(
        F.ceil(count("*") / KEYS_PER_BLOCK).alias("blocks")
    )
    return (
        skew_join(
            _hash_keys(df, keys, group_col),
            broadcast_if_small(block_counts),
            [group_col],
        )
        .groupBy(group_col, "blocks", expr(_bucket_index_sql("blocks")).alias("block"))
        .agg(
            *[
                expr(f"bit_or({mask}) AS {word}")
                for word, mask in _WORD_MASK_EXPRS.items()
            ]
        )
    )


def find_candidate_groups(
    filters: DataFrame, group_col: str, keys: DataFrame
) -> DataFrame:
    """Return every group that contains a row of ``keys``, with rare false positives.

    Key types must match those used to build the filters. A group that is tiny relative to ``keys``
    is always returned, since it is cheaper to read than to probe.
    """
    probes, totals = materialize_with_totals(
        _hash_keys(keys, keys.columns).distinct(), count="count(*)"
    )
    # Filters differ in size, so join on common cells: the blocks that the probe keys would fill.
    num_cells = max(ceil(totals["count"] / KEYS_PER_BLOCK), 1)
    probes = probes.withColumn("cell", expr(_bucket_index_sql(num_cells)))
    if totals["count"] * _BYTES_PER_PROBE <= MAX_BROADCAST_BYTES:
        probes = broadcast(probes)

    is_tiny = col("blocks") < num_cells // _MAX_PROBES_PER_KEY
    cell_range_sql = f"sequence(block * {num_cells} DIV blocks, ((block + 1) * {num_cells} - 1) DIV blocks)"
    blocks = filters.filter(~is_tiny).withColumn("cell", explode(expr(cell_range_sql)))
    bit_checks = [f"({word} & {mask}) != 0" for word, mask in _WORD_MASK_EXPRS.items()]
    might_contain = expr(
        " AND ".join([f"block = {_bucket_index_sql('blocks')}", *bit_checks])
    )
    hits = skew_join(blocks, probes, ["cell"], "left_semi", might_contain)
    return (
        hits.select(group_col)
        .union(filters.filter(is_tiny).select(group_col))
        .distinct()
    )


def _hash_keys(
    df: DataFrame, keys: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    return df.select(*passthrough_columns, xxhash64(*keys).alias("digest")).selectExpr(
        *passthrough_columns,
        f"shiftrightunsigned(digest, {64 - _POSITION_BITS}) AS place",
        "xxhash64(digest, 1) AS bits_a",
        "xxhash64(digest, 2) AS bits_b",
    )


def _bucket_index_sql(num_buckets: int | str) -> str:
    """Build SQL that maps a key's hash position to one of ``num_buckets`` equal-width buckets."""
    return f"shiftright(place * {num_buckets}, {_POSITION_BITS})"
