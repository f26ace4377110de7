"""Pack pieces into as few sequences as possible and report the optimality gap.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. Dual-feasible functions give a lower bound on the sequences a partition needs. A
partition that meets its bound is provably optimal and is not repacked. The others reshuffle and
repack their underfilled sequences, keeping the new packing only if it is no worse. The algorithm
operates on piece lengths only.
"""

from functools import partial
from itertools import count
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fleetloom.llm.arrays import lengths_to_offsets
from fleetloom.llm.tasks import Batches, collect_batches, map_groups
from fleetloom.operators.joins import broadcast_if_small
from fleetloom.session import materialize_with_totals

_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, loose boolean"
)
_ROUNDING_STEPS = range(1, 21)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 50_000,
    max_reshuffles: int | None = None,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Also adds ``fewest_sequences``, a lower bound for any packing of the whole input, and ``gap``,
    the number of sequences above that bound. Each partition holds about ``partition_size`` pieces.
    Reshuffling stops when the gap is zero or no longer shrinks, or after ``max_reshuffles`` rounds.

    Every row is placed, including duplicates. Equal lengths are packed in input order, and a null
    length counts as zero. A length below 0 or above ``capacity`` raises ``ValueError``. Other
    columns are preserved unless an added column has the same name. Empty input returns no rows.
    """
    item_col = f"item_{uuid4().hex}"
    indexed_df, totals = materialize_with_totals(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, monotonically_increasing_id()
        ),
        loose="count(*)",
        misfits=f"count_if(length NOT BETWEEN 0 AND {capacity})",
    )
    if totals["misfits"]:
        raise ValueError(
            f"{totals['misfits']} pieces have no length from 0 to {capacity}"
        )
    # Start with one sequence per piece. A sequence's id is the id of its first piece.
    placements_df = indexed_df.selectExpr(
        f"{item_col} AS item",
        "bigint(zeroifnull(length)) AS length",
        f"{item_col} AS sequence_id",
        "0L AS offset",
        "true AS loose",
    )
    histogram = dict(placements_df.groupBy("length").count().collect())
    lower_bound = _lower_bound_from_counts(
        np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    )
    for round_number in (
        count() if max_reshuffles is None else range(1 + max_reshuffles)
    ):
        previous_count = totals.get("sequences")
        n_partitions = ceil(totals["loose"] / partition_size)
        placements_df, totals = materialize_with_totals(
            _shuffle_and_repack(
                placements_df, capacity, max(n_partitions, 1), round_number
            ),
            loose="count_if(loose)",
            sequences="count_if(item = sequence_id)",
        )
        if not totals["loose"] or totals["sequences"] in (previous_count, lower_bound):
            break
    assignments_df = placements_df.select(
        col("item").alias(item_col), "sequence_id", "offset"
    )
    metrics = {
        "fewest_sequences": lower_bound,
        "gap": totals["sequences"] - lower_bound,
    }
    packed_df = indexed_df.join(broadcast_if_small(assignments_df), item_col).drop(
        item_col
    )
    return packed_df.withColumns(
        {name: lit(value).cast("long") for name, value in metrics.items()}
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence_id with token_ids, doc_ids and offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in the bin."""
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set while some bin has r free space, so the best fit is the lowest set bit at or
    # above the item's length.
    free_space_mask = 0
    order = np.argsort(-lengths, stable=True)
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = index, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[index], offsets[index] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual-feasible function maps lengths so that any set that fits in a bin still fits, which makes
    the mapped total a bound. This returns the best bound among the functions of Fekete and Schepers
    (2001): lengths below a threshold map to zero, lengths leaving less free space than the
    threshold map to a full bin, and the rest are unchanged or rounded down to a multiple of 1/k of
    a bin.
    """
    return _lower_bound_from_counts(np.bincount(lengths, minlength=capacity + 1))


def _lower_bound_from_counts(counts: np.ndarray) -> int:
    """Compute ``bin_count_lower_bound`` from a histogram of lengths from 0 to the capacity."""
    sizes = np.arange(len(counts))
    capacity = len(counts) - 1
    n_items = int(counts.sum())
    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1
    n_large = n_items - lengths_to_offsets(counts)[high]
    mappings = [(sizes, capacity)]
    for k in _ROUNDING_STEPS:
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        mappings.append(
            (np.where(remainder == 0, sizes * k, steps * capacity), capacity * k)
        )
    best_bound = min(n_items, 1)
    for mapped_sizes, mapped_capacity in mappings:
        prefix_sums = lengths_to_offsets(counts * mapped_sizes)
        best_bound = max(
            best_bound,
            int(
                np.max(
                    n_large - (prefix_sums[low] - prefix_sums[high]) // mapped_capacity
                )
            ),
        )
    return best_bound


def _shuffle_and_repack(
    placements_df: DataFrame, capacity: int, n_partitions: int, seed: int
) -> DataFrame:
    """Repartition the ``loose`` rows by sequence_id and repack each partition."""
    partition = pmod(xxhash64("sequence_id", lit(seed)), lit(n_partitions))
    partitioned_df = placements_df.filter("loose").withColumn("partition", partition)
    repacked_df = map_groups(
        partitioned_df,
        "partition",
        partial(_repack_partition, capacity),
        _PLACEMENT_SCHEMA,
        ["item"],
    )
    return placements_df.filter("NOT loose").unionByName(repacked_df)


def _repack_partition(capacity: int, batches: Batches) -> Batches:
    rows = collect_batches(batches)
    items, lengths, sequence_ids, offsets = (
        rows[name].to_numpy() for name in ("item", "length", "sequence_id", "offset")
    )
    new_bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if len(np.unique(new_bin_ids)) <= len(np.unique(sequence_ids)):
        sequence_ids = items[new_bin_ids]
        offsets = new_offsets
    _, bins = np.unique(sequence_ids, return_inverse=True)
    loads = np.bincount(bins, lengths)
    has_gap = len(loads) > bin_count_lower_bound(lengths, capacity)
    yield pa.record_batch(
        [items, lengths, sequence_ids, offsets, has_gap & (loads[bins] < capacity)],
        ["item", "length", "sequence_id", "offset", "loose"],
    )
