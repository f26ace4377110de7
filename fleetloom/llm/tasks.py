"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from fleetloom.llm.arrays import lengths_to_offsets, run_starts
from fleetloom.location import Location
from fleetloom.session import get_checkpoint_dir

SLICE_BYTES = 3 * 2**20

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_BATCH_ROWS = 64
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, since it may be installed only on the driver.

    Also caps Arrow batches at ``2 * SLICE_BYTES`` unless the session sets its own limit. With the
    default limit, a batch holds up to ten times as much text, in both the JVM and Python.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    target = (
        Location(spark, get_checkpoint_dir(spark))
        / f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    )
    target.create_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _contexts_with_package.add(spark.sparkContext)


def sanitize_text(column: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice batches at row boundaries so each holds about ``target_bytes`` of ``column``."""
    # Use the system allocator; Arrow's own pool would retain memory that NumPy needs next.
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        *offsets, total_bytes = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy()
        )
        slice_ids = (
            np.array(offsets) * round(total_bytes / target_bytes) // (total_bytes + 1)
        )
        for start, end in pairwise([*run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it a few megabytes of whole texts at a time."""

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in arrays)
        for batch in slice_batches(batches, "text"):
            yield func(batch["text"].cast(pa.string()))

    prepare_session(spark)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it in each filter that uses it.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after making this package importable on the executors."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Batches], Batches],
    schema: str,
    order_by: Iterable[str] = (),
    pass_keyless: bool = False,
) -> DataFrame:
    """Group by the integer ``key`` and stream each group through ``func``, sorted by ``order_by``.

    Unlike ``applyInArrow``, many small groups share one Arrow batch, and rows arrive sorted. Shuffle
    partitions are not coalesced, since even a small partition can be expensive to process. With
    ``pass_keyless``, rows with a null key count as already processed and pass through unchanged.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[int | None, pa.RecordBatch]]:
        for batch in batches:
            if null_count := batch[key].null_count:
                yield None, batch.slice(0, null_count)
            keys = batch[key][null_count:].to_numpy()
            for start, end in pairwise([*run_starts(keys), len(keys)]):
                yield keys[start], batch.slice(null_count + start, end - start)

    def apply_to_groups(batches: Batches) -> Batches:
        for group_key, keyed_batches in groupby(split_by_key(batches), itemgetter(0)):
            group_batches = map(itemgetter(1), keyed_batches)
            yield from group_batches if group_key is None else func(group_batches)

    # Keys are hashes or consecutive integers, so modulo partitions them more evenly than hashing.
    num_partitions = get_shuffle_partitions(df)
    partition_key = coalesce(key, xxhash64(*df.columns)) if pass_keyless else key
    partition_id = pmod(partition_key, lit(num_partitions)).cast("int")
    partitioned_df = df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions(key, *order_by)
    return map_batches(
        partitioned_df,
        lambda batches: _coalesce_batches(apply_to_groups(batches)),
        schema,
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def collect_batches(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate batches into one. Use only when their total size is known to be bounded."""
    parts = list(batches)
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Merge small batches to amortize the per-batch overhead of sending them to the JVM."""
    pending, num_rows = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        num_rows += len(batch)
        if num_rows >= _MIN_BATCH_ROWS:
            yield collect_batches(pending)
            pending, num_rows = [], 0
    if pending:
        yield collect_batches(pending)
