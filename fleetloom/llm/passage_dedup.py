"""Deduplicate passages across documents with a distributed suffix array.

A suffix array of the whole corpus would be many times its size, and most suffixes have no
duplicate. Instead, documents are stored once in blocks that are never shuffled again, and the job
runs in three shuffle phases:

1. Blocks emit a four-byte hash per anchor (see ``passages``) to find the shared anchors.
2. Pieces with shared anchors are shuffled into buckets for suffix sorting (``suffix_sort``).
   Hot anchors, which very many documents share, are partitioned by window instead. Those windows
   are deduplicated per block, then per salted bucket, and only the rest reach the final bucket.
3. Duplicate positions are joined back to their blocks, where the spans are removed.

Hashes are used only for partitioning. Matches are verified by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, isqrt
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from fleetloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_lengths,
    run_starts,
)
from fleetloom.llm.passages import AnchoredPieces, PassageMatcher
from fleetloom.llm.tasks import (
    Batches,
    collect_batches,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    slice_batches,
)
from fleetloom.location import Location
from fleetloom.session import materialize_with_totals, get_checkpoint_dir

_UNIQUE, _SHARED, _HOT = range(3)
_MAX_DOC_ID = np.iinfo(np.int64).max

# A message holds either pieces routed to a bucket or duplicate positions for a block.
_MESSAGE_SCHEMA = "route long, block long, fields binary, content binary"
_POSITION_DTYPE = np.dtype([("start", "u4"), ("windows", "u1")])
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 6 * 2**20,
    bucket_pieces: int = 48_000,
    hot_anchor: int = 4_800,
) -> DataFrame:
    """Remove passages of at least ``min_length`` bytes also found in a document with a smaller id.

    Returns each row's doc_id, n_bytes, removed byte ``spans`` (start, end) and ``kept`` UTF-8
    bytes, which may end mid-character. Matches are computed on the original input and never cross
    document boundaries. Null text is treated as empty, and null ids sort last. Duplicates within a
    text or between rows with the same id are not removed. Other columns are ignored.

    Each task holds about ``block_bytes`` of text (or one longer text), or ``bucket_pieces`` pieces.
    An anchor is hot if it has more than ``hot_anchor`` pieces. These three settings do not affect
    the result. Empty input returns no rows. The blocks remain in the checkpoint directory until the
    application exits.
    """
    passages = PassageMatcher(min_length)
    n_partitions = get_shuffle_partitions(docs)
    texts_df = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        coalesce(text_column, lit("")).cast("binary").alias("text"),
    )
    blocks_df = _store_blocks(texts_df, block_bytes)
    n_blocks, n_bytes = blocks_df.agg(count("*"), zeroifnull(F.sum("n_bytes"))).first()

    anchors_df = map_batches(
        blocks_df,
        partial(
            _emit_anchors, passages, max(n_partitions, ceil(n_bytes / block_bytes))
        ),
        "route long, block long, hashes binary, weights binary",
    )
    levels_schema = "route long, block long, levels binary, shared long, hot long"
    levels_df, totals = materialize_with_totals(
        map_groups(
            anchors_df, "route", partial(_classify_anchors, hot_anchor), levels_schema
        ),
        shared="zeroifnull(sum(shared))",
        hot="zeroifnull(sum(hot))",
    )
    shuffle = _PieceShuffle(
        passages,
        bucket_pieces,
        buckets=max(n_partitions, ceil(totals["shared"] / bucket_pieces)),
        hot_buckets=max(
            n_partitions,
            ceil(totals["hot"] * (1 + passages.max_lead / 2) / bucket_pieces),
        ),
        salts=isqrt(n_blocks) + 1,
    )
    messages_df = map_batches(
        _with_messages(blocks_df, levels_df, "levels"),
        shuffle.send_pieces,
        _MESSAGE_SCHEMA,
    )
    for _ in ("ordinary and salted buckets", "winners of the salted ones"):
        messages_df = map_groups(
            messages_df,
            "route",
            shuffle.settle_bucket,
            _MESSAGE_SCHEMA,
            pass_keyless=True,
        )
    return map_batches(
        _with_messages(blocks_df, messages_df, "content"),
        partial(_remove_repeated_spans, min_length),
        _RESULT_SCHEMA,
    )


class _Block:
    """A stored block, with concatenated documents in ``data`` and message payloads in ``mail``."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.bounds = lengths_to_offsets(row["lengths"])
        self.data = np.frombuffer(zstandard.decompress(row["content"]), np.uint8)
        self.mail = [message["content"] for message in row.get("mail") or []]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def _iter_blocks(batches: Batches) -> Iterator[_Block]:
    for batch in batches:
        for index in range(len(batch)):
            yield _Block(*batch.slice(index, 1).to_pylist())


def _store_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Write compressed blocks to a bucketed table so that joins do not shuffle them."""

    def build_blocks(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", block_bytes):
            content = b"".join(batch["text"].to_pylist())
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [pc.binary_length(batch["text"]).to_pylist()],
                    "n_bytes": [len(content)],
                    "content": [zstandard.compress(content, 3)],
                }
            )

    spark = texts_df.sparkSession
    table_name = f"blocks_{uuid4().hex}"
    table_dir = Location(spark, get_checkpoint_dir(spark)) / table_name
    block_schema = (
        "doc_ids array<long>, lengths array<long>, n_bytes long, content binary"
    )
    (
        map_batches(texts_df, build_blocks, block_schema)
        .withColumn("block", monotonically_increasing_id())
        .write.bucketBy(get_shuffle_partitions(texts_df), "block")
        .option("parquet.page.size.row.check.min", 1)
        .saveAsTable(table_name, "parquet", path=table_dir.path)
    )
    table_dir.remove_at_exit()
    blocks_df = spark.table(table_name)
    # The DataFrame retains the file locations and bucketing, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return blocks_df


def _with_messages(
    blocks_df: DataFrame, messages_df: DataFrame, payload_column: str
) -> DataFrame:
    messages = sort_array(
        collect_list(struct("route", col(payload_column).alias("content")))
    )
    return blocks_df.join(
        messages_df.groupBy("block").agg(messages.alias("mail")), "block", "left"
    )


def _emit_anchors(passages: PassageMatcher, buckets: int, batches: Batches) -> Batches:
    """Emit each block's distinct anchors in sorted order, weighted by distinct piece count.

    An anchor found in only one document has weight 1; all others have a weight of at least 2.
    """
    for block in _iter_blocks(batches):
        pieces = passages.cut(block.data, block.bounds)
        order = np.argsort(pieces.anchor)
        anchors = pieces.anchor[order]
        doc_indices = block.owners(pieces.start)[order]
        group_starts = run_starts(anchors)
        group_ids = parent_indices(run_lengths(anchors))
        is_multi_doc = np.minimum.reduceat(
            doc_indices, group_starts
        ) < np.maximum.reduceat(doc_indices, group_starts)
        shared_rows = order[is_multi_doc[group_ids]]
        group_ids = group_ids[is_multi_doc[group_ids]]
        fingerprints = passages.fingerprints(
            block.data, pieces.start[shared_rows], pieces.windows[shared_rows]
        )
        n_distinct = np.bincount(
            group_ids[np.unique(fingerprints, return_index=True)[1]],
            None,
            len(group_starts),
        )
        weights = n_distinct.clip(1 + is_multi_doc, 2**16 - 1).astype(np.uint16)
        routes = _assign_buckets(anchors[group_starts] >> 32, buckets)
        sizes = run_lengths(routes)
        yield pa.record_batch(
            {
                "route": routes[run_starts(routes)],
                "block": np.full(len(sizes), block.number),
                "hashes": _to_binary_array(
                    anchors[group_starts].astype(np.uint32), sizes
                ),
                "weights": _to_binary_array(weights, sizes),
            }
        )


def _classify_anchors(hot_anchor: int, batches: Batches) -> Batches:
    """Classify each block's anchors as unique, shared or hot, one byte each in input order."""
    rows = collect_batches(batches)
    hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint32)
    weights = np.frombuffer(b"".join(rows["weights"].to_pylist()), np.uint16).astype(
        np.int64
    )
    _, group_ids = np.unique(hashes, return_inverse=True)
    total_weights = np.bincount(group_ids, weights)[group_ids]
    levels = np.select(
        [total_weights == 1, total_weights <= hot_anchor], [_UNIQUE, _SHARED], _HOT
    ).astype(np.uint8)
    sizes = pc.binary_length(rows["hashes"]).to_numpy() // hashes.itemsize
    row_starts = lengths_to_offsets(sizes)[:-1]
    yield pa.record_batch(
        {
            "route": rows["route"],
            "block": rows["block"],
            "levels": _to_binary_array(levels, sizes),
            "shared": np.add.reduceat(weights * (levels == _SHARED), row_starts),
            "hot": np.add.reduceat(weights * (levels == _HOT), row_starts),
        }
    )


@dataclass(frozen=True)
class _PieceShuffle:
    """Routes pieces to buckets. Regular buckets have routes >= 0; salted buckets have routes < 0."""

    passages: PassageMatcher
    bucket_pieces: int
    buckets: int
    hot_buckets: int
    salts: int

    def send_pieces(self, batches: Batches) -> Batches:
        """Deduplicate within each block and route its remaining shared pieces to buckets."""
        for block in _iter_blocks(batches):
            pieces = self.passages.cut(block.data, block.bounds)
            order = np.argsort(pieces.anchor)
            anchor_levels = np.frombuffer(b"".join(block.mail), np.uint8)
            piece_levels = np.repeat(anchor_levels, run_lengths(pieces.anchor[order]))
            for duplicates, remaining in self._settled(
                block, pieces, order[piece_levels == _SHARED]
            ):
                yield _group_repeats_by_block(duplicates)
                yield self._onward(
                    remaining, _assign_buckets(remaining["key"], self.buckets)
                )
            for duplicates, remaining in self._settled(
                block, pieces, order[piece_levels == _HOT]
            ):
                yield _group_repeats_by_block(duplicates)
                yield from self._send_windows(
                    remaining, hash((block.number,)) % self.salts
                )

    def settle_bucket(self, batches: Batches) -> Batches:
        """Emit a bucket's duplicates. Salted buckets also forward their remaining pieces."""
        rows = collect_batches(batches)
        duplicates, remaining = self.passages.settle_pieces(self._unpacked(rows))
        if rows["route"][0].as_py() < 0:
            yield self._onward(
                remaining, _assign_buckets(remaining["key"], self.hot_buckets)
            )
        else:
            duplicates = np.concatenate(
                [duplicates, self.passages.settle_windows(remaining)]
            )
        yield _group_repeats_by_block(duplicates)

    def _settled(
        self, block: _Block, pieces: AnchoredPieces, piece_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        doc_ids = block.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()
        for rows in _iter_chunks(piece_indices, self.bucket_pieces):
            records = self.passages.records(
                block.data, AnchoredPieces(*(field[rows] for field in pieces))
            )
            records["doc"], records["block"] = (
                doc_ids[block.owners(records["start"])],
                block.number,
            )
            yield self.passages.settle_pieces(records)

    def _send_windows(self, records: np.ndarray, salt: int) -> Batches:
        for chunk in _iter_chunks(
            records, ceil(self.bucket_pieces / (1 + self.passages.max_lead / 2))
        ):
            duplicates, remaining = self.passages.settle_pieces(
                self.passages.single_windows(chunk)
            )
            salted_buckets = (
                _assign_buckets(remaining["key"], self.hot_buckets) + salt
            ) % self.hot_buckets
            yield _group_repeats_by_block(duplicates)
            yield self._onward(remaining, -1 - salted_buckets)

    def _onward(self, records: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
        """Serialize records into one message per route.

        Fields are stored in columnar order, separately from the text, for better compression.
        """
        order = np.argsort(routes, stable=True)
        routes, records = routes[order], records.take(order)
        fields, contents = self.passages.split(records)
        offsets = lengths_to_offsets(
            records["windows"].astype(np.int64) + self.passages.length - 1
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        return _messages_to_batch(
            {
                "route": routes[start],
                "fields": compress(fields[start:end].T.tobytes()),
                "content": compress(contents[offsets[start] : offsets[end]]),
            }
            for start, end in pairwise(lengths_to_offsets(run_lengths(routes)))
        )

    def _unpacked(self, rows: pa.RecordBatch) -> np.ndarray:
        def decompress_column(column: str) -> list[np.ndarray]:
            parts = map(
                zstandard.ZstdDecompressor().decompress, rows[column].to_pylist()
            )
            return [np.frombuffer(part, np.uint8) for part in parts]

        width = self.passages.record.fields["content"][1]
        fields = np.hstack(
            [part.reshape(width, -1) for part in decompress_column("fields")]
        )
        return self.passages.joined(
            fields.T, np.concatenate(decompress_column("content"))
        )


def _group_repeats_by_block(duplicates: np.ndarray) -> pa.RecordBatch:
    """Build one message per block, sorted so that task retries produce identical output."""
    duplicates = duplicates.take(np.lexsort((duplicates["start"], duplicates["block"])))
    positions = duplicates[list(_POSITION_DTYPE.names)].astype(_POSITION_DTYPE)
    return _messages_to_batch(
        {"block": duplicates["block"][start], "content": positions[start:end].tobytes()}
        for start, end in pairwise(lengths_to_offsets(run_lengths(duplicates["block"])))
    )


def _messages_to_batch(messages: Iterable[dict]) -> pa.RecordBatch:
    columns = {
        "route": pa.int64(),
        "block": pa.int64(),
        "fields": pa.binary(),
        "content": pa.binary(),
    }
    return pa.RecordBatch.from_pylist(list(messages), pa.schema(columns))


def _remove_repeated_spans(min_length: int, batches: Batches) -> Batches:
    for block in _iter_blocks(batches):
        duplicates = np.frombuffer(b"".join(block.mail), _POSITION_DTYPE)
        starts = np.sort(duplicates["start"]).astype(np.int64)
        ends = (
            np.sort(duplicates["start"] + duplicates["windows"]).astype(np.int64)
            + min_length
            - 1
        )
        doc_indices = block.owners(starts)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        doc_indices = doc_indices[is_span_start]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        n_bytes = np.diff(block.bounds)
        doc_starts = block.bounds[doc_indices]
        n_removed = np.bincount(doc_indices, ends - starts, len(n_bytes)).astype(
            np.int64
        )
        spans = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(doc_indices, minlength=len(n_bytes))),
            pa.StructArray.from_arrays(
                [starts - doc_starts, ends - doc_starts], ["start", "end"]
            ),
        )
        yield pa.record_batch(
            [
                block.doc_ids,
                n_bytes,
                spans,
                _to_binary_array(block.data[keep_mask], n_bytes - n_removed),
            ],
            ["doc_id", "n_bytes", "spans", "kept"],
        )


def _assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 32-bit keys into equal-width buckets, preserving sort order."""
    return (keys.astype(np.uint64) * np.uint64(buckets) >> 32).astype(np.int64)


def _to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive slices of ``sizes`` elements and return their raw bytes."""
    offsets = (lengths_to_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
