"""Per-task steps of passage deduplication: split text into pieces and sort their suffixes.

A *window* is a substring of the minimum passage length. Its *anchor* (minimizer) is the shorter
substring within it that has the smallest hash, so equal windows have equal anchors. Adjacent
windows usually share an anchor, and such a run of windows is a *piece*. Duplicates of a window can
occur only in pieces with the same anchor, so those pieces form an independent partition of the
corpus's suffix array.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    positions_in_list,
    run_lengths,
    splitmix64,
)
from fleetloom.llm.suffix_sort import sort_suffixes

# A run of windows also found in an earlier document: block, offset in the block and window count.
_REPEAT_DTYPE = np.dtype([("block", "i8"), ("start", "u4"), ("windows", "u1")])

_WORD_BYTES = 8
_MAX_ANCHOR_OFFSET = 26
_NO_WINDOW = 255
_CHUNK_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchoredPieces(NamedTuple):
    """Parallel arrays of each piece's start, window count, anchor offset and anchor hash."""

    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class PassageMatcher:
    """Finds duplicate windows of ``length`` bytes. Pieces are passed as ``record`` arrays."""

    length: int

    def __post_init__(self):
        if self.length < _WORD_BYTES:
            raise ValueError(
                f"A repeated passage must have at least {_WORD_BYTES} bytes"
            )

    @property
    def max_lead(self) -> int:
        """The maximum offset of an anchor within its window."""
        return min(_MAX_ANCHOR_OFFSET, self.length // 2 + 1, self.length - _WORD_BYTES)

    @property
    def record(self) -> np.dtype:
        """The dtype of a piece and its zero-padded bytes. Equal windows have the same ``key``."""
        content = ("content", "u1", self.length + self.max_lead)
        return np.dtype(
            [
                ("key", "u4"),
                ("lead", "u1"),
                ("doc", "i8"),
                *_REPEAT_DTYPE.descr,
                content,
            ]
        )

    def cut(self, data: np.ndarray, bounds: np.ndarray) -> AnchoredPieces:
        """Split the documents in ``data``, delimited by ``bounds``, into pieces."""
        words = _words(data)
        anchor_length = self.length - self.max_lead
        anchor_offsets = np.full(len(data) + 1, _NO_WINDOW, np.uint8)
        for chunk_start in range(0, len(data) - self.length + 1, _CHUNK_SIZE):
            chunk_end = min(chunk_start + _CHUNK_SIZE, len(data) - self.length + 1)
            hashes = _compute_hashes(
                words, slice(chunk_start, chunk_end + self.max_lead), anchor_length
            )
            anchor_offsets[chunk_start:chunk_end] = _sliding_argmin(
                hashes, self.max_lead + 1
            )
        tail_lengths = np.minimum(np.diff(bounds), self.length - 1)
        anchor_offsets[
            np.repeat(bounds[1:] - 1, tail_lengths) - positions_in_list(tail_lengths)
        ] = _NO_WINDOW
        edges = np.append(
            0,
            1
            + np.flatnonzero(
                (anchor_offsets[1:] != anchor_offsets[:-1] - 1)
                | (anchor_offsets[:-1] == 0)
            ),
        )
        is_valid = anchor_offsets[edges[:-1]] != _NO_WINDOW
        starts = edges[:-1][is_valid]
        anchor_hashes = splitmix64(
            _compute_hashes(words, starts + anchor_offsets[starts], anchor_length)
        )
        return AnchoredPieces(
            starts, np.diff(edges)[is_valid], anchor_offsets[starts], anchor_hashes
        )

    def fingerprints(
        self, data: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
    ) -> np.ndarray:
        """Hash each piece by its first and last window, which together cover all its bytes."""
        first_hashes, last_hashes = (
            _compute_hashes(_words(data), positions, self.length)
            for positions in (starts, starts + n_windows - 1)
        )
        return splitmix64(first_hashes) + last_hashes

    def records(self, data: np.ndarray, pieces: AnchoredPieces) -> np.ndarray:
        """Build records from the pieces and their bytes. The caller sets ``doc`` and ``block``."""
        width = self.length + self.max_lead
        records = np.zeros(len(pieces.start), self.record)
        records["key"], records["lead"] = pieces.anchor >> 32, pieces.lead
        records["start"], records["windows"] = pieces.start, pieces.windows
        content = sliding_window_view(np.pad(data, (0, width)), width)[pieces.start]
        records["content"] = content * self._filled(records)
        return records

    def split(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split records into a byte matrix of their metadata fields and their unpadded contents."""
        raw = records.view(np.uint8).reshape(len(records), records.itemsize)
        return (
            raw[:, : self.record.fields["content"][1]],
            records["content"][self._filled(records)],
        )

    def joined(self, fields: np.ndarray, contents: np.ndarray) -> np.ndarray:
        """Rebuild records from the output of ``split``."""
        raw = np.zeros((len(fields), self.record.itemsize), np.uint8)
        raw[:, : fields.shape[1]] = fields
        records = raw.ravel().view(self.record)
        records["content"][self._filled(records)] = contents
        return records

    def single_windows(self, records: np.ndarray) -> np.ndarray:
        """Explode pieces into one record per window, keyed by window hash instead of anchor."""
        data, rows, offsets, starts = self._windows(records)
        ones = np.ones(len(rows), np.uint8)
        keys = splitmix64(_compute_hashes(_words(data), starts, self.length))
        exploded = self.records(data, AnchoredPieces(starts, ones, ones, keys))
        exploded["doc"], exploded["block"] = (
            records["doc"][rows],
            records["block"][rows],
        )
        exploded["start"] = records["start"][rows] + offsets
        return exploded

    def settle_pieces(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate whole pieces by suffix sorting. Return duplicates and remaining records."""
        width = self.length + self.max_lead
        group_keys = (
            records["key"].astype(np.int64) << 16
            | records["lead"].astype(np.int64) << 8
        )
        is_duplicate = _matches_earlier_doc(
            records["content"].ravel(),
            np.arange(len(records)) * width,
            group_keys | records["windows"],
            records["doc"],
            width,
        )
        duplicates = records.compress(is_duplicate)
        return _build_repeat_records(
            duplicates["block"], duplicates["start"], duplicates["windows"]
        ), records.compress(~is_duplicate)

    def settle_windows(self, records: np.ndarray) -> np.ndarray:
        """Find duplicate windows across non-identical pieces by sorting each window's suffix."""
        records = records.take(_find_multi_doc_rows(records["key"], records["doc"]))
        data, rows, offsets, starts = self._windows(records)
        group_keys = (
            records["key"].astype(np.int64)[rows] << 8 | records["lead"][rows] - offsets
        )
        is_duplicate = _matches_earlier_doc(
            data, starts, group_keys, records["doc"][rows], self.length
        )
        rows = rows[is_duplicate]
        offsets = offsets[is_duplicate]
        n_windows = run_lengths(rows, offsets - np.arange(len(rows)))
        run_starts = lengths_to_offsets(n_windows)[:-1]
        duplicates = records.take(rows[run_starts])
        return _build_repeat_records(
            duplicates["block"], duplicates["start"] + offsets[run_starts], n_windows
        )

    def _filled(self, records: np.ndarray) -> np.ndarray:
        first_covering_window = (
            np.arange(1 - self.length, self.max_lead + 1).clip(min=0).astype(np.uint8)
        )
        return first_covering_window < records["windows"][:, None]

    def _windows(self, records: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the flattened content and the location of each window.

        A location consists of the record index, the offset in that record and the flattened offset.
        """
        rows = parent_indices(records["windows"])
        offsets = positions_in_list(records["windows"])
        return (
            records["content"].ravel(),
            rows,
            offsets,
            rows * (self.length + self.max_lead) + offsets,
        )


def _matches_earlier_doc(
    data: np.ndarray,
    starts: np.ndarray,
    group_keys: np.ndarray,
    doc_ids: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Flag suffixes sharing a ``depth``-byte prefix with one of a smaller doc id in their group."""
    rows = _find_multi_doc_rows(group_keys, doc_ids)
    is_duplicate = np.zeros(len(starts), bool)
    if len(rows):
        order, lcp = sort_suffixes(
            data, starts[rows], run_lengths(group_keys[rows]), depth
        )
        rows, is_new_prefix = rows[order], lcp < depth
        min_doc_ids = np.minimum.reduceat(doc_ids[rows], np.flatnonzero(is_new_prefix))
        is_duplicate[rows] = doc_ids[rows] > min_doc_ids[np.cumsum(is_new_prefix) - 1]
    return is_duplicate


def _find_multi_doc_rows(group_keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the row indices of groups that span multiple documents, ordered by group key."""
    rows = np.argsort(group_keys)
    sizes = run_lengths(group_keys[rows])
    doc_ids = doc_ids[rows]
    group_starts = lengths_to_offsets(sizes)[:-1]
    is_multi_doc = np.minimum.reduceat(doc_ids, group_starts) < np.maximum.reduceat(
        doc_ids, group_starts
    )
    return rows[np.repeat(is_multi_doc, sizes)]


def _build_repeat_records(
    block_ids: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> np.ndarray:
    records = np.empty(len(starts), _REPEAT_DTYPE)
    records["block"], records["start"], records["windows"] = (
        block_ids,
        starts,
        n_windows,
    )
    return records


def _words(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the 64-bit word starting at each byte offset."""
    return np.ndarray(max(len(data) - _WORD_BYTES + 1, 0), "<u8", data, strides=(1,))


def _compute_hashes(
    words: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    hashes = words[length - _WORD_BYTES :][starts] * _HASH_MULTIPLIER
    for offset in range(0, length - _WORD_BYTES, _WORD_BYTES):
        hashes += words[offset:][starts]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the leftmost minimum in each sliding window of ``width`` hashes."""
    positions = np.arange(len(hashes), dtype=np.uint64)
    minima, span = hashes >> 16 << 16 | positions, 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima - positions[: len(minima)]).astype(np.uint8)
