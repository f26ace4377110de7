"""Find and collapse periodic runs: consecutive repeats of a word sequence of any length.

Documents are processed independently, so there is no shuffle. Most words in ordinary text cannot
belong to a run, and a hash-based prefilter discards them with no false negatives. The exact runs
are then computed from the Lyndon arrays of the remaining segments.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, reduce, struct, when

from fleetloom.llm.arrays import lengths_to_offsets, parent_indices, splitmix64
from fleetloom.llm.lyndon import find_maximal_runs
from fleetloom.llm.tasks import map_texts, sanitize_text
from fleetloom.llm.words import Words

# Word delimiters: space and the characters from tab through carriage return.
WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"

_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def find_periodic_runs(
    docs: DataFrame,
    text_column: str = "text",
    min_length: int = 24,
    min_repeats: int = 3,
) -> DataFrame:
    """Add each text's ``runs`` and a ``collapsed`` text with every run reduced to one period.

    A run is a maximal periodic span of words: no adjacent word continues its smallest period. It is
    reported if it has at least ``min_length`` words and ``min_repeats`` full periods. ``runs``
    lists each start, length and period in words, ordered by start and then period; runs may overlap
    or nest. Words after the first period of any run are removed along with their preceding
    whitespace. The rest of the text is unchanged.

    Rows are processed independently, including duplicates, and texts are never truncated. Null text
    is treated as empty and has no runs. Empty input returns no rows. Existing ``runs`` and
    ``collapsed`` columns are replaced; all others are preserved.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice")
    find_runs = partial(
        _find_and_collapse_runs, max(min_length, min_repeats), min_repeats
    )
    result = map_texts(docs.sparkSession, text_column, find_runs, _RESULT_SCHEMA)
    # The UDF returns collapsed text only for rows that change; the rest fall back to the input.
    result_with_text = struct(
        result.alias("found"), sanitize_text(text_column).alias("text")
    )
    return docs.withColumn("runs", result_with_text).withColumns(
        {
            "collapsed": coalesce("runs.found.collapsed", "runs.text"),
            "runs": col("runs.found.runs"),
        }
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return reduce(runs, get(runs, 0), pick_more_repeated)


def _find_and_collapse_runs(
    min_length: int, min_repeats: int, texts: pa.Array
) -> pa.StructArray:
    words = Words.of(pc.ascii_split_whitespace(texts))
    doc_indices = parent_indices(np.diff(words.offsets))
    # A run shifted by one period matches itself over at least this many words.
    candidates = _find_repeated_window_positions(
        words.codes, doc_indices, min_length - min_length // min_repeats
    )
    breaks = (
        np.flatnonzero(
            (np.diff(candidates) > 1) | (np.diff(doc_indices[candidates]) > 0)
        )
        + 1
    )
    symbols = np.insert(words.codes[candidates], breaks, -1 - np.arange(len(breaks)))
    start, length, period = find_maximal_runs(symbols, min_length, min_repeats).T
    start = np.insert(candidates, breaks, -1)[start]

    run_counts = np.bincount(doc_indices[start], minlength=len(texts))
    drop_mask = _coverage_mask(start + period, start + length, len(doc_indices))
    collapsed = [None] * len(texts)
    for row in np.flatnonzero(run_counts):
        row_drop_mask = drop_mask[words.offsets[row] : words.offsets[row + 1]]
        collapsed[row] = _remove_words(texts[row].as_buffer(), row_drop_mask)
    runs = pa.StructArray.from_arrays(
        [start - words.offsets[doc_indices[start]], length, period], _RUN_FIELDS
    )
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(lengths_to_offsets(run_counts), runs),
            pa.array(collapsed, pa.string()),
        ],
        ["runs", "collapsed"],
    )


def _find_repeated_window_positions(
    codes: np.ndarray, doc_indices: np.ndarray, width: int
) -> np.ndarray:
    """Return the positions covered by a ``width``-word window that repeats within its document.

    Hash collisions may add false positives.
    """
    hashes = splitmix64((doc_indices << 32 | codes).view(np.uint64))
    span = 1
    while span < width:
        shift = min(span, width - span)
        hashes = splitmix64(hashes[:-shift]) + hashes[shift:]
        span = span + shift
    # Pack each position into the low bits so that a plain sort is enough to group equal windows.
    position_bits = len(hashes).bit_length()
    windows = np.sort(hashes << position_bits | np.arange(len(hashes), dtype=np.uint64))
    matches = np.flatnonzero((windows[1:] ^ windows[:-1]) >> position_bits == 0)
    starts = (
        windows[np.concatenate([matches, matches + 1])] & (2**position_bits - 1)
    ).astype(np.int64)
    return np.flatnonzero(_coverage_mask(starts, starts + width, len(codes)))


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _remove_words(text: pa.Buffer, drop_mask: np.ndarray) -> bytes:
    data = np.frombuffer(text, np.uint8)
    in_word = np.append(_IS_WORD_BYTE[data], False)
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    sizes = np.diff(word_ends, prepend=0, append=len(data))
    return data[np.repeat(np.append(~drop_mask, True), sizes)].tobytes()
