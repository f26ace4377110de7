"""Word shingling, MinHash sketches, and pairwise set comparison within a small bucket."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fleetloom.llm.arrays import is_run_start, parent_indices, run_lengths, splitmix64
from fleetloom.llm.words import Words

MINHASH_NUM_PERMUTATIONS = 64
MINHASH_VALUE_BYTES = 4

# One multiplier per MinHash value. Multiplying by an odd number permutes the 64-bit hash space.
_PERMUTATIONS = splitmix64(np.arange(1, MINHASH_NUM_PERMUTATIONS + 1, dtype=np.uint64))[
    :, None
] | np.uint64(1)
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_SIZE = 2048


def hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's lowercased ``width``-word shingles.

    Words are split on whitespace. A text with fewer than ``width`` words produces one shingle, and
    a text with no words produces none.
    """
    words = Words.of(pc.utf8_split_whitespace(texts))
    vocab = pc.utf8_lower(words.distinct).cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.codes
    ]
    for start, end in pairwise(words.offsets.tolist()):
        window = min(width, max(end - start, 1))
        shingles = hashes[start : end - window + 1]
        for shift in range(1, window):
            shingles = (
                shingles * _WORD_HASH_MULTIPLIER
                + hashes[start + shift : end - window + 1 + shift]
            )
        shingles = np.sort(shingles)
        yield shingles[is_run_start(shingles)]


def shingle_lists(width: int, texts: pa.Array) -> pa.ListArray:
    """Return the output of ``hash_shingles`` as an Arrow list array."""
    return pa.array(
        [shingles.view(np.int64) for shingles in hash_shingles(texts, width)],
        pa.list_(pa.int64()),
    )


def signatures(width: int, texts: pa.Array) -> pa.StructArray:
    """Compute the 128-bit ``digest``, ``size`` and MinHash ``sketch`` of each text's shingle set.

    Two sketches match at a given position with probability equal to the sets' Jaccard similarity.
    """
    rows = []
    for shingles in hash_shingles(texts, width):
        minhashes = np.full(
            MINHASH_NUM_PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64
        )
        for start in range(0, len(shingles), _CHUNK_SIZE):
            minhashes = np.minimum(
                minhashes,
                (_PERMUTATIONS * shingles[start : start + _CHUNK_SIZE]).min(axis=1),
            )
        rows.append(
            (
                xxh3_128_digest(shingles),
                len(shingles),
                minhashes.astype("<u4").tobytes(),
            )
        )
    fields = {"digest": pa.binary(), "size": pa.int64(), "sketch": pa.binary()}
    return pa.array(rows, pa.struct(fields))


def count_sketch_matches(sketches: pa.Array) -> np.ndarray:
    """Count the positions with equal MinHash values for every pair of sketches."""
    minhashes = np.frombuffer(b"".join(sketches.to_pylist()), "<u4").reshape(
        -1, MINHASH_NUM_PERMUTATIONS
    )
    blocks = [
        (minhashes[start : start + 32, None] == minhashes).sum(axis=2, dtype=np.uint8)
        for start in range(0, len(minhashes), 32)
    ]
    return np.concatenate(blocks)


def pairwise_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every pair of sets. Only off-diagonal entries are valid."""
    values = sets.flatten().to_numpy()
    intersection_sizes = np.zeros((len(sets), len(sets)))
    order = np.argsort(values)
    counts = run_lengths(values[order])
    rows = parent_indices(sets.value_lengths().to_numpy())[order][
        np.repeat(counts > 1, counts)
    ]
    columns = parent_indices(counts[counts > 1])
    n_columns = np.count_nonzero(counts > 1)
    for start in range(0, n_columns, _CHUNK_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _CHUNK_SIZE]))
        membership = np.zeros(
            (len(sets), min(_CHUNK_SIZE, n_columns - start)), np.float32
        )
        membership[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += membership @ membership.T
    return intersection_sizes
