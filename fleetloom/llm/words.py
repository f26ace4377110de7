"""Dictionary-encode texts by word so that expensive operations run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetloom.llm.arrays import lengths_to_offsets

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 512


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts.

    Text ``i`` consists of the ``distinct`` words at indices ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode one list of words per text, dropping empty words."""
        words = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        encoded = words.dictionary_encode()
        codes = np.delete(encoded.indices.to_numpy(), empty_indices)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_indices, offsets)
        )


class TokenCache:
    """Tokenizes texts word by word, caching each word's token ids with FIFO eviction."""

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], size: int = _CACHE_BYTES
    ):
        self._encode = encode
        self._size = size
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, words: Words) -> pa.ListArray:
        """Return the token ids of each text."""
        ids_by_word = self._ids_of(words.distinct).take(words.codes)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._size:
            n_evicted = len(self._words) // 4 + 1
            self._words, self._ids = self._words[n_evicted:], self._ids[n_evicted:]
        word_indices = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            self._encode(misses[start : start + _WORDS_PER_CALL].to_pylist())
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)
