"""Tokenize documents and split them into chunks that fit in a training sequence."""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from fleetloom.llm.arrays import lengths_to_offsets, parent_indices, positions_in_list
from fleetloom.llm.tasks import Batches, map_batches, slice_batches, sanitize_text
from fleetloom.llm.words import TOKEN_IDS_TYPE, TokenCache, Words

_ID_TYPE = np.dtype("<u4")
_SEPARATOR = "\n"

# A tokenizer is considered whitespace-insensitive if it encodes this the same whole and word by word.
_PROBE_TEXT = " It's  a\tprobe,\r\nof the 12 3 kinds\n\n- (é)\x0b. .\x0cNew York "


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split every ``max_length`` tokens.

    Returns doc_id, piece (the zero-based chunk index), start, length and token_ids (packed as
    little-endian uint32). A null or empty text yields one chunk containing only ``eos_token_id``.
    Each row is chunked independently, even with a null or duplicate id, and other columns are
    ignored. Empty input yields no chunks.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_partition(batches: Batches) -> Batches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _get_encoder(broadcast_definition.value)
        for batch in slice_batches(batches, "text"):
            token_ids = encode(batch["text"].cast(pa.string()))
            yield _build_chunk_batch(
                batch["doc_id"], token_ids, max_length, eos_token_id
            )

    texts_df = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return map_batches(
        texts_df,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return an encoder, cached per Python worker so its word cache is reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    full_text_ids, *ids_per_word = encode([_PROBE_TEXT, *_PROBE_TEXT.split()])
    if full_text_ids != [
        token_id for word_ids in ids_per_word for token_id in word_ids
    ]:
        return lambda texts: pa.array(encode(texts.to_pylist()), TOKEN_IDS_TYPE)
    # Encoding words as one string instead of individually halves the cost; a special token delimits them.
    tokenizer.add_special_tokens([_SEPARATOR])

    def encode_words(words: list[str]) -> pa.ListArray:
        token_ids = np.array(*encode([_SEPARATOR.join([*words, ""])]), np.int32)
        word_ends = np.flatnonzero(token_ids == tokenizer.token_to_id(_SEPARATOR))
        lengths = np.diff(word_ends, prepend=-1) - 1
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.delete(token_ids, word_ends)
        )

    cache = TokenCache(encode_words)
    return lambda texts: cache.encode(Words.of(pc.ascii_split_whitespace(texts)))


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, max_length: int, eos_token_id: int
) -> pa.RecordBatch:
    doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy().astype(_ID_TYPE),
        np.cumsum(doc_lengths),
        eos_token_id,
    )
    chunk_counts = doc_lengths // max_length + 1
    doc_idx = parent_indices(chunk_counts)
    chunk_idx = positions_in_list(chunk_counts)
    start = chunk_idx * max_length
    length = np.minimum(doc_lengths[doc_idx] + 1 - start, max_length)
    byte_offsets = (lengths_to_offsets(length) * _ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
            "length": length,
            "token_ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )
