"""SentencePiece encoding and decoding for DataFrames, built on the tokenizers library.

Texts are split at spaces that no piece in the model can span. Words missing from a worker's cache
are encoded in multithreaded batches, and each is checked against the sentencepiece library. This
verifies parity for every text in full while encoding only the distinct words.
"""

import os
import re
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetloom.llm.arrays import lengths_to_offsets
from fleetloom.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from fleetloom.llm.tasks import map_texts, prepare_session
from fleetloom.llm.words import TOKEN_IDS_TYPE, TokenCache, Words

# Sentinel appended to a word's cached ids when the two libraries encode it differently.
_AMBIGUOUS_ID = -1
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame, model_file: str, text_column: str = "text", threads: int = 2
) -> DataFrame:
    """Tokenize each text in full and add its ``token_ids``, using ``threads`` threads per task.

    Also adds ``parity`` (the sentencepiece library produces the same ids) and ``round_trip``
    (decoding restores the text). The round trip fails if the model normalises the text or the text
    contains the space marker U+2581. Null and empty texts have no token ids. Encoding depends only
    on the text, so duplicate rows and null ids need no special handling. Empty input returns no
    rows, and existing columns with the same name as an added column are replaced.
    """
    model_broadcast = _broadcast_model(docs, model_file)

    def encode(texts: pa.Array) -> pa.StructArray:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        codec = _get_cached_codec(model_broadcast.value)
        ids, parity = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, parity, pc.equal(codec.decode(ids), texts)], output_columns
        )

    output_columns = ["token_ids", "parity", "round_trip"]
    output_schema = "token_ids array<int>, parity boolean, round_trip boolean"
    encoded_df = docs.withColumn(
        output_columns[0],
        map_texts(docs.sparkSession, text_column, encode, output_schema),
    )
    return encoded_df.withColumns(
        {name: col(output_columns[0])[name] for name in output_columns}
    )


def decode_ids(
    df: DataFrame,
    model_file: str,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each list of token ids into ``text_column``.

    A null list is treated as empty. Control ids produce no text, null or out-of-vocabulary ids
    decode as the unknown token, and each invalid UTF-8 byte becomes U+FFFD. Empty input returns no
    rows.
    """
    model_broadcast = _broadcast_model(df, model_file)

    def decode(ids: pa.Array) -> pa.Array:
        return _get_cached_codec(model_broadcast.value).decode(ids)

    prepare_session(df.sparkSession)
    return df.withColumn(text_column, arrow_udf(decode, "string")(ids_column))


class PieceCodec:
    """Encodes and decodes Arrow arrays with the serialized SentencePiece model in ``content``."""

    def __init__(self, content: bytes):
        self._model = PieceModel.parse(content)
        self._original = SentencePieceProcessor(model_proto=content)
        self._cache = TokenCache(self._encode_and_verify)
        self._by_word = self._model.keeps_words_apart
        self._surfaces = pa.array(self._model.surfaces(), pa.binary())
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in self._model.pieces]
        )
        self._is_marked = np.array(
            [piece.text[:1] == SPACE_MARKER for piece in self._model.pieces]
        )

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and whether they match the sentencepiece library's."""
        encoded = self._cache.encode(Words.of(_pretokenize(texts, self._by_word)))
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        mismatch_positions = np.flatnonzero(ids == _AMBIGUOUS_ID)
        mismatches_before = np.searchsorted(mismatch_positions, offsets)
        id_lists = pa.ListArray.from_arrays(
            offsets - mismatches_before, np.delete(ids, mismatch_positions)
        )
        return id_lists, np.diff(mismatches_before) == 0

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._original.unk_id()
        )
        # A multi-byte character cannot span a control id, so split at control ids too.
        segment_offsets = np.union1d(offsets, np.flatnonzero(self._is_control[ids]))
        segment_bytes = pc.binary_join(
            pa.ListArray.from_arrays(segment_offsets, self._surfaces.take(ids)), b""
        )
        segments = list(map(_decode_utf8, segment_bytes.to_pylist()))
        texts = [
            "".join(segments[start:end])[
                self._dummy_spaces(ids[segment_offsets[start] : segment_offsets[end]]) :
            ]
            for start, end in pairwise(np.searchsorted(segment_offsets, offsets))
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._model.tokenizer()

    def _encode_and_verify(self, prefixed_words: list[str]) -> pa.ListArray:
        words = [word[1:] for word in prefixed_words]
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        expected = self._original.encode(words, num_threads=1)
        verified = [
            ids if (ids := encoding.ids) == expected_ids else [*ids, _AMBIGUOUS_ID]
            for encoding, expected_ids in zip(encodings, expected)
        ]
        return pa.array(verified, TOKEN_IDS_TYPE)

    def _dummy_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from space markers but are not part of the text."""
        if not (self._model.add_dummy_prefix or self._model.remove_extra_whitespace):
            return 0
        n_spaces = 0
        for token_id in ids:
            has_marker = int(self._is_marked[token_id])
            n_spaces += has_marker
            has_text = len(self._surfaces[token_id].as_py()) > has_marker
            if has_text or (has_marker and not self._model.remove_extra_whitespace):
                break
        return n_spaces


def _pretokenize(texts: pa.Array, split_words: bool) -> pa.ListArray:
    """Prepend a space to each text and, if ``split_words``, split before each inner run of spaces."""
    prefixed_texts = pc.binary_join_element_wise(" ", texts, "")
    text_offsets = lengths_to_offsets(pc.binary_length(prefixed_texts).to_numpy())
    content = prefixed_texts.buffers()[2]
    data = np.frombuffer(content, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_words:
        is_space = data == ord(" ")
        is_boundary[1:-1] = (
            is_space[1:] & ~is_space[:-1] & (data[:-1] != SPACE_MARKER.encode()[-1])
        )
        is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), content
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", content.decode(errors="surrogateescape")
        )


def _broadcast_model(df: DataFrame, model_file: str):
    content = Path(model_file).read_bytes()
    PieceModel.parse(content)
    return df.sparkSession.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def _get_cached_codec(content: bytes) -> PieceCodec:
    """Return one codec per Python worker so that its token cache is reused across tasks."""
    return PieceCodec(content)
