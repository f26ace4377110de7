"""Tests comparing rebuilt SentencePiece models with the sentencepiece library on whole texts."""

import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import normalizers

from fleetloom.llm.piece_codec import PieceCodec, decode_ids, encode_texts
from fleetloom.llm.piece_model import PieceType, PieceModel
from fleetloom.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    sentencepiece_ids,
    resolve_tokenizer_path,
)
from fleetloom.llm.words import TOKEN_IDS_TYPE
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    prose,
    table,
    with_colliding_columns,
)
from tests.support.landing import rows

TEXT_FRAGMENTS = [
    *SYLLABLES,
    *"   \n\t\0▁Á1語😀ﬁ\xa0",
    " " * 7,
    " " * 16,
    "<s>",
    "<unk>",
    "<0x41>",
]


def field(number: int, value: int | bytes) -> bytes:
    """Encode a single varint or length-delimited protobuf field."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, int):
        return encode_varint(8 * number) + encode_varint(value)
    return encode_varint(8 * number + 2) + encode_varint(len(value)) + value


def build_unigram_model(byte_fallback: bool, normalizer: bytes) -> bytes:
    """Build a serialized unigram model with a small vocabulary and synthetic scores."""
    rng = Random(14)
    vocab = {
        "▁",
        *"".join(SYLLABLES),
        *SYLLABLES,
        *(f"▁{syllable}" for syllable in SYLLABLES),
        *"<s>",
    }
    pieces = [("<unk>", 0, PieceType.UNKNOWN), ("<s>", 0, PieceType.CONTROL)]
    pieces += [(f"<0x{n:02X}>", 0, PieceType.BYTE) for n in range(256 * byte_fallback)]
    pieces += [(text, -rng.uniform(2, 9), PieceType.NORMAL) for text in sorted(vocab)]
    entries = (
        field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + field(3, piece_type)
        for piece, score, piece_type in pieces
    )
    return (
        b"".join(field(1, entry) for entry in entries)
        + field(2, field(35, byte_fallback))
        + normalizer
    )


MODEL_FACTORIES = {
    "bpe": lambda: Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes(),
    "bpe without prefix": lambda: MODEL_FACTORIES["bpe"]() + field(3, field(3, 0)),
    "unigram": lambda: build_unigram_model(True, field(3, field(4, 0))),
    "unigram without bytes": lambda: build_unigram_model(False, b""),
    "unigram with nfkc": lambda: build_unigram_model(
        True,
        field(
            3,
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec(),
        ),
    )
    + field(3, field(3, 1) + field(4, 1) + field(5, 1)),
}


@pytest.mark.parametrize("name", MODEL_FACTORIES)
def test_encode_and_decode_match_sentencepiece(name):
    model_bytes = MODEL_FACTORIES[name]()
    rng = Random(15)
    codec = PieceCodec(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 14)) for n in range(3000)]
    texts += [f"a{' ' * n}b" for n in range(70)]
    ids, parity = codec.encode(pa.array(texts))
    assert [
        pair
        for pair in zip(texts, ids.to_pylist())
        if pair[1] != reference.encode(pair[0])
    ] == []
    assert parity.all()
    id_lists = ids.to_pylist() + [
        rng.choices(range(min(len(reference), 300)), k=5) for _ in texts
    ]
    assert codec.decode(pa.array(id_lists, TOKEN_IDS_TYPE)).to_pylist() == list(
        map(reference.decode, id_lists)
    )


def test_encode_reports_parity_mismatch():
    codec = PieceCodec(MODEL_FACTORIES["bpe"]())
    codec._tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Lowercase(), normalizers.Prepend("▁")]
    )
    ids, parity = codec.encode(pa.array(["one word", "one Word", ""]))
    assert parity.tolist() == [True, False, True] and ids[0] == ids[1]


@pytest.mark.parametrize("content", [b"", b"\x0a\x7fshort", b"\xff" * 20])
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_edge_case_documents_round_trip(spark):
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    texts = [
        None,
        "",
        " ",
        " a  b \n",
        "\0😀\U0010ffff",
        prose(Random(16), 100_000),
        "x" * 50_000,
    ] * 2
    docs_df = with_colliding_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    decoded = decode_ids(
        encode_texts(docs_df, model_path), model_path, text_column="again"
    ).collect()
    assert len(decoded) == len(texts)
    assert all(
        row.parity and row.round_trip and row.again == (row.text or "")
        for row in decoded
    )
    assert (
        not encode_texts(make_documents(spark, [(1, "a▁b")]), model_path)
        .first()
        .round_trip
    )
    assert decode_ids(
        encode_texts(make_documents(spark, []), model_path), model_path
    ).isEmpty()


def test_decodes_null_control_and_invalid_ids(spark):
    ids_df = table(
        spark,
        enumerate([None, [1, 2], [None], [10**6], [3 + 0xC3]]),
        "n int, token_ids array<int>",
    )
    decoded = rows(
        decode_ids(ids_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)),
        "n",
        "text",
    )
    assert decoded == list(enumerate(["", "", " ⁇ ", " ⁇ ", "\ufffd"]))


def test_sample_corpus_ids_match_sentencepiece(spark, sample_data):
    corpus_dir = f"{sample_data}/sf0.01"
    reference = SentencePieceProcessor(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    assert rows(
        sentencepiece_ids(spark, corpus_dir),
        "doc_id",
        "token_ids",
        "parity",
        "round_trip",
    ) == [
        (doc_id, reference.encode(text), True, True)
        for doc_id, text in rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    ]
