"""Parse a SentencePiece model file and rebuild its tokenizer with the tokenizers library."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers

SPACE_MARKER = "▁"

_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10
_IMPOSSIBLE_SCORE = -1e6


class PieceType(IntEnum):
    """SentencePiece piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a serialized ModelProto. Field numbers and defaults follow its public schema."""
        model = _parse_protobuf_fields(model_bytes)
        trainer, normalizer = (
            _parse_settings(b"".join(model[field])) for field in (2, 3)
        )
        pieces = [
            Piece(
                entry[1].decode(),
                *struct.unpack("<f", entry.get(2, bytes(4))),
                PieceType(entry.get(3, 1)),
            )
            for entry in map(_parse_settings, model[1])
        ]
        algorithm = trainer.get(3, _UNIGRAM)
        whitespace_as_suffix = trainer.get(24)
        escape_whitespace = normalizer.get(5, 1)
        if (
            not pieces
            or algorithm not in (_UNIGRAM, _BPE)
            or whitespace_as_suffix
            or not escape_whitespace
        ):
            raise ValueError(
                "Expected a unigram or BPE model that marks the starts of words"
            )
        return cls(
            pieces,
            is_unigram=algorithm == _UNIGRAM,
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()),
            character_map=normalizer.get(2, b""),
            add_dummy_prefix=bool(normalizer.get(3, 1)),
            remove_extra_whitespace=bool(normalizer.get(4, 1)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """Whether words can be encoded independently because no piece crosses a word boundary."""
        crosses_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return self.add_dummy_prefix and not crosses_words

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces this model's token ids."""
        unk_id = [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)
        tokenizer = Tokenizer(
            self._unigram(unk_id) if self.is_unigram else self._bpe(unk_id)
        )
        tokenizer.normalizer = self._normalizer()
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self.unknown_surface,
        }
        return [
            (
                bytes.fromhex(piece.text[3:5])
                if piece.kind == PieceType.BYTE
                else special_surfaces.get(
                    piece.kind, piece.text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for piece in self.pieces
        ]

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_whitespace:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def _unigram(self, unk_id: int) -> models.Model:
        """Build the unigram model. Literal text like '<s>' or '<0x41>' must not get a special id."""
        text_types = (PieceType.NORMAL, PieceType.USER_DEFINED)
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind in text_types
        }
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY

        def to_vocab_entry(piece: Piece, surface: bytes) -> tuple[str, float]:
            if piece.kind in text_types:
                return piece.text, piece.score
            if piece.kind != PieceType.BYTE:
                # Normalized text contains no spaces, so a space-prefixed entry can never match.
                return f" {piece.text}", 0.0
            if surface.isascii() and surface.decode() not in scores:
                return surface.decode(), unknown_score
            return piece.text, _IMPOSSIBLE_SCORE

        vocab = list(map(to_vocab_entry, self.pieces, self.surfaces()))
        return models.Unigram(vocab, unk_id, self.byte_fallback)

    def _bpe(self, unk_id: int) -> models.Model:
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        # On tied scores the leftmost merge goes first, which is the one with the longer left side.
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[unk_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = 0
        for i, byte in enumerate(message[offset : offset + 10]):
            value |= (byte & 0x7F) << 7 * i
            if byte < 0x80:
                offset += i + 1
                return value
        raise ValueError("The model file is cut short or no protobuf")

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
            continue
        size = read_varint() if wire_type == 2 else {1: 8, 5: 4}.get(wire_type)
        if size is None or offset + size > len(message):
            raise ValueError("The model file is cut short or no protobuf")
        fields[field_number].append(message[offset : offset + size])
        offset += size
    return fields


def _parse_settings(message: bytes) -> dict:
    return {
        field: values[-1] for field, values in _parse_protobuf_fields(message).items()
    }
