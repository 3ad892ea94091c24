"""Parse the vocabulary and settings of a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

# Protobuf field numbers and enum values from sentencepiece_model.proto.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Merges with higher scores are applied first."""

    text: str
    score: float
    kind: PieceType

    @classmethod
    def parse(cls, message: bytes) -> "Piece":
        """Parse a piece from its serialised protobuf message."""
        fields = dict(_fields(message))
        (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
        return cls(
            fields[_TEXT].decode(),
            score,
            PieceType(fields.get(_KIND, PieceType.NORMAL)),
        )

    @property
    def byte(self) -> int:
        """The integer value of a byte piece such as ``<0x0A>``."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    """A lossless BPE model that preserves all characters and spaces, with byte fallback for rare characters."""

    pieces: tuple[Piece, ...]
    adds_leading_space: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a ``.model`` file. Unsupported models raise ``ValueError`` to prevent incorrect encoding."""
        fields = list(_fields(content))
        pieces = tuple(
            Piece.parse(value)
            for field_number, value in fields
            if field_number == _PIECES
        )
        trainer, normaliser, denormaliser = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        unsupported_checks = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "rewrites characters": normaliser.get(_CHARACTER_MAP)
            or denormaliser.get(_CHARACTER_MAP),
            "drops spaces": normaliser.get(_SQUEEZE_SPACES, True),
            "marks the ends of words": trainer.get(_SPACE_AS_SUFFIX),
            "does not mark spaces": not normaliser.get(_ESCAPE_SPACES, True),
            "has user-defined pieces": any(
                piece.kind is PieceType.USER_DEFINED for piece in pieces
            ),
            "has unused pieces": any(
                piece.kind is PieceType.UNUSED for piece in pieces
            ),
        }
        if errors := [
            reason for reason, failed in unsupported_checks.items() if failed
        ]:
            raise ValueError(
                f"unsupported SentencePiece model: it {' and '.join(errors)}"
            )
        unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
        return cls(pieces, bool(normaliser.get(_DUMMY_PREFIX, True)), unknown_surface)

    def of_kind(self, kind: PieceType) -> dict[int, Piece]:
        """Return the pieces of the given type, keyed by token id."""
        return {
            token_id: piece
            for token_id, piece in enumerate(self.pieces)
            if piece.kind is kind
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        elif wire_type in (1, 2, 5):
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        else:
            raise ValueError("not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("not a SentencePiece model")
