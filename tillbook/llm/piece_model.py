"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

from tillbook.errors import SettingError

# Piece type and model type enum values, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

SPACE_MARK = "▁"


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the model file."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """The vocabulary and encoding settings of a SentencePiece model."""

    pieces: list[Piece]
    algorithm: int
    adds_prefix: bool
    squeezes_spaces: bool
    character_rules: bytes


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a model file, raising ``SettingError`` if encoding with it would be incorrect."""
    sections = {1: [], 2: [], 3: []}
    for field_number, value in _fields(model_bytes):
        sections.get(field_number, []).append(value)
    trainer_spec, normalizer_spec = (
        dict(_fields(b"".join(sections[field_number]))) for field_number in (2, 3)
    )
    pieces = [
        Piece(
            fields[1].decode(),
            *struct.unpack("<f", fields.get(2, bytes(4))),
            fields.get(3, NORMAL),
        )
        for fields in (dict(_fields(piece)) for piece in sections[1])
    ]
    normal_texts = {piece.text for piece in pieces if piece.kind == NORMAL}
    requirements = {
        "be a unigram or BPE model": trainer_spec.get(3, UNIGRAM) in (UNIGRAM, BPE),
        "have a piece for unknown text": any(piece.kind == UNKNOWN for piece in pieces),
        "mark spaces before words": normalizer_spec.get(5, True)
        and not trainer_spec.get(24),
        "have no unused pieces": all(piece.kind != UNUSED for piece in pieces),
        "have no unmarked space in a user-defined piece": not any(
            piece.kind == USER_DEFINED and " " in piece.text for piece in pieces
        ),
        "have a piece for each character of its pieces": normal_texts.issuperset(
            "".join(normal_texts)
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise SettingError(f"The SentencePiece model must {' and '.join(unmet)}.")
    return PieceModel(
        pieces,
        algorithm=trainer_spec.get(3, UNIGRAM),
        adds_prefix=bool(normalizer_spec.get(3, True)),
        squeezes_spaces=bool(normalizer_spec.get(4, True)),
        character_rules=normalizer_spec.get(2, b""),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag % 8 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag % 8 == 2
                else (4 if tag % 8 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag // 8, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] - 0x80) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
