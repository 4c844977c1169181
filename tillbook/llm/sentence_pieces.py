"""Encode documents as SentencePiece ids with a finite-state transducer, and decode them."""

import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Columns,
    to_list_array,
    from_byte_buffer,
    map_rows,
    map_texts,
    to_byte_buffer,
)
from tillbook.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    USER_DEFINED,
    PieceModel,
    parse_model,
)
from tillbook.llm.transducer import compiled

# Larger slices repeat more words, and each distinct word's lattice is searched once per slice.
_BYTES_PER_SLICE = 4_000_000
_UNKNOWN_SURFACE = " ⁇ ".encode()
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame, model_path: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``ids`` and ``n_tokens``, and whether decoding restores the text.

    The ids match the SentencePiece library's, without BOS or EOS tokens. A null or empty text has
    no ids. ``round_trip`` is false only where the model is lossy: for a literal "▁", a
    character replaced by normalization, or an unknown character with no byte fallback. Rows are
    encoded independently, including those with null or duplicate ids.
    """
    model_bytes = Path(model_path).read_bytes()
    decoder = _Decoder(parse_model(model_bytes))

    def encode_batch(texts: pa.StringArray) -> Columns:
        ids = compiled(model_bytes).encode(texts)
        is_lossless = pc.equal(decoder.decode(ids), texts)
        return {"ids": ids, "n_tokens": ids.value_lengths(), "round_trip": is_lossless}

    schema = "ids array<int>, n_tokens bigint, round_trip boolean"
    return map_texts(docs, encode_batch, schema, carry, slice_size=_BYTES_PER_SLICE)


def decode_documents(
    encoded_df: DataFrame, model_path: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into ``text``. A null or empty list decodes to an empty string.

    Control ids produce no output. Unknown, null and out-of-range ids decode to " ⁇ ".
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = _Decoder(parse_model(Path(model_path).read_bytes()))
    ids_col = F.expr("coalesce(CAST(ids AS ARRAY<BIGINT>), array())")
    return map_rows(
        encoded_df,
        [ids_col],
        lambda ids: {"text": decoder.decode(ids)},
        "text string",
        carry,
    )


class _Decoder:
    """The inverse transducer. It has two states, because the first piece drops the prefix space.

    A model that collapses whitespace stays in the initial state until it emits non-empty output.
    """

    def __init__(self, model: PieceModel):
        surfaces, initial_surfaces = [], []
        strip_prefix_space = model.adds_prefix or model.squeezes_spaces
        for text, _, piece_type in [*model.pieces, ("", 0, None)]:
            is_text = piece_type in (NORMAL, USER_DEFINED)
            if is_text:
                surface = text.replace(SPACE_MARK, " ").encode()
            elif piece_type == BYTE:
                surface = bytes([int(text[1:-1], 16)])
            else:
                surface = b"" if piece_type == CONTROL else _UNKNOWN_SURFACE
            surfaces.append(surface)
            initial_surfaces.append(
                surface.removeprefix(b" " * (is_text and strip_prefix_space))
            )
        self.size = len(model.pieces)
        self.outputs = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self.is_visible = np.array([bool(surface) for surface in surfaces])
        self.opens_text = np.array(
            list(map(bool, initial_surfaces if model.squeezes_spaces else surfaces))
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        start_candidates = np.append(np.flatnonzero(self.opens_text[ids]), len(ids))
        # Split at control ids so that bytes on either side are not decoded as one character.
        segment_offsets = np.union1d(offsets, np.flatnonzero(~self.is_visible[ids]))
        text_starts = start_candidates[np.searchsorted(start_candidates, offsets[:-1])]
        ids[np.arange(len(ids)) <= np.repeat(text_starts, np.diff(offsets))] += (
            self.size + 1
        )
        data, byte_offsets = to_byte_buffer(self.outputs.take(ids))
        segments = pa.array(
            _decode_utf8_lossy(
                from_byte_buffer(data, byte_offsets[segment_offsets]).to_pylist()
            ),
            pa.string(),
        )
        return pc.binary_join(
            to_list_array(segments, np.searchsorted(segment_offsets, offsets)), ""
        )


def _decode_utf8_lossy(segments: list[bytes]) -> Iterator[str]:
    for segment in segments:
        try:
            yield segment.decode()
        except UnicodeDecodeError:
            yield _ESCAPED_BYTE.sub("�", segment.decode(errors="surrogateescape"))
