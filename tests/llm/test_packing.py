"""Test token ids against the reference tokenizer, and packing against its invariants and lower bound."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from math import ceil
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_input_rows
from tillbook.errors import SettingError
from tillbook.llm.byte_bpe import byte_bpe
from tillbook.llm.packing import assemble_sequences, tokenize_and_split, pack
from tillbook.llm.packing_plan import Pattern, best_fit, plan_sequences
from tillbook.llm.queries import BYTE_BPE, packed_pieces, tokenizer_file

PATH = tokenizer_file(BYTE_BPE)
TOKENIZER_JSON = Path(PATH).read_text("utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
FRAGMENTS = [
    " ",
    " ",
    "\n",
    " ",
    " ",
    "a",
    "é",
    "'s",
    "'",
    "7",
    "!",
    "<|endoftext|>",
    "漢",
]


def reference_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            id_bytes = struct.pack(f"<{end - start}I", *ids[start:end])
            pieces.append((doc_id, piece_index, start, end - start, id_bytes))
    return pieces


def sequence_lengths(placements) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        byte_bpe(TOKENIZER_JSON).encode(pa.array(texts, pa.string())).to_pylist()
        == expected
    )


def test_bpe_libraries_agree_on_character_classes():
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 97),
        *range(0x10000, 0x32000, 97),
    ]
    texts = [
        "a{0}'s 1{0}'s !{0}'s {0}{0}\n\n{0}".format(chr(code_point))
        for code_point in code_points
    ]
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert byte_bpe(TOKENIZER_JSON).encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_uses_every_piece_once_and_respects_capacity(histogram):
    used_counts = Counter()
    for lengths, num_sequences in plan_sequences(histogram, 40):
        assert 0 < sum(lengths) <= 40 and num_sequences > 0
        for length in lengths:
            used_counts[length] += num_sequences
    assert used_counts == histogram


def test_exact_complements_use_fewer_sequences_than_best_fit():
    histogram = {4: 2, 3: 4}
    assert plan_sequences(histogram, 10) == [Pattern((4, 3, 3), 2)]
    assert sum(pattern.sequences for pattern in best_fit(histogram, 10)) == 3


def test_complement_is_limited_by_available_pieces():
    assert plan_sequences({4: 1, 2: 3}, 10) == [Pattern((4, 2, 2, 2), 1)]
    assert plan_sequences({4: 1, 2: 2}, 10) == [Pattern((4, 2, 2), 1)]


def test_residual_piece_is_placed_by_best_fit():
    assert sorted(plan_sequences({70: 1, 60: 1, 25: 1}, 100)) == [
        ((60,), 1),
        ((70, 25), 1),
    ]


def test_realistic_histogram_packs_close_to_lower_bound():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.5, 1)) % 2048 + 1 for _ in range(50_000)]
    num_sequences = sum(
        pattern.sequences for pattern in plan_sequences(Counter(lengths), 2048)
    )
    assert num_sequences <= 1.001 * sum(lengths) / 2048


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_packing_preserves_all_tokens(unusual_spark, rows):
    packed_df = pack(tokenize_and_split(documents(unusual_spark, rows), PATH, 64), 64)
    pieces = packed_df.collect()
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in pieces], reference_pieces(rows, 64)
    )
    lengths = sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in pieces
    )
    assert max(lengths, default=0) <= 64

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert [
        len(sequences[sequence_id].ids) // 4 for sequence_id in range(len(sequences))
    ] == lengths
    for row in pieces:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_sample_dataset_packs_within_one_sequence_of_lower_bound(spark, small_dir):
    rows = [
        (doc_id, row["text"])
        for doc_id, row in read_input_rows(small_dir, "documents").items()
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 2048)
    ]
    pieces = collect_rows(packed_pieces(spark, small_dir))
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = sequence_lengths((*piece[5:], piece[3]) for piece in pieces)
    assert max(lengths) == 2048
    assert len(lengths) <= ceil(sum(lengths) / 2048) + 1


def test_rejects_unsupported_tokenizer_and_oversized_pieces(spark):
    with pytest.raises(SettingError, match="byte-level"):
        tokenize_and_split(documents(spark, []), tokenizer_file("word_bpe_49k.json"))
    with pytest.raises(SettingError, match="1 pieces"):
        pack(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 65 AS length"), 64)
