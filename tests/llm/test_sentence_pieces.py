"""Compare the transducer with the SentencePiece library on the provided and synthetic models."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_input_rows
from tillbook.errors import SettingError
from tillbook.llm.batches import from_byte_buffer, to_byte_buffer
from tillbook.llm.piece_model import (
    BPE,
    BYTE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    parse_model,
)
from tillbook.llm.queries import PIECE_BPE, sentence_piece_ids, tokenizer_file
from tillbook.llm.sentence_pieces import decode_documents, encode_documents
from tillbook.llm.transducer import Normaliser, PieceTransducer, compiled

PATH = tokenizer_file(PIECE_BPE)
MODEL_BYTES = Path(PATH).read_bytes()
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL_BYTES)
# Characters that normalization expands, composes, deletes, maps to spaces or leaves unchanged.
NORMALIZATION_CHARS = (
    "aAeb  ▁Ａﬁ¨ｶﾞ漢\t\0\x01\xa0\u0301\u0302\u0323\u1100\u1161\u11a8\u200b\u3000"
)


def encode_length_delimited(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited Protocol Buffers field."""
    size = len(payload)
    header = [8 * field_number + 2]
    while size >= 0x80:
        size, low_bits = divmod(size, 0x80)
        header.append(0x80 + low_bits)
    return bytes([*header, size]) + payload


def build_model_proto(
    scores: dict[str, float],
    algorithm: int,
    add_dummy_prefix: int,
    remove_extra_whitespaces: int,
    byte_fallback=1,
    rules=None,
) -> bytes:
    """Serialize a model with the given pieces and a built-in SentencePiece normalization rule set.

    Pieces with a score of 0 are marked as user-defined.
    """
    pieces = [("<unk>", 0, UNKNOWN)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [
        (text, score, NORMAL if score else USER_DEFINED)
        for text, score in scores.items()
    ]
    entries = (
        encode_length_delimited(
            1,
            encode_length_delimited(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    trainer_spec = encode_length_delimited(
        2, bytes([0x18, algorithm, 0x98, 0x02, byte_fallback])
    )
    normalizer_spec = SentencePieceNormalizer(
        rule_name=rules or "identity"
    ).serialized_normalizer_spec()
    whitespace_flags = bytes(
        [0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces, 0x28, 1]
    )
    return (
        b"".join(entries)
        + trainer_spec
        + encode_length_delimited(3, normalizer_spec + whitespace_flags)
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text() | st.text("ate hn=-▁é\n", max_size=60), max_size=5))
def test_shortest_path_encoding_matches_reference(texts):
    actual = compiled(MODEL_BYTES).encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [REFERENCE_PROCESSOR.encode(text) for text in texts]


def test_encoding_of_long_unbroken_text_matches_reference():
    rng = random.Random(7)
    texts = [
        "a" * 300_001,
        " " * 50_000,
        "=-" * 20_000,
        "".join(rng.choices("acgt", k=50_000)),
    ]
    texts += [
        "".join(rng.choices("aeinrst", k=length)) for length in range(50, 400, 10)
    ]
    assert compiled(MODEL_BYTES).encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(("prefix", "squeeze"), [(1, 0), (1, 1), (0, 0), (0, 1)])
def test_synthetic_models_and_normalizers_match_reference(algorithm, prefix, squeeze):
    rng = random.Random(2 * prefix + squeeze)
    pieces = [
        *"ab▁é",
        *("".join(rng.choices("aab▁é", k=rng.randint(2, 4))) for _ in range(90)),
    ]
    # Merge priorities are random and often tied, so some pieces are unreachable.
    scores = {
        text: -rng.randint(1, 6) if algorithm == BPE else -rng.uniform(1, 9)
        for text in pieces
    }
    model_proto = build_model_proto(scores, algorithm, prefix, squeeze)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("aaabb  éz漢", k=rng.randrange(25))) for _ in range(300)
    ]
    texts += ["".join(rng.choices("aab é", k=length)) for length in (70, 200, 500)]

    actual = (
        PieceTransducer(parse_model(model_proto)).encode(pa.array(texts)).to_pylist()
    )
    for ids, expected in zip(actual, reference.encode(texts), strict=True):
        assert reference.decode(ids) == reference.decode(expected)
        # In a unigram model, any ordering of the same pieces has the same path cost.
        assert ids == expected if algorithm == BPE else sorted(ids) == sorted(expected)


@pytest.mark.parametrize("rules", [None, "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize(("prefix", "squeeze"), [(1, 0), (1, 1), (0, 0), (0, 1)])
def test_character_normalization_matches_reference(rules, prefix, squeeze):
    rng = random.Random(4)
    model_proto = build_model_proto({"a": -1}, UNIGRAM, prefix, squeeze, rules=rules)
    texts = [
        "".join(rng.choices(NORMALIZATION_CHARS, k=rng.randrange(9)))
        for _ in range(3000)
    ]
    texts.append("".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)])))
    reference = SentencePieceProcessor(None, model_proto)
    normalizer = Normaliser(parse_model(model_proto))

    for batch in (texts, [""], ["\x01"], ["plain"]):
        actual = from_byte_buffer(*normalizer.apply(*to_byte_buffer(pa.array(batch))))
        assert actual.to_pylist() == [
            reference.normalize(text).encode() for text in batch
        ]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("fallback", [0, 1])
def test_encodes_and_decodes_documents_with_normalization(
    spark, tmp_path, algorithm, fallback
):
    rng = random.Random(5)
    path = tmp_path / "made_up.model"
    scores = {
        text: -rng.uniform(1, 9) for text in [*"abefié▁", "▁a", "fi", "▁fi", "ab"]
    }
    path.write_bytes(build_model_proto(scores, algorithm, 1, 1, fallback, "nmt_nfkc"))
    reference = SentencePieceProcessor(str(path))
    rows = [
        (doc_id, "".join(rng.choices(NORMALIZATION_CHARS, k=rng.randrange(12))))
        for doc_id in range(300)
    ]
    rows += EDGE_CASE_ROWS

    encoded_df = encode_documents(documents(spark, rows), str(path))
    decoded_df = decode_documents(encoded_df, str(path), ["doc_id", "ids"])
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        collect_rows(decoded_df),
        [(doc_id, ids, reference.decode(ids)) for doc_id, ids in expected],
    )


@pytest.mark.parametrize(("prefix", "squeeze"), [(1, 0), (1, 1), (0, 0), (0, 1)])
def test_decoding_leading_spaces_matches_reference(spark, tmp_path, prefix, squeeze):
    rng = random.Random(6)
    path = tmp_path / "made_up.model"
    path.write_bytes(
        build_model_proto(
            {"▁": -1, "a": -2, "▁a": -3, "▁▁": -4}, BPE, prefix, squeeze, 0
        )
    )
    id_sequences = [rng.choices(range(5), k=rng.randrange(5)) for _ in range(200)]
    decoded_df = decode_documents(
        spark.createDataFrame(pa.table({"ids": id_sequences})), str(path), ["ids"]
    )
    reference = SentencePieceProcessor(str(path))
    assert_same_rows(
        collect_rows(decoded_df), [(ids, reference.decode(ids)) for ids in id_sequences]
    )


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    ("fallback", "rules"), [(1, None), (1, "nmt_nfkc_cf"), (0, "nfkc")]
)
def test_user_defined_pieces_match_reference(
    spark, tmp_path, algorithm, fallback, rules
):
    rng = random.Random(8)
    path = tmp_path / "made_up.model"
    scores = {
        text: -rng.uniform(0.01, 2)
        for text in [*"abfi>▁", "▁a", "ab", "ba", ">a", "bab"]
    }
    # These overlap, share prefixes, and contain characters that are out of vocabulary or get normalized.
    user_pieces = ["<A>", "<A>b", "<ﬁ>", "b<", "\n", "▁bb", "aab", "漢a", "a漢字"]
    path.write_bytes(
        build_model_proto(
            scores | dict.fromkeys(user_pieces, 0), algorithm, 1, 1, fallback, rules
        )
    )
    reference = SentencePieceProcessor(str(path))
    fragments = [*user_pieces, *"aabb <>Aﬁ漢字\u0338"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(2000)
    ]
    rows += [(2000, "<A>" * 500), (2001, "")]

    encoded_df = encode_documents(documents(spark, rows).coalesce(1), str(path))
    decoded_df = decode_documents(encoded_df, str(path), ["doc_id", "ids"])
    expected = [(doc_id, reference.encode(text)) for doc_id, text in rows]
    assert_same_rows(
        collect_rows(decoded_df),
        [(doc_id, ids, reference.decode(ids)) for doc_id, ids in expected],
    )


def test_rejects_unsupported_models():
    with pytest.raises(SettingError, match="unmarked space"):
        parse_model(build_model_proto({"a": -1, "a a": 0}, BPE, 1, 0))
    with pytest.raises(SettingError, match="a piece for each character"):
        parse_model(build_model_proto({"a": -1, "ab": -2}, BPE, 1, 0))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_rows_round_trip(spark, rows):
    encoded_df = encode_documents(documents(spark, rows), PATH)
    decoded_df = decode_documents(encoded_df, PATH, encoded_df.columns)
    reference_rows = [
        (doc_id, text or "", REFERENCE_PROCESSOR.encode(text or ""))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, len(ids), True, text) for doc_id, text, ids in reference_rows
    ]
    assert_same_rows(collect_rows(decoded_df), expected)


def test_flags_lossy_encoding(spark):
    assert not encode_documents(documents(spark, [(1, "a▁b")]), PATH).first().round_trip


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(3)
    sample_ids = [0, 1, 2, 35, 131, 167, 198, 229, 259, 272, 28705, 28708]
    id_sequences = [rng.choices(sample_ids, k=rng.randrange(6)) for _ in range(300)]
    expected = [(ids, REFERENCE_PROCESSOR.decode(ids)) for ids in id_sequences]
    expected += [(None, ""), ([None, -1, 32000], " ⁇ " * 3)]
    encoded_df = spark.createDataFrame(pa.table({"ids": [ids for ids, _ in expected]}))
    assert_same_rows(
        collect_rows(decode_documents(encoded_df, PATH, ["ids"])), expected
    )


def test_input_document_token_ids_match_reference(spark, small_dir):
    docs = read_input_rows(small_dir, "documents")
    actual = collect_rows(sentence_piece_ids(spark, small_dir).select("doc_id", "ids"))
    assert_same_rows(
        actual,
        [
            (doc_id, REFERENCE_PROCESSOR.encode(row["text"]))
            for doc_id, row in docs.items()
        ],
    )
