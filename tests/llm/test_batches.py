"""Test the array helpers against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_rows
from tests.llm.corpus import connected_components
from tillbook.llm.batches import (
    to_padded_matrix,
    from_byte_buffer,
    map_texts,
    to_byte_buffer,
    slice_batch,
)
from tillbook.llm.characters import WORDS, CodePointBuffer
from tillbook.llm.linking import spanning_edges


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAéÉ漢7 ,\n📦", max_size=12), max_size=6))
def test_word_offsets_match_regex_and_hashes_are_case_insensitive(texts):
    buffer = CodePointBuffer(pa.array(texts, pa.string()))
    tokens = buffer.split(WORDS)
    starts, ends = (offsets - buffer.bounds[tokens.owners] for offsets in tokens[:2])
    words = [
        texts[i][start:end]
        for i, start, end in zip(tokens.owners, starts, ends, strict=True)
    ]
    assert words == [word for text in texts for word in re.findall(r"\w+", text)]

    lowercased = [word.lower() for word in words]
    hashes = buffer.hashes(*tokens[:2]).tolist()
    assert (
        len(set(lowercased))
        == len(set(hashes))
        == len(set(zip(lowercased, hashes, strict=True)))
    )


def test_slice_batch_respects_size_limit_and_isolates_oversized_rows():
    batch = pa.record_batch({"text": ["skipped", "ab", "", "cd", "e" * 9, "f"]}).slice(
        1
    )
    chunks = [chunk["text"] for chunk in slice_batch(batch, batch["text"], 4)]
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["ab", "", "cd"],
        ["e" * 9],
        ["f"],
    ]
    assert from_byte_buffer(*to_byte_buffer(chunks[0])).to_pylist() == [
        b"ab",
        b"",
        b"cd",
    ]


def test_short_lists_are_padded():
    assert to_padded_matrix(pa.array([[9], [1, 2], [], [3]]).slice(1)).tolist() == [
        [1, 2],
        [0, 0],
        [3, 0],
    ]


def test_spanning_edges_preserve_connected_components():
    adjacency = np.random.default_rng(0).random((40, 30)) < 0.03
    rows, columns = np.nonzero(adjacency)
    edges = list(zip(*spanning_edges(adjacency, same_block=False), strict=True))
    assert connected_components(70, edges) == connected_components(
        70, zip(rows, columns + 40, strict=True)
    )
    assert len(edges) == 70 - len(set(connected_components(70, edges)))


def test_map_texts_overwrites_passthrough_column_and_repairs_invalid_utf8(spark):
    docs = spark.sql(
        "SELECT CAST(X'61FF' AS STRING) AS text, 'old' AS SIZE, 1 AS `a.b`"
    )

    def compute_lengths(texts: pa.StringArray) -> dict:
        return {"size": [len(text) for text in texts.to_pylist()]}

    result_df = map_texts(docs, compute_lengths, "size int", ["a.b", "SIZE"])
    assert (result_df.columns, collect_rows(result_df)) == (["a.b", "size"], [(1, 2)])
