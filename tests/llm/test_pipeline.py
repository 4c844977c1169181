"""Test the full pipeline on low-quality, toxic and duplicate documents, and each stage on edge cases."""

import random

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, insulting, junk, prose

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
DROPPED_EDGE_CASE_ROWS = {
    "quality": [0, 1, 2],
    "toxicity": [],
    "near_duplicates": [1, 2, 11, 13],
    "packing": [],
}


def test_packs_only_clean_deduplicated_documents(spark, tmp_path):
    rng = random.Random(1)
    generators = [junk, insulting, prose, prose]
    rows = [(doc_id, generators[doc_id % 4](rng, 150)) for doc_id in range(400)]
    labels = [
        (doc_id, int(doc_id % 4 != 0), int(doc_id % 4 == 1)) for doc_id in range(240)
    ]
    long_text = prose(rng, 3000)
    rows += [
        (402, long_text),
        (500, rows[2][1]),
        (501, long_text + " the"),
        (502, None),
    ]
    rows += [rows[3], (None, rows[6][1])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [doc_id for doc_id in range(403) if doc_id % 4 >= 2]
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == expected
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (2048 - row.offset) for row in pieces
    )


@pytest.mark.parametrize(("name", "dropped"), DROPPED_EDGE_CASE_ROWS.items())
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, rows, name, dropped):
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, rows), str(tmp_path)
    )
    expected = [row for i, row in enumerate(rows) if i not in dropped]
    if name == "packing":
        first_pieces = collect_rows(result_df.filter("piece = 0").select("doc_id"))
        assert_same_rows(first_pieces, [row[:1] for row in expected])
    else:
        assert result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert_same_rows(collect_rows(result_df.select("doc_id", "text")), expected)
