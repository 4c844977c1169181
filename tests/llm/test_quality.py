"""Test the co-trained quality classifier on documents with held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    per_class_recall,
    junk,
    prose,
)
from tillbook.llm.characters import NON_WHITESPACE, KINDS, CodePointBuffer
from tillbook.llm.quality import fit_quality, score_quality
from tillbook.llm.quality_views import (
    WINDOW_WORDS,
    count_char_categories,
    count_word_categories,
)
from tillbook.llm.queries import document_quality
from tillbook.llm.training import (
    bounded_sample,
    fit_logistic,
    get_valid_labels,
    sigmoid,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_co_training_classifies_corpus_from_few_labels(unusual_spark):
    rng = random.Random(1)
    true_labels = {doc_id: int(doc_id % 4 > 0) for doc_id in range(100, 800)}
    rows = [
        (doc_id, (junk, prose)[true_labels[doc_id]](rng, rng.randint(80, 300)))
        for doc_id in true_labels
    ]
    docs = documents(unusual_spark, rows + EDGE_CASE_ROWS)
    labels = unusual_spark.createDataFrame(
        [*list(true_labels.items())[:200], (0, 1), (3, None)], LABELS_SCHEMA
    )
    model = fit_quality(
        docs, labels, max_labelled=150, exchanges=2, per_exchange=30, confidence=0.9
    )
    assert all(60 < count <= 120 for count in model.pseudo_labels)

    scored = score_quality(docs, model).collect()
    assert_same_rows(
        [row[:1] for row in scored], [row[:1] for row in rows + EDGE_CASE_ROWS]
    )
    assert all(0 <= score <= 1 for row in scored for score in row[1:4])
    assert [(row.score, row.kept) for row in scored if row.doc_id in (0, 1, 2)] == [
        (0, False)
    ] * 3
    for score_col, min_recall in (
        ("score", 0.99),
        ("content_score", 0.99),
        ("metadata_score", 0.9),
    ):
        outcomes = [
            (true_labels[row[0]], row[score_col] >= 0.5)
            for row in scored
            if row[0] in true_labels
        ]
        assert min(per_class_recall(outcomes)) >= min_recall


@pytest.mark.parametrize(
    ("rows", "labels", "kept"),
    [
        ([], [], 0),
        (EDGE_CASE_ROWS, [], len(EDGE_CASE_ROWS) - 3),
        (EDGE_CASE_ROWS, [(3, 0), (5, 0)], 0),
    ],
    ids=["no documents", "no labels", "one class"],
)
def test_handles_insufficient_training_data(spark, rows, labels, kept):
    docs = documents(spark, rows)
    model = fit_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA), exchanges=1)
    predictions = [row.kept for row in score_quality(docs, model).collect()]
    assert (len(predictions), sum(predictions)) == (len(rows), kept)


def test_held_out_documents_have_high_recall_and_low_brier_score(
    spark, medium_dir, tmp_path
):
    labels = read_input_rows(medium_dir, "labels")
    train_labels = [labels.pop(doc_id) for doc_id in list(labels) if doc_id % 4]
    pq.write_table(pa.Table.from_pylist(train_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    scored = document_quality(spark, str(tmp_path)).collect()
    outcomes = [
        (labels[row[0]]["quality"], row.score) for row in scored if row[0] in labels
    ]
    assert (
        min(per_class_recall((label, score >= 0.5) for label, score in outcomes))
        >= 0.95
    )
    assert np.mean([(label - score) ** 2 for label, score in outcomes]) < 0.02


def test_features_stay_packed_as_binary_during_sampling(spark, monkeypatch):
    seen_dtypes = set()

    def spy_bounded_sample(df, *args):
        seen_dtypes.update(dtype for _, dtype in df.dtypes)
        return bounded_sample(df, *args)

    monkeypatch.setattr("tillbook.llm.quality.bounded_sample", spy_bounded_sample)
    labels = spark.createDataFrame([(3, 0), (5, 1)], LABELS_SCHEMA)
    fit_quality(documents(spark, EDGE_CASE_ROWS), labels, exchanges=1)
    assert seen_dtypes == {"int", "bigint", "binary"}


def test_word_and_character_counts_respect_document_boundaries():
    rng = random.Random(2)
    texts = [
        "",
        "a " * 40,
        "of a",
        " \n",
        prose(rng, 300),
        junk(rng, 17),
        "É7, 漢 📦!",
        "",
    ]
    buffer = CodePointBuffer(pa.array(texts))
    tokens = buffer.split(NON_WHITESPACE)
    total_counts, max_window_counts = count_word_categories(
        [tokens.ends - tokens.starts <= 3], tokens
    )
    char_counts = count_char_categories(buffer, tokens)
    for i, text in enumerate(texts):
        is_short = [len(word) <= 3 for word in text.split()]
        window_counts = [
            sum(is_short[start : start + WINDOW_WORDS])
            for start in range(len(is_short) + 1)
        ]
        assert (total_counts[i, 0], max_window_counts[i, 0]) == (
            sum(is_short),
            max(window_counts),
        )
        categories = CodePointBuffer(pa.array([text])).kinds.tolist()
        assert char_counts[i].tolist() == [
            categories.count(category) for category in KINDS
        ]


def test_drops_invalid_and_conflicting_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (5, None),
        (None, 1),
    ]
    valid_df = get_valid_labels(spark.createDataFrame(labels, LABELS_SCHEMA), "quality")
    assert_same_rows(collect_rows(valid_df), [(1, 1), (5, 0)])


def test_bounded_sample_keeps_smallest_distinct_hashes_per_stratum(spark):
    df = spark.range(6000).selectExpr(
        "xxhash64(id div 2) AS draw", "int(id < 10) AS rare"
    )
    distinct_rows = sorted(set(collect_rows(df)))
    expected = [row for row in distinct_rows if row[1]] + [
        row for row in distinct_rows if not row[1]
    ][:20]
    sample = bounded_sample(df, "rare", 20)
    assert sample["draw"].to_pylist() == sorted(row[0] for row in expected)


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(1).normal(size=(500, 2))
    model = fit_logistic(features, sigmoid(features @ [2, -1] + 0.5), 1e-6)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.01)
