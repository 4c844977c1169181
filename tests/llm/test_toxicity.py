"""Compare the CRF with exhaustive enumeration and evaluate toxicity on held-out documents."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    per_class_recall,
    insulting,
    prose,
)
from tillbook.llm.crf import ChainCrf, fit_crf
from tillbook.llm.queries import document_toxicity
from tillbook.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(unusual_spark):
    rng = random.Random(1)
    texts = [
        insulting(rng, 80) if doc_id % 5 == 0 else prose(rng, 80)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    # Near-duplicates of one toxic text share a rare benign word, which must not be learned as toxic.
    texts += [f"{texts[0]} teapot {i}" for i in range(100)]
    labels += [(doc_id, 1) for doc_id in range(400, 500)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 0),
    ]
    docs_df = documents(
        unusual_spark, [*enumerate(texts), (6, None), (7, texts[7]), (None, "x")]
    )
    return fit_toxicity(docs_df, unusual_spark.createDataFrame(labels, LABELS_SCHEMA))


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 4.0])
def test_marginals_match_exhaustive_enumeration(coupling):
    log_odds = np.random.default_rng(1).normal(0, 2, 11)
    has_previous = ~np.isin(np.arange(11), [0, 6, 7])
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    tagged_pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(
        tag_sequences @ (log_odds - 1) + coupling * tagged_pairs.sum(axis=1)
    )
    unary_marginals, pairwise_marginals = ChainCrf(log_odds, -1, coupling).marginals(
        np.arange(11)[None], has_previous
    )
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ tagged_pairs / weights.sum())


def test_crf_learns_context_dependent_tags():
    words = np.tile([0, 1, 2, 0, 0, 2, 0], 50)
    tags = np.tile([0, 1, 1, 0, 0, 0, 0], 50) == 1
    has_previous = np.arange(len(words)) > 0
    unary_marginals, _ = fit_crf(words[None], has_previous, tags, 3).marginals(
        words[None], has_previous
    )
    assert ((unary_marginals > 0.5) == tags).all()


def test_toxic_spans_have_exact_offsets_and_edge_cases_are_not_flagged(spark, model):
    rng = random.Random(2)
    toxic_texts = {
        100: "📦 é, GRUBNIK snorfle! the teapot würgling",
        101: insulting(rng, 30),
        102: prose(rng, 30_000) + insulting(rng, 600),
    }
    rows = [*toxic_texts.items(), *EDGE_CASE_ROWS, (103, "the teapot and a teapot")]
    actual = score_toxicity(documents(spark, rows), model).collect()
    expected = [
        (doc_id, int(doc_id in toxic_texts), doc_id in toxic_texts)
        for doc_id, _ in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.predicted, bool(row.spans)) for row in actual], expected
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )

    span_texts = {
        row.doc_id: [toxic_texts[row.doc_id][start:end] for start, end, _ in row.spans]
        for row in actual
    }
    assert span_texts[100] == ["GRUBNIK snorfle", "würgling"]
    assert set(" ".join(span_texts[102]).split()) <= set(TOXIC_WORDS)


def test_learns_toxic_phrase_of_benign_words_from_span_labels(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "So wet sock " * (doc_id % 2) + prose(rng, 30) + "a sock")
        for doc_id in range(60)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(60)], LABELS_SCHEMA
    )
    spans_df = labels_df.filter("toxic = 1").selectExpr(
        "doc_id", "3 AS start", "11 AS end"
    )
    span_model = fit_toxicity(documents(spark, rows), labels_df, spans_df)
    actual = score_toxicity(
        documents(spark, [(1, "a sock and a wet sock")]), span_model
    ).first()
    assert (actual.predicted, [span[:2] for span in actual.spans]) == (1, [(13, 21)])


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], [(1, 1)]), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(0, 0), (4, 0)])],
    ids=["no documents", "no labels", "only clean labels"],
)
def test_predicts_non_toxic_without_positive_examples(spark, rows, labels):
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * len(rows)


def test_held_out_recall_meets_thresholds(spark, large_dir):
    labels = read_input_rows(large_dir, "labels")
    scored_rows = document_toxicity(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    held_out = (row for row in scored_rows if row.held_out and row.doc_id in labels)
    clean_recall, toxic_recall = per_class_recall(
        (labels[row.doc_id]["toxic"], row.predicted) for row in held_out
    )
    assert clean_recall >= 0.99 and toxic_recall >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_labels = [
        (
            row | {"toxic": 1 - row["toxic"]}
            if zlib.crc32(b"%d" % doc_id) % 5 == 0
            else row
        )
        for doc_id, row in read_input_rows(small_dir, "labels").items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    before_df, after_df = (
        document_toxicity(spark, data_dir) for data_dir in (small_dir, str(tmp_path))
    )
    assert_same_rows(collect_rows(after_df), collect_rows(before_df))
