"""Test the window network's numerical correctness and pseudo-likelihood scoring of unseen text."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_input_rows
from tillbook.llm.lm_scoring import fit_masked_model, score_pseudo_likelihood
from tillbook.llm.queries import document_likelihood
from tillbook.llm.vocabulary import DEDICATED_SYMBOLS, build_vocabulary
from tillbook.llm.window_network import PAD_SYMBOL, SYMBOLS, WindowNetwork


def sequential_words(rng: random.Random) -> list[str]:
    """Generate a cyclic sequence in which each word is determined by the previous one."""
    start = rng.randrange(40)
    return [f"w{(start + step) % 40}" for step in range(rng.randint(50, 150))]


@pytest.fixture(scope="module")
def network() -> WindowNetwork:
    num_parameters = len(WindowNetwork.untrained(np.ones(SYMBOLS)).parameters)
    return WindowNetwork(np.random.default_rng(1).normal(0, 0.3, num_parameters))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    return [
        (100 + i, " ".join(sequential_words(rng))) for i in range(400)
    ] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_masked_model(documents(spark, corpus), phases=2, shard_examples=4000)


def test_symbol_probabilities_sum_to_one(network):
    log_probs = network.log_probabilities(
        np.tile([5, PAD_SYMBOL, 70, 9], (SYMBOLS, 1)), np.arange(SYMBOLS)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    contexts = rng.integers(0, 50, (30, 4))
    targets = rng.integers(0, 300, 30)
    delta = 1e-6 * rng.normal(size=len(network.parameters))
    loss_minus, loss_plus = (
        -WindowNetwork(network.parameters + step)
        .log_probabilities(contexts, targets)
        .mean()
        for step in (-delta, delta)
    )
    assert network.gradient(contexts, targets) @ delta == pytest.approx(
        (loss_plus - loss_minus) / 2, 1e-5
    )


def test_unseen_ordered_text_has_much_lower_perplexity_than_shuffled(spark, model):
    rng = random.Random(2)
    words = [f"w{step % 40}" for step in range(200)]
    texts = [
        " ".join(words),
        " ".join(rng.sample(words, len(words))),
        "qxzj vvkp " * 100,
    ]
    scored = score_pseudo_likelihood(
        documents(spark, enumerate(texts)), model
    ).collect()
    ordered, shuffled, unknown = (row.pseudo_perplexity for row in sorted(scored))
    assert 1 <= ordered < 2 and 40 < shuffled < unknown


def test_score_sums_over_all_tokens_with_bidirectional_context(spark, model):
    _, symbols, conditional_log_probs = model.vocabulary.encode(
        pa.array(["W1 w2, novel w4"])
    )
    padded = [PAD_SYMBOL, PAD_SYMBOL, *symbols, PAD_SYMBOL, PAD_SYMBOL]
    contexts = np.array([padded[i : i + 2] + padded[i + 3 : i + 5] for i in range(5)])
    expected = (
        model.network.log_probabilities(contexts, symbols) + conditional_log_probs
    ).sum()
    docs = documents(
        spark, [(1, "w39 w0"), (2, "W1 w2, novel w4"), (3, "w5 w6")]
    ).coalesce(1)
    actual = sorted(collect_rows(score_pseudo_likelihood(docs, model)))[1]
    assert actual == pytest.approx((2, 5, expected, math.exp(-expected / 5)), 1e-5)


def test_scores_edge_case_rows(spark, model):
    scored = collect_rows(
        score_pseudo_likelihood(documents(spark, EDGE_CASE_ROWS), model)
    )
    assert_same_rows([row[:1] for row in scored], [row[:1] for row in EDGE_CASE_ROWS])
    for doc_id, num_tokens, log_likelihood, perplexity in scored:
        if doc_id in (0, 1, 2):
            assert (num_tokens, log_likelihood, perplexity) == (0, 0, None)
        else:
            assert num_tokens > 0 > log_likelihood and math.isfinite(perplexity)


def test_model_is_independent_of_row_order_and_partitioning(
    unusual_spark, corpus, model
):
    docs = documents(unusual_spark, corpus[::-1]).repartition(3)
    refitted = fit_masked_model(docs, phases=2, shard_examples=4000)
    assert np.allclose(refitted.network.parameters, model.network.parameters, atol=1e-5)


def test_training_uses_each_position_once_with_its_context_window(spark):
    # Long enough to be split into several rows, some of which are identical.
    texts = [" ".join(f"t{i}" for i in range(700)), "same " * 1100, "alone", ""]
    fitted = fit_masked_model(documents(spark, enumerate(texts * 2)), phases=1)

    chunks = []
    for text in texts:
        _, symbols, _ = fitted.vocabulary.encode(pa.array([text]))
        padded = np.array(
            [PAD_SYMBOL, PAD_SYMBOL, *symbols, PAD_SYMBOL, PAD_SYMBOL], np.int16
        )
        chunks += [padded[i : i + 260] for i in range(0, len(symbols), 256)]
    chunks.sort(key=np.ndarray.tobytes)
    windows = np.array(
        [chunk[i : i + 5] for chunk in chunks for i in range(len(chunk) - 4)]
    )
    assert len(windows) == 700 + 1100 + 1
    untrained = WindowNetwork.untrained(fitted.vocabulary.symbol_counts)
    expected = untrained.trained(windows[:, [0, 1, 3, 4]], windows[:, 2], 150, 0.02)
    assert np.allclose(fitted.network.parameters, expected.parameters, atol=1e-5)


def test_tokens_sharing_a_symbol_split_its_probability_mass(spark):
    words = [f"t{i}" for i in range(5000)]
    docs = documents(spark, enumerate([" ".join(words), " ".join(words[:4000])]))
    vocabulary = build_vocabulary(docs, max_listed=4500)
    assert (len(vocabulary.listed), vocabulary.counts.sum()) == (4000, 8000)
    _, symbols, conditional_log_probs = vocabulary.encode(pa.array(words))
    prob_mass = np.bincount(symbols, np.exp(conditional_log_probs))
    assert (prob_mass[:DEDICATED_SYMBOLS] == 1).all() and 0.1 < prob_mass[
        DEDICATED_SYMBOLS:
    ].max() < 1


def test_counts_aggregate_across_slices_and_oov_tokens_use_character_fallback(spark):
    docs = documents(spark, enumerate(["Ab ab, B " * 40_000] * 3)).coalesce(1)
    vocabulary = build_vocabulary(docs, max_listed=10)
    assert vocabulary.counts.tolist() == [240_000, 120_000, 120_000]
    logp_a, logp_b = vocabulary.character_logs[[ord("a"), ord("b")]]
    assert logp_b - logp_a == pytest.approx(math.log(3 / 2))
    _, _, conditional_log_probs = vocabulary.encode(pa.array(["ab Ba", "", "bba"]))
    logp_end = vocabulary.end_log
    assert conditional_log_probs == pytest.approx(
        [0, logp_b + logp_a + logp_end, 2 * logp_b + logp_a + logp_end]
    )


@pytest.mark.parametrize("max_listed", [10, 4500])
def test_scores_are_independent_of_max_listed(unusual_spark, max_listed):
    words = [f"t{i}" for i in range(6000)]
    rows = [
        (doc_id, " ".join(words[:size]))
        for doc_id, size in enumerate([6000, 5000, 4000])
    ]
    train_docs = documents(unusual_spark, rows)
    unseen_rows = [
        (None, "t5999 T5999 novel t4500"),
        (None, "t5998"),
        (1, "t4999 t1"),
        (1, "novel"),
    ]
    docs = documents(unusual_spark, rows + unseen_rows * 2 + EDGE_CASE_ROWS)

    def fit_and_score(limit: int) -> list[tuple]:
        model = fit_masked_model(train_docs, phases=1, max_listed=limit)
        assert len(model.vocabulary.listed) <= max(limit, DEDICATED_SYMBOLS)
        scored_df = score_pseudo_likelihood(
            docs, model, carry=["doc_id", "text", "row", "key"]
        )
        return sorted(collect_rows(scored_df), key=lambda row: repr(row[:2]))

    for actual, expected in zip(
        fit_and_score(max_listed), fit_and_score(len(words)), strict=True
    ):
        assert actual[:5] == expected[:5]
        assert actual[5:] == pytest.approx(expected[5:])


def test_model_fitted_on_empty_corpus_can_score(spark):
    untrained = fit_masked_model(documents(spark, []), phases=1)
    assert collect_rows(score_pseudo_likelihood(documents(spark, []), untrained)) == []
    assert (
        score_pseudo_likelihood(documents(spark, [(1, "a b")]), untrained).first()[2]
        < 0
    )


def test_scores_every_document_in_sample_dataset(spark, small_dir):
    scored = document_likelihood(spark, small_dir).collect()
    assert sorted(row.doc_id for row in scored) == sorted(
        read_input_rows(small_dir, "documents")
    )
    assert all(1 < row.pseudo_perplexity < 1e6 for row in scored)
