"""Infer token labels from document-level labels by selecting the features that predict them."""

import numpy as np

from tillbook.llm.characters import TokenSpans, trigram_hashes

# Minimum ratio of a feature's frequency in positive texts to its frequency in negative texts.
MIN_RATIO = 10
# A feature that is not significant must also cover this many positive texts that no other covers.
MIN_UNEXPLAINED = 2.5


def label_tokens(
    feature_hashes: np.ndarray, tokens: TokenSpans, is_positive: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the tokens that explain their text's positive label.

    ``feature_hashes`` holds a word hash and a stem hash per token. A token in a positive text is
    labelled if either feature is selected. Features are considered strongest first, and selected if
    they are significant given the number of features tested, cover enough texts, or are words that
    share a stem with a selected word.
    """
    token_text_ids = tokens.owners
    vocab, token_feature_ids = np.unique(feature_hashes, return_inverse=True)
    feature_ids, text_ids = np.divmod(
        np.unique(token_feature_ids * len(is_positive) + token_text_ids),
        max(len(is_positive), 1),
    )
    weights = _inverse_duplicate_weights(feature_hashes[0], tokens)
    pos_counts, neg_counts = (
        np.bincount(feature_ids, (weights * mask)[text_ids], len(vocab))
        for mask in (is_positive, ~is_positive)
    )
    if not pos_counts.any() or not neg_counts.any():
        return np.zeros(len(token_text_ids), bool)

    pos_rate = pos_counts.sum() / (pos_counts.sum() + neg_counts.sum())
    log_likelihood_ratio = sum(
        observed
        * np.log(
            np.maximum(observed, 1e-9) / (expected_rate * (pos_counts + neg_counts))
        )
        for observed, expected_rate in (
            (pos_counts, pos_rate),
            (neg_counts, 1 - pos_rate),
        )
    )
    is_frequent = (pos_counts >= MIN_UNEXPLAINED) & (
        pos_counts / pos_rate >= MIN_RATIO * neg_counts / (1 - pos_rate)
    )
    selected = np.zeros(len(vocab), bool)
    unexplained = weights * is_positive
    for candidate in sorted(
        np.flatnonzero(is_frequent), key=lambda i: -log_likelihood_ratio[i]
    ):
        matching_texts = text_ids[
            slice(*np.searchsorted(feature_ids, [candidate, candidate + 1]))
        ]
        is_significant = log_likelihood_ratio[candidate] >= np.log(len(vocab))
        if is_significant or unexplained[matching_texts].sum() >= MIN_UNEXPLAINED:
            selected[candidate] = True
            unexplained[matching_texts] = 0
    word_ids, stem_ids = token_feature_ids
    shares_stem = is_frequent[word_ids] & np.isin(
        stem_ids, stem_ids[selected[word_ids]]
    )
    return (selected[word_ids] | selected[stem_ids] | shares_stem) & is_positive[
        token_text_ids
    ]


def _inverse_duplicate_weights(
    word_hashes: np.ndarray, tokens: TokenSpans
) -> np.ndarray:
    """Weight each text by the inverse of its near-duplicate count, so each group counts once.

    The count is estimated as the median frequency of the text's word trigrams.
    """
    _, trigram_ids, counts = np.unique(
        trigram_hashes(word_hashes, tokens), return_inverse=True, return_counts=True
    )
    counts_per_text = np.split(counts[trigram_ids], tokens.bounds[1:])[:-1]
    return np.array(
        [1 / np.median(counts) if len(counts) else 0 for counts in counts_per_text]
    )
