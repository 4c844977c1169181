"""Toxic span detection and document scoring with a linear-chain conditional random field."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import named
from tillbook.llm.batches import (
    SLICE_BYTES,
    TEXT_EXPR,
    Columns,
    to_list_array,
    lengths_to_offsets,
    map_texts,
    slice_batch,
)
from tillbook.llm.characters import WORDS, CodePointBuffer, TokenSpans
from tillbook.llm.crf import ChainCrf, fit_crf
from tillbook.llm.token_labels import label_tokens
from tillbook.llm.training import (
    Logistic,
    bounded_sample,
    fit_logistic,
    get_valid_labels,
    sigmoid,
)
from tillbook.operators.joins import join_lookup
from tillbook.storage.scratch import scratch_scope, stage

NUM_FEATURES = 1 << 21
STEM_CHARS = 5

_SPAN_SCHEMA = "struct<start: int, end: int, probability: double>"


class ToxicityModel(NamedTuple):
    """A CRF token tagger and a logistic regression that maps its marginals to a document score."""

    tagger: ChainCrf
    scorer: Logistic


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    max_documents: int = 4000,
    max_chars: int = 3_000_000,
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as ``toxic`` (1) or non-toxic (0).

    Training uses a sample of distinct, untruncated texts, limited per class to ``max_documents``
    texts and ``max_chars`` characters in total. A word is labelled toxic if it starts within one of
    the ``spans`` (``doc_id, start, end``); if omitted, ``label_tokens`` infers the word labels. Null
    or conflicting labels are ignored. Without toxic examples, nothing is predicted to be toxic.
    """
    sample = _collect_training_sample(
        docs, get_valid_labels(labels, "toxic"), max_documents, max_chars
    )
    is_toxic = sample["label"].to_numpy() == 1
    tokens, hashes = _tokenize_in_slices(sample["text"].combine_chunks())
    token_features = _feature_indices(hashes)
    has_previous = tokens.follows
    if spans is None:
        tags = label_tokens(hashes[:2], tokens, is_toxic)
    else:
        tags = _tag_tokens_in_spans(tokens, sample["doc_id"].to_pylist(), spans)
    tagger = fit_crf(token_features, has_previous, tags, NUM_FEATURES)

    doc_features = _document_features(
        tagger.marginals(token_features, has_previous)[0], tokens
    )
    # Add an all-zero negative example so texts without toxic words score as clean, even if no
    # labelled example shows this.
    doc_features = np.pad(doc_features, ((0, 1), (0, 0)))
    is_toxic = np.append(is_toxic, False)
    return ToxicityModel(tagger, fit_logistic(doc_features, is_toxic, 0.1))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``score`` (0 to 1), ``predicted`` (1 if >= 0.5) and toxic ``spans``.

    A span is a run of words that each have a toxicity probability of at least 0.5. It holds
    ``start`` and exclusive ``end`` as zero-based code point offsets, and the highest ``probability``
    of its words. A null or empty text has no spans and gets the baseline score. Scores depend only
    on the text, so rows are scored independently without a shuffle, even with null or duplicate ids.
    """

    def score_batch(texts: pa.StringArray) -> Columns:
        tokens, hashes = _tokenize(texts)
        marginals, _ = model.tagger.marginals(_feature_indices(hashes), tokens.follows)
        scores = sigmoid(model.scorer.log_odds(_document_features(marginals, tokens)))
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "spans": _extract_spans(marginals, tokens),
        }

    return map_texts(
        docs,
        score_batch,
        f"score double, predicted int, spans array<{_SPAN_SCHEMA}>",
        carry,
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_chars: int
) -> pa.Table:
    """Collect the sampled ids, labels and texts, checking lengths before fetching any text."""
    texts = docs.select("doc_id", *named(text=TEXT_EXPR)).withColumn(
        "draw", F.xxhash64("text")
    )
    with scratch_scope():
        lengths_df = stage(texts.selectExpr("doc_id", "draw", "length(text) AS chars"))
        sample = bounded_sample(
            join_lookup(lengths_df, labels, ["doc_id"]), "label", max_documents
        )

    index_by_hash = {}
    remaining_chars = [max_chars, max_chars]
    for i, row in enumerate(sample.to_pylist()):
        if row["chars"] <= remaining_chars[row["label"]]:
            remaining_chars[row["label"]] -= row["chars"]
            index_by_hash[row["draw"]] = i
    hashes_sql = ", ".join(f"{text_hash}L" for text_hash in index_by_hash) or "NULL"
    sampled_texts = (
        texts.filter(f"draw IN ({hashes_sql})").select("draw", "text").distinct()
    )
    sampled_texts = sampled_texts.toArrow().sort_by("draw")
    row_indices = np.array(
        [index_by_hash[text_hash] for text_hash in sampled_texts["draw"].to_pylist()],
        int,
    )
    return sample.take(row_indices).append_column("text", sampled_texts["text"])


def _tag_tokens_in_spans(
    tokens: TokenSpans, doc_ids: list[int], spans: DataFrame
) -> np.ndarray:
    index_by_doc_id = {doc_id: i for i, doc_id in enumerate(doc_ids)}
    doc_ids_sql = ", ".join(map(str, index_by_doc_id)) or "NULL"
    sampled_spans = spans.filter(f"doc_id IN ({doc_ids_sql})").select(
        "doc_id", "start", "end"
    )
    tags = np.zeros(len(tokens.starts), bool)
    for doc_id, *span in sampled_spans.dropna().distinct().collect():
        doc_start, doc_end = tokens.bounds[index_by_doc_id[doc_id] :][:2]
        tags[
            slice(*doc_start + np.searchsorted(tokens.starts[doc_start:doc_end], span))
        ] = True
    return tags


def _tokenize(texts: pa.StringArray) -> tuple[TokenSpans, np.ndarray]:
    """Return word spans relative to each text, and the hashes of each word, stem and suffix."""
    characters = CodePointBuffer(texts)
    starts, ends, bounds = tokens = characters.split(WORDS)
    feature_spans = [
        (starts, ends),
        (starts, np.minimum(starts + STEM_CHARS, ends)),
        (np.maximum(ends - STEM_CHARS, starts), ends),
    ]
    hashes = [
        characters.hashes(*span) + feature_type
        for feature_type, span in enumerate(feature_spans)
    ]
    text_offsets = characters.bounds[tokens.owners]
    return TokenSpans(starts - text_offsets, ends - text_offsets, bounds), np.stack(
        hashes
    )


def _tokenize_in_slices(texts: pa.StringArray) -> tuple[TokenSpans, np.ndarray]:
    """Run ``_tokenize`` one slice at a time to reduce peak memory."""
    slices = [
        chunk["text"]
        for chunk in slice_batch(pa.record_batch({"text": texts}), texts, SLICE_BYTES)
    ]
    tokens, hashes = zip(*map(_tokenize, slices or [texts]), strict=True)
    starts, ends, counts = (
        np.concatenate([getattr(chunk, field) for chunk in tokens])
        for field in ("starts", "ends", "counts")
    )
    return TokenSpans(starts, ends, lengths_to_offsets(counts)), np.concatenate(
        hashes, axis=1
    )


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (NUM_FEATURES - 1)).view(np.int64)


def _document_features(marginals: np.ndarray, tokens: TokenSpans) -> np.ndarray:
    """Return the log-scaled count and density of likely toxic words in each text.

    Marginals are squared so that low probabilities don't accumulate over a very long text.
    """
    count = tokens.per_text(marginals**2)
    density = 100 * count / np.maximum(tokens.counts, 100)
    return np.log1p(np.column_stack([count, density]))


def _extract_spans(marginals: np.ndarray, tokens: TokenSpans) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | ~tokens.follows[
        toxic_indices
    ]
    first_tokens = toxic_indices[is_span_start]
    last_tokens = toxic_indices[np.roll(is_span_start, -1)]
    fields = {
        "start": tokens.starts[first_tokens].astype(np.int32),
        "end": tokens.ends[last_tokens].astype(np.int32),
        "probability": np.maximum.reduceat(
            marginals[toxic_indices], np.flatnonzero(is_span_start)
        ),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(spans, np.searchsorted(first_tokens, tokens.bounds))
