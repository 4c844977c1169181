"""Classify document quality using co-training (Blum and Mitchell, COLT 1998).

One classifier uses document content and the other uses page metadata. In each round, both score
all unlabelled documents and provide each other with a sample of high-confidence pseudo-labels.
Their calibrated predictions are then combined into a single score.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.errors import SettingError
from tillbook.functions.expressions import with_columns, named
from tillbook.llm.batches import (
    Columns,
    from_byte_buffer,
    map_batches,
    map_texts,
    to_byte_buffer,
)
from tillbook.llm.quality_views import (
    CONTENT_WIDTH,
    content_features,
    metadata_features,
    metadata_levels,
)
from tillbook.llm.training import (
    Logistic,
    bounded_sample,
    fit_logistic,
    get_valid_labels,
    sigmoid,
)
from tillbook.operators.joins import join_lookup
from tillbook.storage.scratch import scratch_scope, stage

CONTENT, METADATA = VIEWS = range(2)

_PENALTIES = {CONTENT: 0.03, METADATA: 3.0}
_FOLDS = 3
# Pack the features into one binary value. With an array column, Spark would write, read and
# transfer each float individually on each of the many passes over the corpus.
_CONTENT_SCHEMA = "content binary"
_HAS_TEXT = r"(text RLIKE '(?U)\\S') IS TRUE"


class QualityModel(NamedTuple):
    """The calibrated per-view classifiers, their combiner, and the pseudo-label count per view."""

    views: tuple[Logistic, ...]
    combined: Logistic
    pseudo_labels: tuple[int, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    exchanges: int = 3,
    per_exchange: int = 500,
    confidence: float = 0.97,
) -> QualityModel:
    """Train on documents with ``source``, ``lang`` and ``n_chars``, and labels with ``quality``.

    The classifiers are fitted on at most ``max_labelled`` distinct labelled texts. In each of the
    ``exchanges`` rounds, each view pseudo-labels up to ``per_exchange`` documents per class for the
    other. These are sampled from all unlabelled documents where it meets the ``confidence``
    threshold and the other view does not meet it for the opposite class. Null and conflicting
    labels are ignored. If the labels contain only one class, every document gets that class; with
    no labels, every score is 0.5.
    """
    if not 0.5 < confidence < 1:
        raise SettingError("The confidence must lie between 0.5 and 1.")
    with scratch_scope():
        input_df = docs.select("doc_id", "text", metadata_levels().alias("metadata"))
        input_df = with_columns(input_df, digest="xxhash64(text)").filter(_HAS_TEXT)
        features_df = map_texts(
            input_df,
            _extract_content_features,
            _CONTENT_SCHEMA,
            ["doc_id", "metadata", "digest"],
        )
        valid_labels_df = get_valid_labels(labels, "quality")
        features_df = stage(
            join_lookup(
                features_df, valid_labels_df, ["doc_id"], "left", costly_rows=True
            )
        )

        labelled_df = with_columns(
            features_df.filter("label IS NOT NULL"), draw="digest"
        )
        sample = bounded_sample(labelled_df, "0", max_labelled)
        true_labels = sample["label"].to_numpy()
        features = _feature_matrices(sample)
        pseudo_examples = [(features[view][:0], true_labels[:0]) for view in VIEWS]
        for round_index in range(exchanges + 1):
            fit_results = [
                _fit_view(view, features[view], true_labels, *pseudo_examples[view])
                for view in VIEWS
            ]
            classifiers, out_of_fold_log_odds = zip(*fit_results, strict=True)
            if round_index < exchanges:
                unlabelled_df = with_columns(
                    features_df.filter("label IS NULL"),
                    draw=f"xxhash64(digest, {round_index})",
                )
                candidates_df = map_batches(
                    unlabelled_df.select("draw", "content", "metadata"),
                    partial(_generate_pseudo_labels, classifiers, confidence),
                    f"draw bigint, learner int, label int, {_CONTENT_SCHEMA}, metadata bigint",
                )
                pseudo_sample = bounded_sample(
                    candidates_df, "2 * learner + label", per_exchange
                )
                pseudo_examples = [
                    _append_pseudo_labels(pseudo_examples[view], pseudo_sample, view)
                    for view in VIEWS
                ]

    combiner = fit_logistic(
        np.column_stack(out_of_fold_log_odds), _platt_targets(true_labels), 1.0
    )
    return QualityModel(
        classifiers,
        combiner,
        tuple(len(pseudo_labels) for _, pseudo_labels in pseudo_examples),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute each document's ``content_score``, ``metadata_score`` and combined ``score``.

    Scores range from 0 to 1, and ``kept`` is true when ``score`` is at least 0.5. A null, empty or
    blank text gets a ``score`` of 0. A null source or language is treated as its own category, and
    a null size defaults to the text length. Rows are scored independently without a shuffle,
    including those with null or duplicate ids.
    """

    def score_batch(
        texts: pa.StringArray, levels: pa.Int64Array, has_text: pa.BooleanArray
    ) -> Columns:
        features = (content_features(texts), metadata_features(levels))
        log_odds = np.column_stack(
            [model.views[view].log_odds(features[view]) for view in VIEWS]
        )
        combined_scores = sigmoid(model.combined.log_odds(log_odds)) * np.asarray(
            has_text
        )
        return {
            "content_score": sigmoid(log_odds[:, CONTENT]),
            "metadata_score": sigmoid(log_odds[:, METADATA]),
            "score": combined_scores,
            "kept": combined_scores >= 0.5,
        }

    return map_texts(
        docs,
        score_batch,
        "content_score double, metadata_score double, score double, kept boolean",
        carry,
        inputs=[metadata_levels(), *named(has_text=_HAS_TEXT)],
    )


def _extract_content_features(texts: pa.StringArray) -> Columns:
    packed = np.ascontiguousarray(content_features(texts)).view(np.uint8)
    return {
        "content": from_byte_buffer(
            packed.ravel(), np.arange(len(texts) + 1) * packed.shape[1]
        )
    }


def _feature_matrices(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the content and metadata columns into feature matrices."""
    content = to_byte_buffer(table["content"].combine_chunks())[0].view(np.float32)
    return content.reshape(-1, CONTENT_WIDTH), metadata_features(
        table["metadata"].combine_chunks()
    )


def _fit_view(
    view: int,
    features: np.ndarray,
    true_labels: np.ndarray,
    pseudo_features: np.ndarray,
    pseudo_labels: np.ndarray,
) -> tuple[Logistic, np.ndarray]:
    """Return a view's calibrated classifier and the out-of-fold log-odds of each labelled row.

    Pseudo-labels are used for training, but calibration uses only true labels.
    """

    def fit_subset(train_mask: np.ndarray) -> Logistic:
        train_features = np.concatenate([features[train_mask], pseudo_features])
        return fit_logistic(
            train_features,
            np.concatenate([true_labels[train_mask], pseudo_labels]),
            _PENALTIES[view],
        )

    folds = np.argsort(np.argsort(true_labels, kind="stable")) % _FOLDS
    out_of_fold_log_odds = np.zeros((len(true_labels), 1))
    for fold in range(_FOLDS):
        out_of_fold_log_odds[folds == fold, 0] = fit_subset(folds != fold).log_odds(
            features[folds == fold]
        )
    calibrator = fit_logistic(out_of_fold_log_odds, _platt_targets(true_labels), 1.0)
    full_model = fit_subset(folds >= 0)
    (slope,) = calibrator.weights
    calibrated_model = Logistic(
        slope * full_model.weights, slope * full_model.bias + calibrator.bias
    )
    return calibrated_model, calibrator.log_odds(out_of_fold_log_odds)


def _platt_targets(true_labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which prevent overconfident calibration on small samples."""
    num_positive = true_labels.sum()
    return np.where(
        true_labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(true_labels) - num_positive + 2),
    )


def _generate_pseudo_labels(
    views: Sequence[Logistic], confidence: float, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """For each ``learner`` view, yield the rows that the other view confidently pseudo-labels."""
    features = _feature_matrices(pa.table(batch))
    view_probs = [sigmoid(views[view].log_odds(features[view])) for view in VIEWS]
    for learner in VIEWS:
        learner_probs, teacher_probs = view_probs[learner], view_probs[1 - learner]
        pseudo_labels = teacher_probs > 0.5
        learner_probs, teacher_probs = (
            np.where(pseudo_labels, probs, 1 - probs)
            for probs in (learner_probs, teacher_probs)
        )
        is_confident = (teacher_probs >= confidence) & (learner_probs > 1 - confidence)
        rows = batch.filter(is_confident)
        yield {
            **dict(zip(rows.schema.names, rows.columns, strict=True)),
            "learner": np.full(rows.num_rows, learner),
            "label": pseudo_labels[is_confident].astype(np.int32),
        }


def _append_pseudo_labels(
    examples: tuple[np.ndarray, np.ndarray], pseudo_sample: pa.Table, view: int
) -> tuple[np.ndarray, np.ndarray]:
    view_rows = pseudo_sample.filter(pseudo_sample["learner"].to_numpy() == view)
    new_examples = (_feature_matrices(view_rows)[view], view_rows["label"].to_numpy())
    return tuple(
        np.concatenate(pair) for pair in zip(examples, new_examples, strict=True)
    )
