"""Shared classifier training utilities: label validation, sampling and logistic regression."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import named


class Logistic(NamedTuple):
    """A fitted logistic regression model."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> Logistic:
    """Fit an L2-regularised logistic regression with Newton's method.

    The weights stay finite even for single-class or empty input.
    """
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    penalties = np.append(np.full(features.shape[1], l2_penalty), 0.01)

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(len(penalties))
    for _ in range(50):
        probabilities = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probabilities - labels) + penalties * weights
        weighted_design = (
            design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        if step @ gradient < 1e-4:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return Logistic(weights[:-1], weights[-1])


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labelled 0 or 1, dropping ids labelled both."""
    parsed_df = labels.selectExpr("doc_id", f"try_cast({label_col} AS INT) AS label")
    by_id = parsed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
    resolved_df = by_id.agg(
        *named(label="if(min(label) = max(label), min(label), NULL)")
    )
    return resolved_df.filter("label IS NOT NULL")


def bounded_sample(df: DataFrame, stratum_expr: str, limit: int) -> pa.Table:
    """Collect the ``limit`` rows with the smallest ``draw`` (a 64-bit hash) in each stratum.

    Assumes a small number of strata. Rows are deduplicated by ``draw``, keeping the smallest row. A
    first pass counts the rows to set a hash threshold, so that only about twice the sample size has
    to be collected and sorted.
    """
    df = df.withColumn("stratum", F.expr(stratum_expr))
    stratum_sizes = df.groupBy("stratum").agg(F.approx_count_distinct("draw")).collect()
    sample_filter = F.lit(False)
    expected_rows = 2 * limit + 100
    for stratum, size in stratum_sizes:
        threshold = min(2**64 * expected_rows // max(size, 1), 2**64 - 1) - 2**63
        sample_filter |= (F.col("stratum") == stratum) & (F.col("draw") <= threshold)
    deduplicated_df = (
        df.filter(sample_filter)
        .groupBy("stratum", "draw")
        .agg(F.min(F.struct("*")).alias("row"))
    )
    sample = (
        deduplicated_df.select("row.*")
        .limit(2 * expected_rows * len(stratum_sizes))
        .toArrow()
    )

    sample = sample.sort_by([("stratum", "ascending"), ("draw", "ascending")])
    strata = sample["stratum"].to_numpy()
    rank_in_stratum = np.arange(len(strata)) - np.searchsorted(strata, strata)
    return sample.filter(rank_in_stratum < limit).sort_by("draw")
