"""A linear-chain conditional random field (CRF) for binary inside/outside span tagging.

With two tags, the transition matrix reduces to a bias and a single coupling weight, which is added
when adjacent tokens are both inside. Each forward or backward message is then a scalar odds value.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np

_LOG_ODDS_LIMIT = 30


class ChainCrf(NamedTuple):
    """CRF parameters: token feature weights and transition weights."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(
        self, features: np.ndarray, has_prev: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(token is inside) and P(token and its predecessor are inside) for each token.

        ``features`` holds feature indices, with one row per template and one column per token.
        Sequences can be concatenated: ``has_prev`` is false at the first token of each.
        """
        log_odds = self.weights.take(features).sum(axis=0, dtype=np.float64) + self.bias
        odds = np.exp(log_odds.clip(-_LOG_ODDS_LIMIT, _LOG_ODDS_LIMIT))
        transition = np.where(has_prev, np.exp(self.coupling), 1.0)
        forward = _messages(odds, transition)
        backward = _messages(odds[::-1], np.roll(transition, -1)[::-1])[::-1]
        marginal_odds = forward * backward / odds
        p_inside = marginal_odds / (1 + marginal_odds)
        prev_odds = transition * np.roll(forward, 1)
        return p_inside, p_inside * prev_odds / (1 + prev_odds) * has_prev


def fit_crf(
    features: np.ndarray,
    has_prev: np.ndarray,
    tags: np.ndarray,
    num_features: int,
    l2_penalty: float = 0.02,
    num_iterations: int = 45,
) -> ChainCrf:
    """Fit a CRF to boolean ``tags`` by maximising the L2-regularised log-likelihood.

    Feature indices must be below ``num_features``. Training uses Rprop, which updates each weight
    by the sign of its gradient with a per-weight step size. This suits skewed feature frequencies,
    where some features occur twice and others in every sentence.
    """
    observed, encoded = np.unique(features, return_inverse=True)
    num_pairs = np.sum(tags & np.roll(tags, 1) & has_prev)
    weights = np.zeros(len(observed) + 2)
    weights[-2] = np.log((tags.sum() + 0.01) / (len(tags) + 1))
    ridge = np.append(np.full(len(observed), l2_penalty), [0, 1])
    step_size = np.full(len(weights), 0.1)
    prev_sign = np.zeros(len(weights))
    for _ in range(num_iterations):
        p_inside, p_pair = ChainCrf(weights[:-2], *weights[-2:]).marginals(
            encoded, has_prev
        )
        residual = p_inside - tags
        feature_grad = sum(
            np.bincount(template, residual, len(observed)) for template in encoded
        )
        grad = (
            np.append(feature_grad, [residual.sum(), p_pair.sum() - num_pairs])
            + ridge * weights
        )
        agreement = np.sign(grad) * prev_sign
        step_size = np.minimum(
            step_size * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_sign = np.sign(grad) * (agreement >= 0)
        weights -= prev_sign * step_size
    feature_weights = np.zeros(num_features, np.float32)
    feature_weights[observed] = weights[:-2]
    return ChainCrf(feature_weights, *weights[-2:])


def _messages(odds: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Solve m[t] = odds[t] * (1 + transition[t] * m[t - 1]) / (1 + m[t - 1]) with a blocked scan.

    Each step is a linear fractional transformation, so a block of steps composes exactly into one.
    The scan composes all blocks at once, propagates messages between blocks, then computes the
    messages within each block. This takes about 3 sqrt(n) array steps instead of n.
    """
    width = isqrt(len(odds)) + 1
    unary, coupled = (
        np.pad(arr, (0, width * width - len(odds)), constant_values=1)
        .reshape(width, width)
        .T.copy()
        for arr in (odds, odds * transition)
    )
    # A block maps m to (numer[0] + numer[1] m) / (denom[0] + denom[1] m).
    denom, numer = np.zeros((2, 2, width))
    denom[0] = numer[1] = 1
    for step in range(width):
        numer, denom = unary[step] * denom + coupled[step] * numer, denom + numer
        numer, denom = numer / denom[0], denom / denom[0]

    block_inputs = [0.0]
    for a, b, c, d in np.concatenate([numer, denom]).T[:-1].tolist():
        block_inputs.append((a + b * block_inputs[-1]) / (c + d * block_inputs[-1]))

    messages = np.empty((width, width))
    message = np.array(block_inputs)
    for step in range(width):
        messages[step] = message = (unary[step] + coupled[step] * message) / (
            1 + message
        )
    return messages.T.ravel()[: len(odds)]
