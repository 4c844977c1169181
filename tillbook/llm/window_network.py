"""A small neural network that predicts a symbol from its left and right context.

The context embeddings feed one tanh layer. The output is a two-level hierarchical softmax (class,
then class member), which gives exact probabilities over 4096 symbols from only 128 logits.
"""

from itertools import pairwise
from math import prod

import numpy as np

CLASSES = MEMBERS = 64
SYMBOLS = CLASSES * MEMBERS
# Padding for context positions beyond either end of a text.
PAD_SYMBOL = SYMBOLS
CONTEXT_OFFSETS = (-2, -1, 1, 2)

_EMBEDDING, _HIDDEN = 16, 32
_PARAM_SHAPES = (
    (SYMBOLS + 1, _EMBEDDING),
    (len(CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN),
    (_HIDDEN,),
    (_HIDDEN, CLASSES),
    (CLASSES,),
    (CLASSES, _HIDDEN, MEMBERS),
    (CLASSES, MEMBERS),
)
# With activations in [-1, 1], clipping output weights to this limit keeps exp() in float32 range.
_OUTPUT_LIMIT = 2.0
# Small enough for a batch's logits to fit in the CPU cache.
_ROWS_PER_BATCH = 1024


class WindowNetwork:
    """A network whose layers are views of one flat vector, for easy serialization and averaging."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        layers = np.split(
            parameters, np.cumsum([prod(shape) for shape in _PARAM_SHAPES])[:-1]
        )
        (
            self.embeddings,
            self.hidden_weights,
            self.hidden_bias,
            self.class_weights,
            self.class_bias,
            self.member_weights,
            self.member_bias,
        ) = (
            layer.reshape(shape)
            for layer, shape in zip(layers, _PARAM_SHAPES, strict=True)
        )

    def __reduce__(self):
        return WindowNetwork, (self.parameters,)

    @classmethod
    def untrained(cls, counts: np.ndarray) -> "WindowNetwork":
        """Initialize a network to the unigram distribution. All ``counts`` must be positive."""
        network = cls(np.zeros(sum(map(prod, _PARAM_SHAPES)), np.float32))
        rng = np.random.default_rng(0)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.hidden_weights[:] = rng.normal(0, 0.2, network.hidden_weights.shape)
        counts = counts.reshape(CLASSES, MEMBERS)
        network.class_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
        network.member_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target given its context."""
        order = np.argsort((targets // MEMBERS).astype(np.uint8), kind="stable")
        contexts = contexts.take(order, axis=0)
        targets = targets.take(order)
        result = np.empty(len(targets))
        for class_id, rows in _class_slices(targets):
            log_probs = self._score_class(
                class_id, contexts[rows], targets[rows] % MEMBERS
            )
            result[order[rows]] = log_probs
        return result

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the parameters' layout."""
        order = np.argsort(targets, kind="stable")
        contexts = contexts.take(order, axis=0)
        targets = targets.take(order)
        inputs, hidden, errors = self._forward(contexts, targets)
        errors *= (1 / len(targets) / _totals(errors))[..., None]
        errors[_target_indices(targets)] -= 1 / len(targets)
        class_errors, member_errors = errors

        grads = WindowNetwork(np.zeros_like(self.parameters))
        ones = np.ones(len(targets), hidden.dtype)
        d_hidden = np.empty_like(hidden)
        grads.class_weights[:], grads.class_bias[:] = (
            hidden.T @ class_errors,
            ones @ class_errors,
        )
        for class_id, rows in _class_slices(targets):
            slice_errors = member_errors[rows]
            np.dot(hidden[rows].T, slice_errors, out=grads.member_weights[class_id])
            np.dot(ones[rows], slice_errors, out=grads.member_bias[class_id])
            np.dot(slice_errors, self.member_weights[class_id].T, out=d_hidden[rows])
        d_hidden += class_errors @ self.class_weights.T
        d_hidden *= 1 - hidden**2
        grads.hidden_weights[:], grads.hidden_bias[:] = (
            inputs.T @ d_hidden,
            ones @ d_hidden,
        )
        indices = contexts.astype(np.intp)[..., None] * _EMBEDDING + np.arange(
            _EMBEDDING
        )
        np.add.at(
            grads.embeddings.ravel(),
            indices.ravel(),
            (d_hidden @ self.hidden_weights.T).ravel(),
        )
        return grads.parameters

    def trained(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        steps: int,
        learning_rate: float,
    ) -> "WindowNetwork":
        """Return a copy trained with Adam for one epoch, shuffled into ``steps`` mini-batches."""
        network = WindowNetwork(self.parameters.copy())
        order = np.random.default_rng(len(targets)).permutation(len(targets))
        first_moment, second_moment = np.zeros((2, len(self.parameters)), np.float32)
        batches = [rows for rows in np.array_split(order, steps) if len(rows)]
        for step, rows in enumerate(batches, 1):
            gradient = network.gradient(contexts[rows], targets[rows])
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = (
                learning_rate * (1 - step / (len(batches) + 1)) * bias_correction
            )
            network.parameters -= _adam_step(
                gradient, first_moment, second_moment, step_size
            )
            for weights in (network.class_weights, network.member_weights):
                weights.clip(-_OUTPUT_LIMIT, _OUTPUT_LIMIT, out=weights)
        return network

    def _score_class(
        self, class_id: int, contexts: np.ndarray, members: np.ndarray
    ) -> np.ndarray:
        """Compute ``log_probabilities`` for one class, with one matmul for both softmax levels."""
        weights = np.empty((_HIDDEN + 1, CLASSES + MEMBERS), self.parameters.dtype)
        weights[:-1, :CLASSES], weights[-1, :CLASSES] = (
            self.class_weights,
            self.class_bias,
        )
        weights[:-1, CLASSES:] = self.member_weights[class_id]
        weights[-1, CLASSES:] = self.member_bias[class_id]
        probs = np.empty((2, len(members)))
        for start in range(0, len(members), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            _, hidden = self._hidden(contexts[rows])
            scores = (
                np.column_stack([hidden, np.ones(len(hidden), hidden.dtype)]) @ weights
            )
            np.exp(scores, out=scores)
            probs[0, rows] = scores[:, class_id]
            probs[1, rows] = scores[np.arange(len(scores)), CLASSES + members[rows]]
            probs[:, rows] /= _totals(scores.reshape(-1, CLASSES)).reshape(-1, 2).T
        return np.log(np.maximum(probs, 1e-30).prod(axis=0))

    def _hidden(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the hidden activations."""
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = inputs @ self.hidden_weights
        hidden += self.hidden_bias
        return inputs, np.tanh(hidden, out=hidden)

    def _forward(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, hidden activations and exponentiated logits.

        The logits cover all classes and the members of each target's class. Targets must be sorted.
        """
        inputs, hidden = self._hidden(contexts)
        logits = np.empty((2, len(targets), CLASSES), hidden.dtype)
        np.add(hidden @ self.class_weights, self.class_bias, out=logits[0])
        for class_id, rows in _class_slices(targets):
            np.dot(hidden[rows], self.member_weights[class_id], out=logits[1, rows])
        logits[1] += self.member_bias.take(targets // MEMBERS, axis=0)
        return inputs, hidden, np.exp(logits, out=logits)


def _adam_step(
    gradient: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    step_size: float,
) -> np.ndarray:
    """Update both moments in place and overwrite ``gradient`` with the Adam step.

    The moments are stored as decayed sums (10x and 100x the moving averages). These factors cancel
    out in the step.
    """
    first_moment *= 0.9
    first_moment += gradient
    second_moment *= 0.99
    second_moment += np.square(gradient, out=gradient)
    step = np.sqrt(second_moment, out=gradient)
    step += 1e-3
    np.divide(first_moment, step, out=step)
    step *= step_size
    return step


def _class_slices(targets: np.ndarray) -> list[tuple[int, slice]]:
    """Return (class id, row slice) for each class present. Targets must be sorted by class."""
    offsets = np.searchsorted(targets // MEMBERS, np.arange(CLASSES + 1)).tolist()
    ranges = enumerate(pairwise(offsets))
    return [
        (class_id, slice(start, end))
        for class_id, (start, end) in ranges
        if start < end
    ]


def _target_indices(targets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the indices of each target's class and member in the logits array."""
    return (
        np.arange(2)[:, None],
        np.arange(len(targets)),
        np.stack(np.divmod(targets, MEMBERS)),
    )


def _totals(scores: np.ndarray) -> np.ndarray:
    # A matmul is several times faster than sum() over such a short axis.
    return scores @ np.ones(CLASSES, scores.dtype)
