"""A small numpy neural network that predicts a masked token from its context window.

The context embeddings are concatenated and passed through one hidden layer. The output is an exact
two-level hierarchical softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001): first
the token's class, then the token within that class. Its cost therefore scales with the square root
of the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap
from math import prod

import numpy as np

from levyline.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, run_offsets

# Clipping logits keeps exp() finite without having to compute each row's maximum.
MAX_LOGIT = 40.0

# Sized so that the activations of one chunk fit in a single core's cache.
CHUNK_ROWS = 512

ClassSlices = list[tuple[int, slice]]


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: `reach` context tokens per side, `classes` classes of `classes` tokens."""

    reach: int = 2
    classes: int = 64
    embedding: int = 16
    hidden: int = 32

    @property
    def n_tokens(self) -> int:
        return self.classes**2

    @property
    def layout(self) -> list[tuple[int, ...]]:
        return [
            (self.n_tokens + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden,),
            (self.hidden, self.classes),
            (self.classes, self.hidden, self.classes),
        ]

    def contexts(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's context, excluding itself, padded with `n_tokens` at text edges."""
        positions = np.arange(len(tokens)) + self.reach * (
            offsets_to_segment_ids(offsets) + 1
        )
        padded = np.full(
            len(tokens) + self.reach * len(offsets), self.n_tokens, np.int32
        )
        padded[positions] = tokens
        shifts = [shift for shift in range(-self.reach, self.reach + 1) if shift]
        return np.stack([padded[positions + shift] for shift in shifts], axis=1)


class WindowNetwork:
    """A network whose parameters are named views into one flat float32 `weights` vector.

    The last hidden unit is fixed at 1, so its weights act as the biases of both softmax levels.
    """

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None) -> None:
        offsets = lengths_to_offsets(np.array([prod(dims) for dims in shape.layout]))
        self.shape = shape
        weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        # An unpickled array has its own dtype instance, which propagates to derived arrays.
        # The np.add.at fast path requires numpy's built-in instance, which the view restores.
        self.weights = weights.view(weights.dtype.type)
        params = np.split(self.weights, offsets[1:-1])
        (
            self.embeddings,
            self.to_hidden,
            self.hidden_bias,
            self.to_class,
            self.to_member,
        ) = (param.reshape(dims) for param, dims in zip(params, shape.layout))

    @classmethod
    def initial(
        cls, shape: NetworkShape, token_counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialize a network that predicts the unigram distribution regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        network.to_hidden[:] = rng.normal(
            0, len(network.to_hidden) ** -0.5, network.to_hidden.shape
        )
        counts = token_counts.reshape(shape.classes, shape.classes) + 0.1
        network.to_class[-1] = np.log(counts.sum(axis=1) / counts.sum())
        network.to_member[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return log P(token | context) for each row."""
        result = np.zeros(len(tokens))
        for rows, slices in self._chunks(tokens):
            _, _, *exp_logits = self._forward(contexts.take(rows, axis=0), slices)
            for scores, targets in zip(
                exp_logits, np.divmod(tokens[rows], self.shape.classes)
            ):
                result[rows] += np.log(
                    scores[np.arange(len(rows)), targets] / _row_sums(scores)
                )
        return result

    def gradient(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the layout of `weights`."""
        grad = WindowNetwork(self.shape)
        for rows, slices in self._chunks(tokens):
            self._add_slope(grad, contexts.take(rows, axis=0), tokens[rows], slices)
        grad.weights /= len(tokens)
        return grad.weights

    def _add_slope(
        self,
        grad: WindowNetwork,
        contexts: np.ndarray,
        tokens: np.ndarray,
        slices: ClassSlices,
    ) -> None:
        inputs, hidden, class_errors, member_errors = self._forward(contexts, slices)
        level_targets = np.divmod(tokens, self.shape.classes)
        for errors, targets in zip((class_errors, member_errors), level_targets):
            errors *= 1 / _row_sums(errors)[:, None]
            errors[np.arange(len(tokens)), targets] -= 1

        hidden_grad = np.empty_like(hidden)
        for class_id, rows in slices:
            grad.to_member[class_id] += np.dot(hidden[rows].T, member_errors[rows])
            np.dot(
                member_errors[rows], self.to_member[class_id].T, out=hidden_grad[rows]
            )
        grad.to_class += hidden.T @ class_errors
        hidden_grad += class_errors @ self.to_class.T
        hidden_grad *= hidden > 0
        hidden_grad[:, -1] = 0
        grad.to_hidden += inputs.T @ hidden_grad
        grad.hidden_bias += _row_sums(hidden_grad.T)

        indices = contexts.reshape(-1, 1) * self.shape.embedding + np.arange(
            self.shape.embedding
        )
        np.add.at(
            grad.embeddings.reshape(-1),
            indices.ravel(),
            (hidden_grad @ self.to_hidden.T).ravel(),
        )

    def _chunks(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, ClassSlices]]:
        """Yield chunks of row indices sorted by class, with each class's slice of the chunk."""
        classes = (tokens // self.shape.classes).astype(np.uint16)
        order = np.argsort(classes, kind="stable")
        for start in range(0, len(order), CHUNK_ROWS):
            rows = order[start : start + CHUNK_ROWS]
            offsets = run_offsets(classes[rows])
            class_ids = classes[rows[offsets[:-1]]].tolist()
            yield rows, list(zip(class_ids, starmap(slice, pairwise(offsets.tolist()))))

    def _forward(
        self, contexts: np.ndarray, slices: ClassSlices
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, hidden activations, and unnormalized class and member probabilities.

        Rows must be sorted by class.
        """
        inputs = self.embeddings.take(contexts, axis=0).reshape(
            len(contexts), len(self.to_hidden)
        )
        hidden = inputs @ self.to_hidden
        hidden += self.hidden_bias
        hidden.clip(0, np.inf, out=hidden)
        hidden[:, -1] = 1
        class_scores = hidden @ self.to_class
        member_scores = np.empty_like(class_scores)
        for class_id, rows in slices:
            np.dot(hidden[rows], self.to_member[class_id], out=member_scores[rows])
        for logits in (class_scores, member_scores):
            np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
        return inputs, hidden, class_scores, member_scores


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)
