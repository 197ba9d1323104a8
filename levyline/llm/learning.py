"""Gradient descent utilities shared by the numpy models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    probs = np.exp(logits - logits.max(axis=1, keepdims=True))
    probs /= probs.sum(axis=1, keepdims=True)
    return probs


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    MOMENTUM, SCALE_MOMENTUM, EPSILON = 0.9, 0.99, 1e-8

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self.parameters = parameters
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - self.SCALE_MOMENTUM**self.steps) ** 0.5 / (
            1 - self.MOMENTUM**self.steps
        )
        for param, gradient, first_moment, second_moment in zip(
            self.parameters, gradients, self.means, self.squares
        ):
            first_moment += (1 - self.MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - self.SCALE_MOMENTUM) * (
                gradient * gradient - second_moment
            )
            param -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self.EPSILON)
            )
