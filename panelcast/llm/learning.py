"""Activation function and optimizer shared by the small NumPy models."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * np.tanh(0.5 * logits) + 0.5


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with sparse updates for embedding tables."""

    def __init__(
        self, parameters: Mapping[str, np.ndarray], learning_rate: float
    ) -> None:
        self.rate = learning_rate
        self._parameters = parameters
        self._means = {name: np.zeros_like(array) for name, array in parameters.items()}
        self._squares = {
            name: np.zeros_like(array) for name, array in parameters.items()
        }
        self._n_steps = dict.fromkeys(parameters, 0)

    def step(
        self, name: str, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one update to the named parameter, optionally only to the given distinct rows."""
        self._n_steps[name] += 1
        m = self._means[name][rows] = 0.9 * self._means[name][rows] + 0.1 * gradient
        v = self._squares[name][rows] = (
            0.99 * self._squares[name][rows] + 0.01 * gradient**2
        )
        bias_correction = (1 - 0.99 ** self._n_steps[name]) ** 0.5 / (
            1 - 0.9 ** self._n_steps[name]
        )
        self._parameters[name][rows] -= (
            self.rate * bias_correction * m / (np.sqrt(v) + 1e-6)
        )

    def step_rows(self, name: str, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply a sparse update, summing the gradients of duplicate row indices."""
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        summed = [
            np.bincount(inverse, column, len(unique_rows)) for column in gradients.T
        ]
        self.step(name, np.stack(summed, axis=1), unique_rows)
