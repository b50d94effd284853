"""A second-order factorization machine over sparse rows (Rendle, "Factorization Machines", 2010).

Each feature has a weight and a short latent factor vector, and two features interact through the dot
product of their factors. The sum over all pairs equals (square of the sum - sum of the squares) / 2,
so scoring a row is linear in its number of features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tunelake.llm.arrays import lengths_to_offsets, ranges


class SparseRows(NamedTuple):
    """A feature matrix in compressed sparse row (CSR) format. Rows must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_idx: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_idx + 1] - self.offsets[row_idx]
        entry_idx, _ = ranges(self.offsets[row_idx], lengths)
        return SparseRows(
            self.features[entry_idx],
            self.values[entry_idx],
            lengths_to_offsets(lengths),
        )


class FactorizationMachine(NamedTuple):
    """A binary classifier whose `factors` matrix has shape (rank, number of features)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def chances(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        lengths = np.diff(rows.offsets)
        width = len(self.weights)
        entry_grads = np.repeat(errors, lengths) * rows.values
        leave_one_out_sums = np.repeat(sums, lengths, axis=1) - terms
        factor_grads = [
            np.bincount(rows.features, entry_grads * factor_sums, width)
            for factor_sums in leave_one_out_sums
        ]
        return (
            errors.sum(keepdims=True),
            np.bincount(rows.features, entry_grads, width),
            np.array(factor_grads),
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = rows.offsets[:-1]
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, starts, axis=1)
        interactions = (
            np.square(sums).sum(axis=0)
            - np.add.reduceat(np.square(terms).sum(axis=0), starts)
        ) / 2
        logits = (
            self.bias
            + np.add.reduceat(self.weights[rows.features] * rows.values, starts)
            + interactions
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    width: int,
    rank: int,
    steps: int,
    penalties: tuple[float, float],
    seed: int,
) -> FactorizationMachine:
    """Minimize the logistic loss with mini-batch Adam. With no training rows, the model predicts 0.5.

    `penalties` holds the L2 regularization strengths for the weights and the factors.
    """
    batch_size = 64
    learning_rate = 0.03
    betas = (0.9, 0.999)
    rng = np.random.default_rng(seed)
    # Features absent from the training data keep zero factors, so they never affect a score.
    is_seen = np.bincount(rows.features, minlength=width) > 0
    model = FactorizationMachine(
        np.zeros(1), np.zeros(width), rng.normal(0, 0.01, (rank, width)) * is_seen
    )
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in model] for _ in betas
    )
    for step in range(1, steps + 1 if len(labels) else 0):
        batch_idx = rng.integers(len(labels), size=batch_size)
        grads = model.gradients(rows.take(batch_idx), labels[batch_idx])
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - betas[1] ** step)
            / (1 - betas[0] ** step)
        )
        for parameter, grad, penalty, first_moment, second_moment in zip(
            model, grads, (0, *penalties), first_moments, second_moments
        ):
            grad += penalty * parameter
            first_moment += (1 - betas[0]) * (grad - first_moment)
            second_moment += (1 - betas[1]) * (np.square(grad) - second_moment)
            # A large epsilon keeps updates for rare words smaller than those for common features.
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
    return model
