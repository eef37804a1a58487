"""A second-order factorization machine for sparse rows (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from appgauge.llm.models.logistic import sigmoid


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of ``count`` rows in COO format: row, feature and value per nonzero entry."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, values, self.count)

    @cached_property
    def pair_value(self) -> np.ndarray:
        """Values scaled so a row's interaction term is linear, not quadratic, in its entry count."""
        return self.value / np.sqrt(np.bincount(self.row)[self.row])


@dataclass(frozen=True)
class FactorizationMachine:
    """A log-odds model with a bias, linear weights and factorized pairwise interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        rank: int,
        l1: float = 0.3,
        l2: float = 0.3,
        num_steps: int = 200,
        seed: int = 0,
    ) -> FactorizationMachine:
        """Minimize the summed log loss with Adam, applying ``l1`` to weights and ``l2`` to factors.

        If label 1 is the majority class, its rows are downweighted to balance the classes.
        """
        num_negative, num_positive = np.bincount(labels, minlength=2)
        sample_weights = np.where(
            labels, min(num_negative / max(num_positive, 1), 1), 1
        )
        prior = np.log((min(num_positive, num_negative) + 0.5) / (num_negative + 0.5))
        factors = np.random.default_rng(seed).normal(0, 0.1, (rank, num_features))
        model = cls(np.array([prior]), np.zeros(num_features), factors)
        parameters = (model.bias, model.weights, model.factors)
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, num_steps + 1):
            errors = sample_weights * (model.predict(rows) - labels)
            bias_grad, weights_grad, factors_grad = model._gradients(rows, errors)
            weights_grad = weights_grad + l1 * np.sign(model.weights)
            factors_grad = factors_grad + l2 * model.factors
            learning_rate = 0.3 * (1 - step / num_steps)
            for param, (first_moment, second_moment), gradient in zip(
                parameters, moments, (bias_grad, weights_grad, factors_grad)
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.1 * (gradient**2 - second_moment)
                param -= (
                    learning_rate
                    * first_moment
                    / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-8)
                )
        return model

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        log_odds = self.bias + rows.row_sums(self.weights[rows.feature] * rows.value)
        for factor in self.factors:
            # The sum of pairwise products equals (square of the sum - sum of the squares) / 2.
            terms = factor[rows.feature] * rows.pair_value
            log_odds += (rows.row_sums(terms) ** 2 - rows.row_sums(terms**2)) / 2
        return sigmoid(log_odds)

    def _gradients(
        self, rows: SparseRows, errors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        entry_errors = errors[rows.row]
        num_features = len(self.weights)
        factors_grad = np.zeros_like(self.factors)
        for factor, gradient in zip(self.factors, factors_grad):
            terms = factor[rows.feature] * rows.pair_value
            derivatives = rows.pair_value * (rows.row_sums(terms)[rows.row] - terms)
            gradient += np.bincount(
                rows.feature, entry_errors * derivatives, num_features
            )
        weights_grad = np.bincount(
            rows.feature, entry_errors * rows.value, num_features
        )
        return errors.sum(keepdims=True), weights_grad, factors_grad
