"""A second-order factorisation machine for binary classification. See Rendle, "Factorization Machines" (2010)."""

from typing import NamedTuple, Self

import numpy as np

from cardwatch.llm.arrays import CsrMatrix, row_numbers

BATCH_SIZE = 256
TRAINING_STEPS = 320
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-4
INITIAL_STDDEV = 0.01
INITIAL_SQUARED_GRADIENT = 1e-4


class FactorisationMachine(NamedTuple):
    """Linear weights and latent factors. Features i and j have interaction weight <factors[:, i], factors[:, j]>."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, features: CsrMatrix, labels: np.ndarray, width: int, rank: int, seed: int
    ) -> Self:
        """Minimise the logistic loss with mini-batch AdaGrad. With no training data, the model always predicts 0.5."""
        if not len(labels):
            return cls(np.zeros(width), np.zeros((rank, width)))
        rng = np.random.default_rng(seed)
        parameters = np.vstack(
            [np.zeros(width), rng.normal(0, INITIAL_STDDEV, (rank, width))]
        )
        model = cls(parameters[0], parameters[1:])
        squared_grad_sum = np.full_like(parameters, INITIAL_SQUARED_GRADIENT)
        for _ in range(TRAINING_STEPS):
            batch_indices = rng.choice(
                len(labels), min(BATCH_SIZE, len(labels)), replace=False
            )
            gradient = (
                model.gradient(features.take(batch_indices), labels[batch_indices])
                + WEIGHT_DECAY * parameters
            )
            squared_grad_sum += gradient**2
            parameters -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    def margins(self, features: CsrMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and per-factor sums.

        The pairwise interaction term equals (square of the sum - sum of the squares) / 2,
        so the cost is linear in the number of features.
        """
        factor_sums = np.array([features.dot(factor) for factor in self.factors])
        sum_of_squares = features._replace(values=features.values**2).dot(
            np.einsum("fi,fi->i", self.factors, self.factors)
        )
        return (
            features.dot(self.weights)
            + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2,
            factor_sums,
        )

    def probabilities(self, features: CsrMatrix) -> np.ndarray:
        return _sigmoid(self.margins(features)[0])

    def gradient(self, features: CsrMatrix, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss: one row for the weights, then one per factor."""
        margins, factor_sums = self.margins(features)
        row_indices = row_numbers(features.offsets)
        width = len(self.weights)
        grad_terms = ((_sigmoid(margins) - labels) / len(labels))[
            row_indices
        ] * features.values
        factor_grads = np.array(
            [
                np.bincount(features.columns, grad_terms * sums[row_indices], width)
                for sums in factor_sums
            ]
        )
        factor_grads -= self.factors * np.bincount(
            features.columns, grad_terms * features.values, width
        )
        return np.vstack(
            [np.bincount(features.columns, grad_terms, width), factor_grads]
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
