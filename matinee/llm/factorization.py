"""A second-order factorization machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a latent vector, and each feature pair in an example contributes the dot product
of its vectors. This captures interactions a linear model cannot, such as two terms that are only harmful together.
"""

from dataclasses import dataclass

import numpy as np

from matinee.kernels.arrays import offsets_to_row_indices
from matinee.llm.buffers import expand_counts

INIT_SCALE = 0.02
# Adam optimiser hyperparameters: beta1, beta2 and epsilon.
MOMENTUM = 0.9
SCALE_DECAY = 0.999
SCALE_FLOOR = 1e-8


@dataclass(frozen=True)
class TrainingConfig:
    """Latent dimension, gradient descent settings, and L2 penalties that shrink rare features towards zero."""

    rank: int = 8
    steps: int = 600
    batch: int = 2048
    learning_rate: float = 0.1
    weight_penalty: float = 0.02
    vector_penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Examples:
    """A CSR matrix: example ``i`` has the ``features`` and ``values`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "Examples":
        counts = np.diff(self.offsets)[rows]
        row_indices, positions = expand_counts(counts)
        entries = self.offsets[rows][row_indices] + positions
        return Examples(
            np.append(0, np.cumsum(counts)),
            self.features[entries],
            self.values[entries],
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine model. ``vectors`` has one row per latent dimension and one column per feature."""

    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def predict(self, examples: Examples) -> np.ndarray:
        """Return the positive-class probability for each example."""
        return self._forward(examples)[0]

    def gradients(self, examples: Examples, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and vectors."""
        predictions, factors, factor_sums = self._forward(examples)
        rows = offsets_to_row_indices(examples.offsets)
        errors = (predictions - labels) / len(examples)
        entry_grads = errors[rows] * examples.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(examples.features, values, len(self.weights))

        vector_grads = [
            sum_by_feature(entry_grads * (total[rows] - factor))
            for factor, total in zip(factors, factor_sums)
        ]
        return [
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads),
            np.reshape(vector_grads, self.vectors.shape),
        ]

    def _forward(
        self, examples: Examples
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Run the forward pass, summing pairwise interactions in linear time as (squared sum - sum of squares) / 2."""
        rows = offsets_to_row_indices(examples.offsets)
        factors = self.vectors.take(examples.features, axis=1) * examples.values
        factor_sums = [np.bincount(rows, factor, len(examples)) for factor in factors]
        unary_terms = (
            self.weights[examples.features] * examples.values
            - (factors**2).sum(axis=0) / 2
        )
        logits = (
            self.bias
            + np.bincount(rows, unary_terms, len(examples))
            + sum(total**2 for total in factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factors, factor_sums


def fit(
    examples: Examples,
    labels: np.ndarray,
    confidence: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimise the logistic loss with Adam. Each feature's L2 penalties are divided by its positive ``confidence``.

    With no features, the model predicts the smoothed positive-class rate.
    """
    rng = np.random.default_rng(config.seed)
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    vectors = rng.normal(0, INIT_SCALE, (config.rank, len(confidence)))
    model = FactorizationMachine(
        np.log([prior_odds]), np.zeros(len(confidence)), vectors
    )
    if not len(confidence):
        return model
    params = (model.bias, model.weights, model.vectors)
    penalties = (
        0,
        config.weight_penalty / confidence,
        config.vector_penalty / confidence,
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch_indices = rng.choice(
            len(labels), min(config.batch, len(labels)), replace=False
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        gradients = model.gradients(examples.take(batch_indices), labels[batch_indices])
        for param, gradient, penalty, m, v in zip(
            params, gradients, penalties, first_moments, second_moments
        ):
            gradient = gradient + penalty * param / len(labels)
            m += (1 - MOMENTUM) * (gradient - m)
            v += (1 - SCALE_DECAY) * (gradient**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - MOMENTUM**step)
                / (np.sqrt(v / (1 - SCALE_DECAY**step)) + SCALE_FLOOR)
            )
    return model
