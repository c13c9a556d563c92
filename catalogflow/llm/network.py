"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace
from itertools import count

import numpy as np

BATCH_ROWS = 256
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.001
# Stop training when the loss improves by less than MIN_IMPROVEMENT over this many steps.
STEPS_PER_EVAL = 200
MIN_IMPROVEMENT = 1e-4
# Hold out every fifth example to fit the temperature.
CALIBRATION_STRIDE = 5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and one output. Each layer's last row is its bias."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        seed: int = 0,
    ) -> "Network":
        """Train on pre-shuffled examples. If either class is missing, the model predicts the smoothed class prior."""
        n_features = inputs.shape[1]
        n_positive = int(labels.sum())
        if n_positive in (0, len(labels)):
            prior_logit = np.log((n_positive + 1) / (len(labels) - n_positive + 1))
            return cls(
                np.zeros(n_features),
                np.ones(n_features),
                np.zeros((n_features + 1, 0)),
                np.array([prior_logit]),
            )
        rng = np.random.default_rng(seed)
        hidden = rng.normal(0, n_features**-0.5, (n_features + 1, hidden_size))
        output = rng.normal(0, 0.1, hidden_size + 1)
        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, hidden, output)
        holdout = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
        network._descend(inputs[~holdout], labels[~holdout], rng)
        return replace(
            network,
            temperature=_fit_temperature(
                network._forward(inputs[holdout])[2], labels[holdout]
            ),
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self._forward(inputs)[2] / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ones = np.ones(len(inputs))
        features = np.column_stack(((inputs - self.centre) / self.spread, ones))
        activations = np.column_stack((np.maximum(features @ self.hidden, 0), ones))
        return features, activations, activations @ self.output

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Update the weights in place with Adam until the L2-regularised cross-entropy stops improving."""
        layers = (self.hidden, self.output)
        best_loss = np.inf
        moments = [np.zeros((2, *layer.shape)) for layer in layers]
        for step in count(1):
            batch_idx = rng.integers(len(labels), size=BATCH_ROWS)
            features, activations, logits = self._forward(inputs[batch_idx])
            error = (sigmoid(logits) - labels[batch_idx]) / BATCH_ROWS
            gradients = (
                features.T @ (np.outer(error, self.output) * (activations > 0))[:, :-1],
                activations.T @ error,
            )
            for layer, gradient, (exp_avg, exp_avg_sq) in zip(
                layers, gradients, moments
            ):
                gradient += WEIGHT_DECAY * layer
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                layer -= (
                    LEARNING_RATE
                    * exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
                )
            if step % STEPS_PER_EVAL == 0:
                l2_penalty = (
                    WEIGHT_DECAY / 2 * sum(np.square(layer).sum() for layer in layers)
                )
                loss = _cross_entropy(self._forward(inputs)[2], labels) + l2_penalty
                if not loss < best_loss - MIN_IMPROVEMENT:
                    return
                best_loss = loss


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - targets * logits))


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises holdout loss. Platt's label smoothing stops it collapsing to zero."""
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    return float(
        min(
            np.geomspace(0.1, 10, 201),
            key=lambda temperature: _cross_entropy(logits / temperature, targets),
        )
    )
