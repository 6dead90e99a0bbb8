"""A two-layer MLP for binary classification, calibrated with temperature scaling.

Temperature scaling follows Guo et al., "On Calibration of Modern Neural Networks" (2017).
"""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class MLPClassifier:
    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = (
            features - self.center
        ) / self.scale @ self.hidden_weights + self.hidden_bias
        return np.maximum(hidden, 0) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> MLPClassifier:
    """Train on a stratified 80% split and fit the temperature on the 20% holdout.

    If either class is missing, return a constant model that predicts the smoothed positive rate,
    which is 0.5 for empty input.
    """
    n_features = features.shape[1]
    if len(np.unique(labels)) < 2:
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        empty_weights = np.zeros((n_features, 0)), np.zeros(0), np.zeros(0)
        return MLPClassifier(
            np.zeros(n_features), np.ones(n_features), *empty_weights, np.log(odds)
        )

    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        class_indices = np.flatnonzero(labels == label)
        is_holdout[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    network = _train(features[~is_holdout], labels[~is_holdout], hidden_units, seed)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 for empty input.

    Targets are smoothed as in Platt scaling to avoid overconfidence on a small, error-free sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> MLPClassifier:
    """Minimize the log loss with Adam."""
    rng = np.random.default_rng(seed)
    center = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = (features - center) / scale
    weights = [
        rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(()),
    ]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = _compute_gradients(inputs[batch], labels[batch], *weights)
        lr = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return MLPClassifier(center, scale, *weights)


def _compute_gradients(
    inputs, labels, hidden_weights, hidden_bias, output_weights, output_bias
) -> list:
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    output_error = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_error = np.outer(output_error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ output_error + _WEIGHT_DECAY * output_weights,
        output_error.sum(),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
