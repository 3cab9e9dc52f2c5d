"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(0.25, 16, 121)
_BATCH_ROWS = 128
# Inputs are clipped to this many standard deviations from the training mean.
_INPUT_RANGE = 8.0


class Network(NamedTuple):
    """A multilayer perceptron with standardised inputs, one ReLU layer and one output logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's standardised inputs, hidden activations and uncalibrated logit."""
        inputs = np.clip(
            (features - self.centre) / self.spread, -_INPUT_RANGE, _INPUT_RANGE
        )
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of class 1 for each row."""
        return sigmoid(self.layers(features)[2] / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    hidden_units: int = 64,
    steps: int = 2000,
    input_noise: float = 0.0,
    seed: int = 0,
) -> Network:
    """Train with AdamW on 80% of the rows and fit the temperature on the remaining 20%.

    Gaussian noise of ``input_noise`` standard deviations is added to the training inputs to reduce
    overfitting on small samples. If either class is missing, the network predicts the smoothed
    proportion of class 1 for every row, which is 0.5 for an empty training set.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    has_both_classes = len(np.unique(labels)) == 2
    positive_rate = (weights @ labels + 1) / (weights.sum() + 2)
    network = Network(
        features.mean(axis=0) if has_both_classes else np.zeros(n_features),
        features.std(axis=0) + 1e-9 if has_both_classes else np.ones(n_features),
        rng.normal(0, 0.3 / np.sqrt(n_features), (n_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.log([positive_rate / (1 - positive_rate)]),
    )
    if not has_both_classes:
        return network

    is_calibration = np.arange(len(labels)) % 5 == 4
    parameters = network[2:6]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    batches = rng.choice(np.flatnonzero(~is_calibration), (steps, _BATCH_ROWS))
    for step, indices in enumerate(batches, start=1):
        noise = rng.normal(0, input_noise * network.spread, (len(indices), n_features))
        inputs, hidden, logits = network.layers(features[indices] + noise)
        d_logits = weights[indices] * (sigmoid(logits) - labels[indices]) / len(indices)
        d_hidden = np.outer(d_logits, network.output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(),
        )
        learning_rate = 0.01 * (1 - step / (steps + 1))
        for parameter, (mean, mean_sq), gradient in zip(parameters, moments, gradients):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            update = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
            parameter -= learning_rate * (update + 0.1 * parameter)

    logits = network.layers(features[is_calibration])[2]
    temperature = fit_temperature(
        logits, labels[is_calibration], weights[is_calibration]
    )
    return network._replace(temperature=temperature)


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature that minimises the log loss of ``logits``, or 1 for empty input.

    Labels are smoothed as in Platt scaling, so that a perfectly classified sample does not lead to
    overconfident probabilities.
    """
    if len(labels) == 0:
        return 1.0
    smoothing = 1 / (np.bincount(labels)[labels] + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (
        np.logaddexp(0, scaled_logits) - np.abs(labels - smoothing) * scaled_logits
    ) @ weights
    return float(_TEMPERATURES[losses.argmin()])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
