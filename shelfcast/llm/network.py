"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., 2017)."""

from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 32
STEPS = 1500
BATCH_ROWS = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
# Every Nth row of each class is held out from training to calibrate the temperature.
CALIBRATION_EVERY = 5

# Clip standardised inputs so that a single outlier cannot dominate a score.
_MAX_Z_SCORE = 6.0
# Floor the standard deviation so that a vector's many low-variance components do not dominate after scaling.
_MIN_STD = 0.5
# Adam's default decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
_TEMPERATURES = np.geomspace(0.1, 10, 201)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Network(NamedTuple):
    """A binary classifier with input standardisation, one tanh hidden layer and a temperature-scaled output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and logits."""
        inputs = np.clip(
            (features - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        hidden = np.tanh(inputs @ self.hidden_weights + self.hidden_bias)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.layers(features)[2] / self.temperature)


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimise the log loss with Adam, updating the network's weights in place."""
    params = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        inputs, hidden, logits = network.layers(features[batch_indices])
        output_error = (_sigmoid(logits) - labels[batch_indices]) / BATCH_ROWS
        hidden_error = np.outer(output_error, network.output_weights) * (1 - hidden**2)
        gradients = [
            inputs.T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ output_error,
            output_error.sum(),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments, strict=True
        ):
            regularised_gradient = gradient + WEIGHT_DECAY * param
            first_moment += (1 - _MEAN_DECAY) * (regularised_gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (
                regularised_gradient**2 - second_moment
            )
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the log loss.

    Labels are smoothed as in Platt (1999) to avoid overconfidence when every row is classified correctly.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    losses = [
        (np.logaddexp(0, logits / temperature) - targets * logits / temperature).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Train the network and calibrate it on a stratified holdout set. Rows must already be in random order.

    If either class is missing, the network predicts the smoothed positive rate for every row.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    positives = np.flatnonzero(labels == 1)
    negatives = np.flatnonzero(labels == 0)
    network = Network(
        centre=np.zeros(num_features),
        spread=np.ones(num_features),
        hidden_weights=rng.standard_normal((num_features, HIDDEN_UNITS))
        / np.sqrt(num_features),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.log([(len(positives) + 1) / (len(negatives) + 1)]),
    )
    if not len(positives) or not len(negatives):
        return network
    is_holdout = np.zeros(len(labels), bool)
    for class_indices in (positives, negatives):
        is_holdout[class_indices[CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY]] = True
    train_features = features[~is_holdout]
    network = network._replace(
        centre=train_features.mean(axis=0),
        spread=np.maximum(train_features.std(axis=0), _MIN_STD),
    )
    _train_with_adam(network, train_features, labels[~is_holdout], rng)
    if not is_holdout.any():
        return network
    return network._replace(
        temperature=fit_temperature(
            network.layers(features[is_holdout])[2], labels[is_holdout]
        )
    )
