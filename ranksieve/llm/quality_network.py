"""A small feed-forward network and the loss gradients used to train it."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Maps the scores of trusted and unlabelled rows to loss gradients with respect to their logits.
LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

N_STEPS = 600

_HIDDEN_UNITS = 16
_BATCH_ROWS = 1024
_LEARNING_RATE = 0.02

# Base weight decay. Training adds 1 / (number of trusted rows) to it.
_WEIGHT_DECAY = 2e-4


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def non_negative_risk_slopes(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return logit gradients of the non-negative positive-unlabelled risk with sigmoid loss.

    If the negative-class risk falls below zero, the gradients push it back toward zero instead of
    minimizing the unbiased risk.
    """
    trusted_grad = prior * trusted * (1 - trusted) / len(trusted)
    unlabelled_grad = unlabelled * (1 - unlabelled) / len(unlabelled)
    if unlabelled.mean() < prior * trusted.mean():
        return trusted_grad, -unlabelled_grad
    return -2 * trusted_grad, unlabelled_grad


def separation_slopes(
    trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return logit gradients of the logistic loss for classifying trusted vs. unlabelled rows."""
    return (trusted - 1) / len(trusted), unlabelled / len(unlabelled)


def unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split flat ``weights`` into hidden weights, hidden bias, output weights and output bias."""
    hidden_weights, *rest = np.split(
        weights, [-2 * _HIDDEN_UNITS - 1, -_HIDDEN_UNITS - 1, -1]
    )
    return hidden_weights.reshape(-1, _HIDDEN_UNITS), *rest


def _forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = unpack_weights(weights)
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, _sigmoid(hidden @ output_weights + output_bias)


def _gradient(
    weights: np.ndarray,
    loss_grad_fn: LossGradientFn,
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    decay: float,
) -> np.ndarray:
    hidden_weights, _, output_weights, _ = unpack_weights(weights)
    inputs = np.vstack([trusted, unlabelled], dtype=np.float64)
    hidden, scores = _forward(weights, inputs)
    output_grad = np.concatenate(loss_grad_fn(*np.split(scores, [len(trusted)])))
    hidden_grad = np.outer(output_grad, output_weights) * (hidden > 0)
    param_grads = [
        inputs.T @ hidden_grad + decay * hidden_weights,
        hidden_grad.sum(axis=0),
        hidden.T @ output_grad + decay * output_weights,
        output_grad.sum(keepdims=True),
    ]
    return np.concatenate(param_grads, axis=None)


@dataclass(frozen=True)
class Network:
    """Network with one hidden layer. ``state`` holds the weights and both Adam moment estimates."""

    state: np.ndarray

    @classmethod
    def untrained(cls, n_inputs: int, seed: int) -> Network:
        """Initialize a network with small random weights."""
        state = np.zeros((3, (n_inputs + 2) * _HIDDEN_UNITS + 1))
        rng = np.random.default_rng(seed)
        for weights in unpack_weights(state[0])[::2]:
            weights[:] = rng.normal(0, 0.1, weights.shape)
        return cls(state)

    def descended(
        self,
        loss_grad_fn: LossGradientFn,
        trusted: np.ndarray,
        unlabelled: np.ndarray,
        steps: range,
    ) -> Network:
        """Return the network after the given Adam steps, which cover every unlabelled row."""
        if not (len(trusted) and len(unlabelled)):
            return self
        rng = np.random.default_rng(steps.start)
        n_epochs = math.ceil(len(steps) * min(1, _BATCH_ROWS / len(unlabelled)))
        shuffled_idx = np.concatenate(
            [rng.permutation(len(unlabelled)) for _ in range(n_epochs)]
        )
        decay = _WEIGHT_DECAY + 1 / len(trusted)
        weights, first_moment, second_moment = state = self.state.copy()
        for step, unlabelled_idx in enumerate(
            np.array_split(shuffled_idx, len(steps)), steps.start + 1
        ):
            trusted_idx = rng.choice(
                len(trusted), min(len(trusted), _BATCH_ROWS), replace=False
            )
            gradient = _gradient(
                weights,
                loss_grad_fn,
                trusted[trusted_idx],
                unlabelled[unlabelled_idx],
                decay,
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step_size = (
                _LEARNING_RATE
                * (1 - step / N_STEPS)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return Network(state)

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Return a score in [0, 1] for each row."""
        return _forward(self.state[0], inputs)[1]
