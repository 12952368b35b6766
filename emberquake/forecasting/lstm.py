"""A single-layer LSTM (Hochreiter and Schmidhuber, 1997) in NumPy, run locally on each shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class Lstm:
    """An LSTM that maps inputs of shape (steps, sequences, width) to a probability per step.

    The output is added to the first input feature, a log odds, so an untrained network predicts
    that baseline. All weights are stored in one flat vector, which makes them easy to average.
    """

    width: int
    hidden: int = 8

    def initial_weights(self, seed: int = 1) -> np.ndarray:
        """Initialise the gate weights to small random values and the output weights to zero."""
        num_gate_weights = (self.width + self.hidden + 1) * 4 * self.hidden
        return np.append(
            np.random.default_rng(seed).normal(0, 0.1, num_gate_weights),
            np.zeros(self.hidden),
        )

    def predict(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return predicted probabilities of shape (steps, sequences)."""
        return self._forward(weights, inputs)[0]

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        labels: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the masked mean log loss by backpropagation through time."""
        gate_weights, output_weights = self._unpack(weights)
        probabilities, cache = self._forward(weights, inputs)
        d_logits = (probabilities - labels) * mask / max(mask.sum(), 1)
        d_gate_weights = np.zeros_like(gate_weights)
        d_output_weights = np.zeros_like(output_weights)
        d_hidden = d_cell = 0.0
        for d_logit, step_cache in zip(d_logits[::-1], cache[::-1]):
            (
                concat_input,
                input_gate,
                forget_gate,
                output_gate,
                candidate,
                prev_cell_state,
                cell_tanh,
            ) = step_cache
            d_output_weights += d_logit @ (output_gate * cell_tanh)
            d_hidden = d_hidden + np.outer(d_logit, output_weights)
            d_cell = d_cell + d_hidden * output_gate * (1 - cell_tanh**2)
            d_preactivations = np.hstack(
                [
                    d_cell * candidate * input_gate * (1 - input_gate),
                    d_cell * prev_cell_state * forget_gate * (1 - forget_gate),
                    d_hidden * cell_tanh * output_gate * (1 - output_gate),
                    d_cell * input_gate * (1 - candidate**2),
                ]
            )
            d_gate_weights += concat_input.T @ d_preactivations
            d_hidden = d_preactivations @ gate_weights[: self.hidden].T
            d_cell = d_cell * forget_gate
        return np.append(d_gate_weights, d_output_weights)

    def _unpack(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            weights[: -self.hidden].reshape(-1, 4 * self.hidden),
            weights[-self.hidden :],
        )

    def _forward(
        self, weights: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        gate_weights, output_weights = self._unpack(weights)
        hidden_state = cell_state = np.zeros((inputs.shape[1], self.hidden))
        bias = np.ones((inputs.shape[1], 1))
        logits, cache = [], []
        for step_input in inputs:
            concat_input = np.hstack([hidden_state, step_input, bias])
            *gate_preactivations, candidate_preactivation = np.hsplit(
                concat_input @ gate_weights, 4
            )
            input_gate, forget_gate, output_gate = map(_sigmoid, gate_preactivations)
            candidate = np.tanh(candidate_preactivation)
            prev_cell_state = cell_state
            cell_state = forget_gate * cell_state + input_gate * candidate
            cell_tanh = np.tanh(cell_state)
            hidden_state = output_gate * cell_tanh
            cache.append(
                (
                    concat_input,
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    prev_cell_state,
                    cell_tanh,
                )
            )
            logits.append(step_input[:, 0] + hidden_state @ output_weights)
        return _sigmoid(np.array(logits)), cache
