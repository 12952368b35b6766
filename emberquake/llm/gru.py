"""Forward and backward passes for a bidirectional GRU layer with attention pooling.

Arrays are laid out as (step, direction, unit, window), so that each step is a few operations on
contiguous memory for all windows and both directions at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from emberquake.llm.trees import sigmoid


class Weights(NamedTuple):
    """Per-direction input weights, recurrent weights, gate biases and two output projections.

    ``readers`` projects a hidden state to an attention logit and a value. Both projections are
    linear, so pooling the values is equivalent to projecting the pooled states.
    """

    inputs: np.ndarray
    states: np.ndarray
    bias: np.ndarray
    readers: np.ndarray


class ForwardCache(NamedTuple):
    """Activations cached during the forward pass for backpropagation."""

    inputs: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    attention: np.ndarray
    values: np.ndarray
    logits: np.ndarray


def initial_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights for a layer with ``units`` hidden units per direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, (2, *shape)).astype(np.float32)

    bias = np.zeros((2, 3 * units, 1), np.float32)
    return Weights(
        sample_normal(3 * units, input_size),
        sample_normal(3 * units, units) / 2,
        bias,
        sample_normal(2, units),
    )


def forward(
    weights: Weights, embeddings: np.ndarray, mask: np.ndarray, training: bool = False
) -> ForwardCache:
    """Compute one logit per window from word embeddings of shape (step, feature, window).

    ``mask`` (step, window) is false at padding, which is excluded from attention. Gate activations
    are cached for :func:`backward` only if ``training`` is set.
    """
    units = weights.states.shape[2]
    inputs = np.stack([embeddings, embeddings[::-1]], axis=1)
    states = np.zeros(
        (len(embeddings) + 1, 2, units, embeddings.shape[2]), embeddings.dtype
    )
    steps = []
    for step, step_input in enumerate(inputs):
        input_proj = weights.inputs @ step_input + weights.bias
        state_proj = weights.states @ states[step]
        gates = sigmoid(input_proj[:, units:] + state_proj[:, units:])
        candidate = np.tanh(
            input_proj[:, :units] + gates[:, :units] * state_proj[:, :units]
        )
        states[step + 1] = candidate + gates[:, units:] * (states[step] - candidate)
        if training:
            steps.append((gates, candidate, state_proj[:, :units]))

    outputs = weights.readers @ states[1:]
    scores, values = (outputs[:, 0] + outputs[::-1, 1]).swapaxes(0, 1)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return ForwardCache(
        inputs, states, steps, attention, values, (attention * values).sum(axis=0)
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients of the weights and word embeddings."""
    units = weights.states.shape[2]
    d_values = cache.attention * d_logits
    d_outputs = np.stack([d_values * (cache.values - cache.logits), d_values], axis=1)
    d_outputs = np.stack([d_outputs, d_outputs[::-1]], axis=1)

    d_input_proj = np.empty(
        (len(cache.inputs), 2, 3 * units, len(d_logits)), d_values.dtype
    )
    d_state_proj = np.empty_like(d_input_proj)
    d_state = np.zeros_like(cache.states[0])
    for step, (gates, candidate, recurrent_term) in reversed(
        list(enumerate(cache.steps))
    ):
        reset, update = gates[:, :units], gates[:, units:]
        d_state += weights.readers.mT @ d_outputs[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = [
            d_candidate * recurrent_term,
            d_state * (cache.states[step] - candidate),
        ]
        d_input_proj[step, :, :units], d_state_proj[step, :, :units] = (
            d_candidate,
            d_candidate * reset,
        )
        d_input_proj[step, :, units:] = (
            np.concatenate(d_gates, axis=1) * gates * (1 - gates)
        )
        d_state_proj[step, :, units:] = d_input_proj[step, :, units:]
        d_state = d_state * update + weights.states.mT @ d_state_proj[step]

    gradients = Weights(
        inputs=(d_input_proj @ cache.inputs.mT).sum(axis=0),
        states=(d_state_proj @ cache.states[:-1].mT).sum(axis=0),
        bias=d_input_proj.sum(axis=(0, 3))[..., None],
        readers=(d_outputs @ cache.states[1:].mT).sum(axis=0),
    )
    d_inputs = weights.inputs.mT @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
