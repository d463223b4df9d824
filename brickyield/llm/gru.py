"""A small bidirectional GRU that classifies every byte in a window of text.

A batch of windows is a ``(time, batch)`` array of byte values, padded with ``PAD``. Both
directions are stacked along an axis of length 2 and computed in a single loop.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PAD = 256
_SYMBOLS = PAD + 1
_RESET, _UPDATE, _CANDIDATE = range(3)


class Network(NamedTuple):
    """GRU weights or their gradients."""

    inputs: np.ndarray  # (gate, direction * symbol, hidden); includes the biases
    recurrent: np.ndarray  # (gate, direction, hidden, hidden)
    head: np.ndarray  # (direction, class, hidden)
    head_bias: np.ndarray  # (class, 1)


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Network:
    """Return a randomly initialized network."""
    network = Network(
        rng.normal(0, 0.3, (3, 2 * _SYMBOLS, hidden_size)),
        rng.normal(0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)),
        rng.normal(0, 0.1, (2, num_classes, hidden_size)),
        np.zeros((num_classes, 1)),
    )
    # Initialize units with different memory timescales. Padding always closes the update gate.
    network.inputs[_UPDATE] += np.linspace(-1.5, 1, hidden_size)
    network.inputs[_UPDATE, PAD::_SYMBOLS] = -1e4
    return Network(*(array.astype(np.float32) for array in network))


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return a padded batch with one window per (start, end) pair, truncated to ``width`` bytes."""
    indices = starts + np.arange(min(width, (ends - starts).max()))[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.intp(PAD))


def predict_byte_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return per-byte probabilities of shape ``(time, class, batch)``, with zeros for padding."""
    return _classify(network, _forward(network, _stack_bidirectional(windows)), windows)


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate the mean per-byte cross-entropy through time, given one label per window."""
    symbols, tape = _stack_bidirectional(windows), []
    states = _forward(network, symbols, tape)
    valid_mask = windows != PAD
    d_logits = _classify(network, states, windows)
    d_logits[:, labels, np.arange(len(labels))] -= valid_mask
    d_logits /= valid_mask.sum()
    d_logits_stacked = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_outputs = d_logits_stacked.swapaxes(2, 3) @ network.head

    d_input_proj = np.empty((3, *d_outputs.shape), states.dtype)
    d_hidden_proj = np.empty_like(d_input_proj)
    recurrent_transposed = network.recurrent.swapaxes(2, 3).copy()
    d_carry = 0
    for t, (reset, update, candidate, hidden_proj) in reversed(list(enumerate(tape))):
        d_state = d_outputs[t] + d_carry
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_input_proj[_RESET, t] = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        d_input_proj[_UPDATE, t] = (
            d_state * (candidate - states[t]) * 2 * update * (1 - update)
        )
        d_input_proj[_CANDIDATE, t] = d_candidate
        d_hidden_proj[:, t] = d_input_proj[:, t]
        d_hidden_proj[_CANDIDATE, t] *= reset
        d_carry = d_state * (1 - update) + (
            d_hidden_proj[:, t] @ recurrent_transposed
        ).sum(axis=0)

    hidden_size = states.shape[-1]
    flat_indices = (symbols[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    d_input_weights = [
        np.bincount(flat_indices, d_gate.ravel(), network.inputs[0].size)
        for d_gate in d_input_proj
    ]
    return Network(
        np.reshape(d_input_weights, network.inputs.shape),
        (states[:-1].swapaxes(2, 3) @ d_hidden_proj).sum(axis=1),
        (d_logits_stacked @ states[1:]).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _SYMBOLS], axis=1)


def _forward(
    network: Network, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return hidden states ``(time, direction, batch, hidden)``, starting with the zero state."""
    seq_len, _, batch_size = symbols.shape
    states = np.zeros(
        (seq_len + 1, 2, batch_size, network.inputs.shape[-1]), network.inputs.dtype
    )
    for t in range(seq_len):
        gates = network.inputs.take(symbols[t], 1)
        hidden_proj = states[t] @ network.recurrent
        sigmoid_gates, (reset, update, candidate) = gates[:_CANDIDATE], gates
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += reset * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        np.add(states[t], update * (candidate - states[t]), out=states[t + 1])
        if tape is not None:
            tape.append((reset, update, candidate, hidden_proj[_CANDIDATE]))
    return states


def _classify(network: Network, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
    direction_logits = network.head @ states[1:].swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.head_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * ((windows != PAD) / exp_logits.sum(axis=1))[:, None]
