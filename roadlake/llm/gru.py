"""A bidirectional GRU that classifies each byte in a window.

Windows are the columns of a (position, window) array of symbols. Both directions are stacked on a
leading axis and computed together. The recurrence has no bias and the padding embedding is zero,
so padding leaves the initial hidden state unchanged and cannot affect a non-padding byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256


class Network(NamedTuple):
    """GRU weights. Rows of `inputs` and `recurrent` are ordered update, reset, candidate."""

    embedding: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray


def init_network(n_classes: int, n_hidden: int, rng: np.random.Generator) -> Network:
    """Initialize random weights, with `n_hidden` as the embedding and per-direction hidden size."""
    embedding = rng.normal(0, 0.3, (PADDING + 1, n_hidden))
    embedding[PADDING] = 0
    shapes = [
        (2, 3 * n_hidden, n_hidden),
        (2, 3 * n_hidden, n_hidden),
        (2, n_classes, n_hidden),
    ]
    layers = [rng.normal(0, n_hidden**-0.5, shape) for shape in shapes]
    return Network(*(weights.astype(np.float32) for weights in [embedding, *layers]))


def predict_proba(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return class probabilities of shape (position, class, window), with zeros at padding."""
    return _classify(network, _forward_pass(network, symbols), symbols)


def compute_gradient(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean per-byte cross-entropy by backpropagation through time."""
    cache: list[tuple] = []
    states = _forward_pass(network, symbols, cache)
    mask = symbols != PADDING
    d_logits = _classify(network, states, symbols)
    d_logits[:, labels, np.arange(len(labels))] -= mask
    d_logits = _stack_bidirectional(d_logits / int(mask.sum()))
    d_output = network.output.mT @ d_logits

    n_hidden = states.shape[2]
    d_input_proj = np.empty((len(symbols), 2, 3 * n_hidden, len(labels)), states.dtype)
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state_next = np.zeros_like(states[0])
    for step in reversed(range(len(symbols))):
        update, reset, candidate_proj, candidate = cache[step]
        d_state = d_state_next + d_output[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - states[step]) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        np.concatenate([d_update, d_reset, d_candidate], 1, d_input_proj[step])
        np.concatenate([d_update, d_reset, d_candidate * reset], 1, d_hidden_proj[step])
        d_state_next = (
            d_state * (1 - update) + network.recurrent.mT @ d_hidden_proj[step]
        )

    tokens = _stack_bidirectional(symbols)
    d_embedded = np.moveaxis(network.inputs.mT @ d_input_proj, 2, 0)
    d_embedding = [
        np.bincount(tokens.ravel(), grad.ravel(), PADDING + 1) for grad in d_embedded
    ]
    d_embedding = np.stack(d_embedding, axis=1).astype(states.dtype)
    d_embedding[PADDING] = 0
    return Network(
        d_embedding,
        (d_input_proj @ network.embedding[tokens]).sum(axis=0),
        (d_hidden_proj @ states[:-1].mT).sum(axis=0),
        (d_logits @ states[1:].mT).sum(axis=0),
    )


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float,
) -> None:
    """Train the network in place with Adam on batches of windows and their labels."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (symbols, labels) in zip(range(1, steps + 1), batches):
        grads = compute_gradient(network, symbols, labels)
        step_size = (
            lr * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _forward_pass(
    network: Network, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return hidden states of shape (step, direction, unit, window), initial state first."""
    n_hidden = network.recurrent.shape[2]
    states = np.zeros(
        (len(symbols) + 1, 2, n_hidden, symbols.shape[1]), network.output.dtype
    )
    for step, tokens in enumerate(_stack_bidirectional(symbols)):
        input_proj = network.inputs @ network.embedding.take(tokens, axis=0).mT
        hidden_proj = network.recurrent @ states[step]
        gates = input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
        # Compute the sigmoid via tanh, which is faster.
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        candidate = reset * hidden_proj[:, 2 * n_hidden :]
        candidate += input_proj[:, 2 * n_hidden :]
        np.tanh(candidate, out=candidate)
        delta = candidate - states[step]
        delta *= update
        np.add(states[step], delta, out=states[step + 1])
        if cache is not None:
            cache.append((update, reset, hidden_proj[:, 2 * n_hidden :], candidate))
    return states


def _classify(network: Network, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    direction_logits = network.output @ states[1:]
    scores = direction_logits[:, 0] + direction_logits[::-1, 1]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (symbols != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores
