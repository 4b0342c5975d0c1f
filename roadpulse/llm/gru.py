"""Bidirectional gated recurrent unit (GRU) network for classifying each byte in a text window.

Input batches have shape (position, window). Both directions are computed in the same time step: the
first axis of the hidden state is the direction, and the backward direction reads in reverse.
"""

import numpy as np

from roadpulse.llm.texts import Texts
from roadpulse.llm.training import Adam, Weights, softmax

# This byte never occurs in UTF-8. It forces the update gate to 0, preserving the hidden state.
PADDING = 0xFF

_TRAINING_WINDOW = 40
_TRAINING_BATCH = 96


def init_weights(n_classes: int, hidden_size: int, rng: np.random.Generator) -> Weights:
    """Initialize the network weights.

    The first axis of `inputs` and `recurrent` is ordered: update gate, reset gate, candidate state.
    """
    weights = {
        "inputs": rng.normal(0, 0.3, (3, 2 * 256, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        ),
        "output": rng.normal(0, 0.3, (2, n_classes, hidden_size)),
        "bias": np.zeros((n_classes, 1)),
    }
    weights["inputs"][0] -= 1
    weights["inputs"][0, PADDING::256] = -1e9
    return {name: values.astype(np.float32) for name, values in weights.items()}


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one column of `width` bytes per start offset, padded from its end offset onward."""
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.uint8(PADDING)
    )


def predict_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (class, position, window), with 0 at padded positions."""
    input_ids, states = _prepare_bidirectional_inputs(weights, windows)
    for t, step_ids in enumerate(input_ids):
        _gru_step(weights, step_ids, states[:, t], states[:, t + 1])
    return _classify(weights, states) * (windows != PADDING)


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    input_ids, states = _prepare_bidirectional_inputs(weights, windows)
    activations = [
        _gru_step(weights, step_ids, states[:, t], states[:, t + 1])
        for t, step_ids in enumerate(input_ids)
    ]
    d_logits = _classify(weights, states)
    valid_mask = windows != PADDING
    d_logits[labels, :, np.arange(len(labels))] -= 1
    d_logits *= valid_mask / max(valid_mask.sum(), 1)
    # From here on, the backward direction is indexed by time step rather than by text position.
    d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).transpose(
        0, 2, 3, 1
    )
    d_outputs = d_logits_by_direction @ weights["output"][:, None]

    hidden_size = states.shape[-1]
    d_inputs = np.empty((3, *input_ids.shape, hidden_size), states.dtype)
    d_recurrent = np.zeros_like(weights["recurrent"])
    recurrent_transposed = weights["recurrent"].swapaxes(-1, -2).copy()
    d_carry = np.zeros_like(states[:, 0])
    for t in reversed(range(len(input_ids))):
        gates, candidate, recurrent_term = activations[t]
        prev_state = states[:, t]
        d_state = d_carry + d_outputs[:, t]
        d_preact = np.empty_like(d_inputs[:, t])
        d_preact[2] = d_state * gates[0] * (1 - np.abs(candidate)) ** 2
        d_preact[0], d_preact[1] = (
            d_state * (candidate - prev_state),
            d_preact[2] * recurrent_term,
        )
        d_preact[:2] *= 2 * np.minimum(gates, 1 - gates) ** 2
        d_inputs[:, t] = d_preact
        d_preact[2] *= gates[1]
        d_recurrent += prev_state.swapaxes(-1, -2) @ d_preact
        d_carry = d_state * (1 - gates[0]) + (d_preact @ recurrent_transposed).sum(
            axis=0
        )

    flat_indices = (input_ids[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    d_input_weights = [
        np.bincount(flat_indices, grad.ravel(), weights["inputs"][0].size)
        for grad in d_inputs
    ]
    d_logits_flat = d_logits_by_direction.reshape(2, -1, len(d_logits)).swapaxes(1, 2)
    return {
        "inputs": np.reshape(d_input_weights, weights["inputs"].shape),
        "recurrent": d_recurrent,
        "output": d_logits_flat @ states[:, 1:].reshape(2, -1, hidden_size),
        "bias": d_logits.sum(axis=(1, 2))[:, None],
    }


def train(
    texts: Texts, labels: np.ndarray, hidden_size: int, steps: int, seed: int
) -> Weights:
    """Train the network on random windows of non-empty texts, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    class_sizes = np.bincount(labels)
    weights = init_weights(len(class_sizes), hidden_size, rng)
    optimizer = Adam(weights, rate=0.06, steps=steps)
    sampling_probs = 1 / class_sizes[labels] / len(class_sizes)
    for _ in range(steps):
        rows = rng.choice(len(labels), _TRAINING_BATCH, p=sampling_probs)
        text_starts = texts.offsets[rows]
        text_ends = texts.offsets[rows + 1]
        starts = rng.integers(
            text_starts,
            np.maximum(text_ends - _TRAINING_WINDOW, text_starts),
            endpoint=True,
        )
        windows = extract_windows(texts.data, starts, text_ends, _TRAINING_WINDOW)
        optimizer.step(compute_gradients(weights, windows, labels[rows]))
    return weights


def _prepare_bidirectional_inputs(
    weights: Weights, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `inputs` row indices of shape (step, direction, window) and a hidden state buffer."""
    byte_ids = windows.astype(np.intp)
    seq_len, batch_size = windows.shape
    states = np.empty(
        (2, seq_len + 1, batch_size, weights["inputs"].shape[-1]),
        weights["inputs"].dtype,
    )
    states[:, 0] = 0
    return np.stack([byte_ids, byte_ids[::-1] + 256], axis=1), states


def _gru_step(
    weights: Weights,
    input_ids: np.ndarray,
    prev_state: np.ndarray,
    next_state: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Write `next_state` in place; return the gates, the candidate state and its recurrent term."""
    input_terms = weights["inputs"].take(input_ids, axis=1)
    recurrent_terms = prev_state @ weights["recurrent"]
    gates, candidate = input_terms[:2], input_terms[2]
    gates += recurrent_terms[:2]
    _softsign(gates)
    gates *= 0.5
    gates += 0.5
    candidate += gates[1] * recurrent_terms[2]
    _softsign(candidate)
    np.add(prev_state, gates[0] * (candidate - prev_state), out=next_state)
    return gates, candidate, recurrent_terms[2]


def _softsign(values: np.ndarray) -> None:
    """Apply softsign in place, mapping values to (-1, 1) at a fraction of the cost of tanh."""
    scale = np.abs(values)
    scale += 1
    values /= scale


def _classify(weights: Weights, states: np.ndarray) -> np.ndarray:
    _, seq_len, batch_size, hidden_size = states[:, 1:].shape
    forward_logits, backward_logits = (
        (output_weights @ direction_states[1:].reshape(-1, hidden_size).T).reshape(
            -1, seq_len, batch_size
        )
        for output_weights, direction_states in zip(
            weights["output"], states, strict=True
        )
    )
    return softmax(
        forward_logits + backward_logits[:, ::-1] + weights["bias"][..., None]
    )
