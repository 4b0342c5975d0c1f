"""A character-level CNN that scores a string together with its surrounding context.

The input has three regions: left context, value and right context. The characters are embedded and
convolved, each region is max- and mean-pooled, and the result is passed through one hidden layer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from roadpulse.llm.training import Adam, Weights, sigmoid

BEFORE_CHARS, VALUE_CHARS, AFTER_CHARS = 24, 48, 8

_INPUT_LENGTH = BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS
_INPUT_REGIONS = (
    slice(0, BEFORE_CHARS),
    slice(BEFORE_CHARS, -AFTER_CHARS),
    slice(-AFTER_CHARS, None),
)
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
_TRAINING_BATCH, _SCORING_BATCH = 48, 512


class Snippet(NamedTuple):
    before: str
    value: str
    after: str

    @classmethod
    def at(cls, text: str, start: int, end: int) -> "Snippet":
        before = text[max(start - BEFORE_CHARS, 0) : start]
        return cls(before, text[start:end], text[end : end + AFTER_CHARS])


def init_weights(rng: np.random.Generator) -> Weights:
    def init_layer(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

    weights = {
        "embedding": rng.normal(0, 0.5, (128, _EMBEDDING)),
        "filters": init_layer(_KERNEL * _EMBEDDING, _FILTERS),
        "filter_bias": np.zeros(_FILTERS),
        "hidden": init_layer(2 * len(_INPUT_REGIONS) * _FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": init_layer(_HIDDEN),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def encode(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return rows of ASCII codes and each row's snippet index. Long values span multiple rows."""
    rows, snippet_indices = [], []
    for i, (before, value, after) in enumerate(snippets):
        left_context = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
        right_context = after[:AFTER_CHARS].ljust(AFTER_CHARS, "\0")
        last_start = max(len(value) - VALUE_CHARS, 0)
        for start in (*range(0, last_start, VALUE_CHARS), last_start):
            chunk = value[start : start + VALUE_CHARS]
            rows.append(left_context + chunk.ljust(VALUE_CHARS, "\0") + right_context)
            snippet_indices.append(i)
    codes = np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, _INPUT_LENGTH), np.array(snippet_indices, np.intp)


def predict_logits(weights: Weights, snippets: Sequence[Snippet]) -> np.ndarray:
    """Return the logit for each snippet, averaging over the chunks of long values."""
    codes, snippet_indices = encode(snippets)
    logits = np.empty(len(codes))
    for start in range(0, len(codes), _SCORING_BATCH):
        batch = slice(start, start + _SCORING_BATCH)
        logits[batch] = forward(weights, codes[batch])[0]
    return np.bincount(snippet_indices, logits) / np.bincount(snippet_indices)


def forward(weights: Weights, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the logits, followed by the intermediate values needed for backpropagation."""
    padding = _KERNEL // 2
    padded = np.pad(codes, ((0, 0), (padding, padding)))
    windows = sliding_window_view(padded, _KERNEL, axis=1)
    patches = (
        weights["embedding"].take(windows, axis=0).reshape(-1, _KERNEL * _EMBEDDING)
    )
    feature_maps = np.maximum(patches @ weights["filters"] + weights["filter_bias"], 0)
    feature_maps = feature_maps.reshape(len(codes), _INPUT_LENGTH, _FILTERS)
    regions = [feature_maps[:, region] for region in _INPUT_REGIONS]
    pooled = np.hstack(
        [pool(region, axis=1) for region in regions for pool in (np.max, np.mean)]
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden @ weights["output"], hidden, pooled, feature_maps, patches, padded


def compute_gradients(
    weights: Weights, codes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss."""
    logits, hidden, pooled, feature_maps, patches, padded = forward(weights, codes)
    grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    grad_pooled = (grad_hidden @ weights["hidden"].T).reshape(
        len(codes), len(_INPUT_REGIONS), 2, _FILTERS
    )
    grad_maps = np.empty_like(feature_maps)
    for i, region in enumerate(_INPUT_REGIONS):
        grad_max = grad_pooled[:, i, :1]
        grad_mean = grad_pooled[:, i, 1:] / len(feature_maps[0, region])
        grad_maps[:, region] = grad_mean
        max_indices = feature_maps[:, region].argmax(axis=1, keepdims=True)
        np.put_along_axis(
            grad_maps[:, region], max_indices, grad_max + grad_mean, axis=1
        )
    grad_maps = (grad_maps * (feature_maps > 0)).reshape(-1, _FILTERS)
    grad_patches = (grad_maps @ weights["filters"].T).reshape(
        len(codes), _INPUT_LENGTH, _KERNEL, _EMBEDDING
    )
    grad_chars = np.zeros((*padded.shape, _EMBEDDING), feature_maps.dtype)
    for shift in range(_KERNEL):
        grad_chars[:, shift : shift + _INPUT_LENGTH] += grad_patches[:, :, shift]
    flat_indices = (
        padded[..., None].astype(np.intp) * _EMBEDDING + np.arange(_EMBEDDING)
    ).ravel()
    grad_embedding = np.bincount(
        flat_indices, grad_chars.ravel(), weights["embedding"].size
    )
    return {
        "embedding": grad_embedding.reshape(-1, _EMBEDDING),
        "filters": patches.T @ grad_maps,
        "filter_bias": grad_maps.sum(axis=0),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ hidden,
    }


def train(
    snippets: Sequence[Snippet], labels: np.ndarray, steps: int, seed: int
) -> Weights:
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    optimizer = Adam(weights, rate=0.015, steps=steps)
    codes, snippet_indices = encode(snippets)
    for batch in rng.integers(len(codes), size=(steps, _TRAINING_BATCH)):
        optimizer.step(
            compute_gradients(weights, codes[batch], labels[snippet_indices[batch]])
        )
    return weights
