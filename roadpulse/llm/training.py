"""Shared training utilities for the small NumPy models: bounded sampling and an optimizer."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def bounded_sample(
    df: DataFrame,
    key: Column,
    columns: list[Column],
    max_rows: int,
    fraction: Column | None = None,
) -> list[Row]:
    """Collect `columns` for up to `max_rows` rows, sampled from all of `df` by the hash of `key`.

    `fraction` is the per-row sampling rate and defaults to a uniform rate.
    Neither the sample nor its order depends on partitioning.
    """
    if fraction is None:
        fraction = F.lit(max_rows / max(df.count(), 1))
    scaled_hash = F.pmod(F.xxhash64(key), F.lit(1 << 52)) / (1 << 52) / fraction
    sampled_df = df.select(
        scaled_hash.alias("draw"), F.struct(*columns).alias("row")
    ).filter("draw < 1")
    return [
        sample.row
        for sample in sampled_df.orderBy("draw", "row").limit(max_rows).collect()
    ]


def extract_excerpt(max_chars: int) -> Column:
    """Extract up to `max_chars` characters of `text`, starting at a hash-derived offset."""
    num_offsets = f"greatest(length(text) - {max_chars} + 1, 1)"
    return F.expr(
        f"substring(text, int(1 + pmod(xxhash64(text), {num_offsets})), {max_chars}) AS text"
    )


def sample_excerpts(docs: DataFrame, max_docs: int, max_chars: int) -> list[str]:
    """Sample up to `max_docs` documents and return their non-empty excerpts."""
    rows = bounded_sample(docs, F.col("doc_id"), [extract_excerpt(max_chars)], max_docs)
    return [row.text for row in rows if row.text]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Compute the softmax along the first axis."""
    probs = np.exp(scores - scores.max(axis=0))
    probs /= probs.sum(axis=0)
    return probs


class Adam:
    """Adam optimizer with linear learning rate decay to 0 over `steps`. Updates `weights` in place."""

    def __init__(self, weights: Weights, rate: float, steps: int) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._taken = 0

    def step(self, gradients: Weights) -> None:
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                rate * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
