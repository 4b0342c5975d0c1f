"""Detect PII using regex patterns and a skip-chain conditional random field (CRF).

The CRF labels all tokens in a document jointly. Skip edges propagate a label from a mention with
a context cue ("Dear Ms. Okafor") to distant mentions that have none.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roadpulse.llm import skip_chain
from roadpulse.llm.batches import iter_slices
from roadpulse.llm.pii_patterns import match_patterns
from roadpulse.llm.pii_tokens import Tokens, Vocabulary
from roadpulse.llm.spans import Span, coverage_mask, with_spans
from roadpulse.llm.texts import Texts, is_continuation
from roadpulse.llm.training import Weights, bounded_sample

_VOCABULARY_WORDS = 1500
_BATCH_BYTES = 24 << 10

# Sized so that a slice's belief propagation messages fit in the CPU cache.
_SLICE_BYTES = 96 << 10


@dataclass(frozen=True)
class PiiModel:
    """A trained PII tagger. Label 0 is non-PII, and label `i` is the entity kind `kinds[i - 1]`."""

    kinds: tuple[str, ...]
    vocabulary: Vocabulary
    weights: Weights

    def entities(self, texts: Texts) -> Iterator[tuple[int, Span]]:
        """Yield `(row index, span)` for each run of consecutive tokens predicted as one PII kind."""
        tokens = Tokens.of(texts)
        graph = self.vocabulary.graph(tokens)
        marginals = skip_chain.Beliefs(self.weights, graph).marginals()
        pii_indices = np.flatnonzero(marginals[0] < 0.5)
        if not len(pii_indices):
            return
        labels = marginals[1:, pii_indices].argmax(axis=0)
        rows = tokens.runs.owners()[pii_indices]
        is_boundary = (
            (np.diff(pii_indices) > 1) | (np.diff(labels) != 0) | (np.diff(rows) != 0)
        )
        continuation_offsets = np.flatnonzero(is_continuation(texts.data))
        for run in np.split(
            np.arange(len(pii_indices)), np.flatnonzero(is_boundary) + 1
        ):
            token_indices = pii_indices[run]
            row = int(rows[run[0]])
            first, last = token_indices[0], token_indices[-1]
            byte_offsets = [
                texts.offsets[row],
                tokens.runs.starts[first],
                tokens.runs.ends[last],
            ]
            text_start, start, end = (
                byte_offsets - continuation_offsets.searchsorted(byte_offsets)
            ).tolist()
            score = 1 - float(marginals[0, token_indices].min())
            yield row, Span(
                self.kinds[labels[run[0]]], start - text_start, end - text_start, score
            )


def scan_pii(docs: DataFrame, model: PiiModel, min_score: float = 0.8) -> DataFrame:
    """Scan each row's full `text` for PII and add `spans` and `redacted_text` columns.

    Spans use code point offsets and are sorted by start, with ties ordered email, ip, card, phone.
    These four kinds are matched by regex and always included. A model entity is included if it
    overlaps no regex match and one of its tokens has a PII probability of at least `min_score`. Null
    text has no spans and stays null. Existing output columns are overwritten, and duplicate rows get
    identical results.
    """

    def find_spans(values: pa.Array) -> dict[int, list[Span]]:
        spans_by_row = match_patterns(values)
        texts = Texts.of(values)
        pattern_masks = {
            row: coverage_mask(spans, len(texts[row]))
            for row, spans in spans_by_row.items()
        }
        for row, span in model.entities(texts):
            overlaps_pattern = (
                row in pattern_masks and pattern_masks[row][span.start : span.end].any()
            )
            if span.score >= min_score and not overlaps_pattern:
                spans_by_row[row].append(span)
        return spans_by_row

    return with_spans(docs, find_spans, lambda kind: f"[{kind.upper()}]", _SLICE_BYTES)


def train_pii_model(
    annotated_df: DataFrame,
    max_documents: int = 10_000,
    max_chars: int = 10_000,
    steps: int = 500,
) -> PiiModel:
    """Train a PII model on `text` and `spans`, an array of `(kind, start, end)` in code points.

    Samples up to `max_documents` rows from those with at most `max_chars` characters. Null `spans`
    means the text has no PII. If the sample has no entities, the model predicts none.
    """
    eligible_df = annotated_df.filter(f"length(text) BETWEEN 1 AND {max_chars}")
    rows = bounded_sample(
        eligible_df, F.col("text"), [F.col("text"), F.col("spans")], max_documents
    )
    kinds = tuple(sorted({span.kind for row in rows for span in row.spans or ()}))
    texts = pa.array([row.text for row in rows], pa.string())
    vocabulary = Vocabulary.of(
        Tokens.of(Texts.of(texts)), _VOCABULARY_WORDS, min_documents=5
    )
    batches = [
        _build_labelled_graph(rows[batch], kinds, vocabulary)
        for batch in iter_slices(texts, _BATCH_BYTES)
    ]
    batches = [(graph, labels) for graph, labels in batches if len(labels)]
    weights = skip_chain.train(
        batches, vocabulary.feature_count(), len(kinds) + 1, steps
    )
    return PiiModel(kinds, vocabulary, weights)


def _build_labelled_graph(
    rows: Sequence[Row], kinds: tuple[str, ...], vocabulary: Vocabulary
) -> tuple[skip_chain.TokenGraph, np.ndarray]:
    """Build a batch's token graph and labels. Each token takes the label of its first character."""
    texts = Texts.of([row.text for row in rows])
    char_labels = [np.zeros(len(row.text), np.intp) for row in rows]
    for labels, row in zip(char_labels, rows, strict=True):
        for span in row.spans or ():
            labels[span.start : span.end] = kinds.index(span.kind) + 1
    tokens = Tokens.of(texts)
    char_offsets = np.cumsum(~is_continuation(texts.data))[tokens.runs.starts] - 1
    return vocabulary.graph(tokens), np.concatenate(char_labels)[char_offsets]
