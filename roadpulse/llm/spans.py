"""Utilities for annotating, redacting and summarizing text spans, indexed by code point."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import SLICE_BYTES, with_arrow_columns, text_bytes

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>"


class Span(NamedTuple):
    """A text span. `end` is exclusive; `score` is a model probability, or 1 for a regex match."""

    kind: str
    start: int
    end: int
    score: float = 1.0


def with_spans(
    docs: DataFrame,
    find_spans: Callable[[pa.Array], dict[int, list[Span]]],
    placeholder: Callable[[str], str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add `spans` and `redacted_text` columns. `find_spans` returns spans keyed by row index."""

    def scan_batch(texts: pa.Array) -> tuple[list, list]:
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row, row_spans in find_spans(texts).items():
            if row_spans:
                spans[row] = sorted(row_spans, key=lambda span: span.start)
                redacted[row] = redact(text_at(texts, row), spans[row], placeholder)
        return spans, redacted

    output_schema = f"spans {SPANS_TYPE}, redacted_text STRING"
    spans_df = with_arrow_columns(
        docs, [text_bytes()], output_schema, lambda: scan_batch, slice_bytes
    )
    return spans_df.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def summarize_spans(spans_df: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    """Return `doc_id`, counts per pattern kind, their spans' SHA-256, and all spans serialized."""
    kinds_sql = ", ".join(f"'{kind}'" for kind in pattern_kinds)
    serialize_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in pattern_kinds
        ),
        f"sha2({serialize_sql(f'filter(spans, s -> s.kind IN ({kinds_sql}))')}, 256) AS base_sha256",
        f"{serialize_sql('spans')} AS spans",
    )


def text_at(texts: pa.Array, row: int) -> str:
    return (texts[row].as_py() or b"").decode(errors="replace")


def find_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for each row matching an ASCII regex. Runs in linear time."""
    is_match = pc.match_substring_regex(texts, pattern).fill_null(False)
    for row in np.flatnonzero(is_match.to_numpy(zero_copy_only=False)).tolist():
        yield row, text_at(texts, row)


def coverage_mask(spans: Iterable[Span], length: int) -> np.ndarray:
    """Return a boolean mask of the code points covered by any span."""
    mask = np.zeros(length, bool)
    for span in spans:
        mask[span.start : span.end] = True
    return mask


def redact(text: str, spans: Iterable[Span], placeholder: Callable[[str], str]) -> str:
    """Replace spans with placeholders.

    `spans` must be sorted by start. Overlapping spans are merged and use the first placeholder.
    """
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder(span.kind)]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
