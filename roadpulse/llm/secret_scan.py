"""Detect credentials using regex patterns and a character CNN that scores additional candidates."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import char_cnn
from roadpulse.llm.char_cnn import Snippet
from roadpulse.llm.spans import (
    Span,
    coverage_mask,
    text_at,
    find_matching_texts,
    with_spans,
)
from roadpulse.llm.training import Weights, bounded_sample, sigmoid

# Matches are always reported if their `value` group meets the given minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 18),
    "hex": (r"(?P<value>[0-9a-f]{16,})", 16),
}

# Scored by the model: values after a credential keyword or in a URL, and long unbroken strings.
CANDIDATE_PATTERNS = {
    "credential": (
        r"""(?:(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)["']? *[:=]>? *"""
        r"""["']?|(?i:bearer|basic) |://[A-Za-z0-9_.-]{1,64}:)"""
        r"(?P<value>[A-Za-z0-9+/_.=!#$%&*?^~{}<>-]{6,})"
    ),
    "opaque": r"(?P<value>[A-Za-z0-9+/_.-]{16,}=?=?)",
}
_CHAR_CLASS_TRANSITION = re.compile(r"[a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]")

FINDINGS_SCHEMA = (
    "kind STRING, before STRING, value STRING, after STRING, is_secret BOOLEAN"
)
_CALIBRATION_MODULUS = 4


@dataclass(frozen=True)
class SecretModel:
    """A secret classifier with CNN weights, Platt scaling parameters and per-kind thresholds."""

    weights: Weights
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, snippets: list[Snippet]) -> np.ndarray:
        return sigmoid(
            self.slope * char_cnn.predict_logits(self.weights, snippets)
            + self.intercept
        )

    def find(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return each row's pattern matches, followed by any additional accepted candidates."""
        spans_by_row = match_patterns(texts)
        candidates, snippets = [], []
        for row, spans in find_candidates(texts).items():
            text = text_at(texts, row)
            is_covered = coverage_mask(spans_by_row[row], len(text))
            for span in spans:
                if not is_covered[span.start : span.end].all():
                    candidates.append((row, span))
                    snippets.append(Snippet.at(text, span.start, span.end))
        for (row, span), score in zip(
            candidates, self.probabilities(snippets), strict=True
        ):
            if score >= self.thresholds[span.kind]:
                spans_by_row[row].append(span._replace(score=score))
        return spans_by_row


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Scan each full `text` for secrets and add `spans` and `redacted_text` columns.

    Spans use code point offsets and are sorted by start, then by kind in the order of `PATTERNS`
    and `CANDIDATE_PATTERNS`. The leftmost non-overlapping matches of each pattern are always
    included. Every candidate they do not cover is scored with its context and added if it meets its
    threshold. A null text has no spans and stays null. Existing columns with either name are
    overwritten, and duplicate rows get identical results.
    """
    return with_spans(docs, model.find, lambda _kind: "[SECRET]")


def train_secret_model(
    findings: DataFrame,
    recall: float = 0.98,
    max_findings: int = 50_000,
    steps: int = 500,
    seed: int = 0,
) -> SecretModel:
    """Train a classifier on at most `max_findings` labelled rows matching `FINDINGS_SCHEMA`.

    A quarter of the distinct values are held out to calibrate probabilities and select thresholds.
    Each kind's threshold is 0.5, or lower if needed to achieve the target `recall` for that kind.
    Rows with no value or label are ignored; both classes must be present.
    """
    valid_df = findings.filter("value != '' AND is_secret IS NOT NULL").fillna("")
    fields = [F.col(name) for name in ("kind", *Snippet._fields, "is_secret")]
    is_held_out = (F.pmod(F.xxhash64("value"), F.lit(_CALIBRATION_MODULUS)) == 0).alias(
        "held"
    )
    rows = bounded_sample(
        valid_df, F.struct(*fields), [*fields, is_held_out], max_findings
    )
    training, held_out = (
        [row for row in rows if row.held == flag] for flag in (False, True)
    )
    if any(len({row.is_secret for row in split}) < 2 for split in (training, held_out)):
        raise ValueError(
            "too few findings: secrets and harmless values are both needed"
        )
    weights = char_cnn.train(*_to_labelled_snippets(training), steps, seed)
    snippets, labels = _to_labelled_snippets(held_out)
    logits = char_cnn.predict_logits(weights, snippets)
    slope, intercept = fit_platt(logits, labels)
    probabilities = sigmoid(slope * logits + intercept)
    thresholds = {}
    for kind in CANDIDATE_PATTERNS:
        positive_mask = labels & np.array([row.kind == kind for row in held_out])
        positive_scores = probabilities[
            positive_mask if positive_mask.any() else labels
        ]
        thresholds[kind] = min(0.5, threshold_for_recall(positive_scores, recall))
    return SecretModel(weights, slope, intercept, thresholds)


def match_patterns(texts: pa.Array) -> dict[int, list[Span]]:
    spans_by_row = defaultdict(list)
    for kind, (pattern, min_length) in PATTERNS.items():
        for row, text in find_matching_texts(texts, pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            spans_by_row[row] += [
                Span(kind, *m.span()) for m in matches if len(m["value"]) >= min_length
            ]
    return spans_by_row


def find_candidates(texts: pa.Array) -> dict[int, list[Span]]:
    """Return candidate spans by row, skipping `opaque` spans covered by `credential` spans."""
    spans_by_row = defaultdict(list)
    for kind, pattern in CANDIDATE_PATTERNS.items():
        for row, text in find_matching_texts(texts, pattern):
            is_covered = coverage_mask(spans_by_row.get(row, ()), len(text))
            for match in re.finditer(pattern, text, re.ASCII):
                start = match.start("value")
                value = match["value"].rstrip(".")
                is_plausible = kind == "credential" or _CHAR_CLASS_TRANSITION.search(
                    value
                )
                if is_plausible and not is_covered[start : start + len(value)].all():
                    spans_by_row[row].append(Span(kind, start, start + len(value)))
    return spans_by_row


def fit_platt(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, smoothing the targets to prevent divergence."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(coefficients @ inputs)
        hessian = (
            inputs * probabilities * (1 - probabilities)
        ) @ inputs.T + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs @ (probabilities - targets))
    return float(coefficients[0]), float(coefficients[1])


def threshold_for_recall(scores: np.ndarray, recall: float) -> float:
    """Return the highest threshold among positive `scores` expected to meet `recall` on new data."""
    max_false_negatives = max(int((1 - recall) * (len(scores) + 1)) - 1, 0)
    return float(np.sort(scores)[min(max_false_negatives, len(scores) - 1)])


def _to_labelled_snippets(rows: Iterable) -> tuple[list[Snippet], np.ndarray]:
    snippets = [Snippet(row.before, row.value, row.after) for row in rows]
    return snippets, np.array([row.is_secret for row in rows])
