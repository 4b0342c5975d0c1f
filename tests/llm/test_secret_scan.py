"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
from random import Random

import numpy as np
import pytest

from roadpulse.llm import char_cnn
from roadpulse.llm.char_cnn import Snippet
from roadpulse.llm.queries import document_secrets
from roadpulse.llm.secret_examples import generate_synthetic_findings
from roadpulse.llm.secret_scan import (
    PATTERNS,
    fit_platt,
    scan_secrets,
    threshold_for_recall,
    train_secret_model,
)
from roadpulse.llm.spans import summarize_spans
from roadpulse.llm.training import sigmoid
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *(
        "token",
        "TOKEN",
        "toKen",
        "Api_Key",
        "apikey",
        "passwd",
        "secret=",
        "password: '",
    ),
    *(
        "=",
        ":",
        " ",
        '"',
        "é",
        "😀",
        "\n",
        "AKIA",
        "0A1B2C3",
        "deadbeef",
        "01234567",
        "x_y.z/+-",
    ),
]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    return create_documents_df(
        spark, [generate_text(rng, 80) for _ in range(100)] + EDGE_CASE_TEXTS
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_secret_model(generate_synthetic_findings(corpus))


def assert_base_summary(row, text):
    spans = plain.find_secret_spans(text)
    assert (
        row["base_sha256"]
        == hashlib.sha256(plain.format_spans(spans).encode()).hexdigest()
    )
    assert all(
        row[f"n_{kind}"] == [span[0] for span in spans].count(kind) for kind in PATTERNS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {name: w.astype(float) for name, w in char_cnn.init_weights(rng).items()}
    char_codes = rng.integers(1, 128, (4, 80)).astype(np.uint8)
    labels = np.array([1, 0, 0, 1])

    def compute_loss(perturbed_weights):
        return np.logaddexp(
            0, char_cnn.forward(perturbed_weights, char_codes)[0] * (1 - 2 * labels)
        ).mean()

    plain.assert_gradients_match(
        compute_loss, weights, char_cnn.compute_gradients(weights, char_codes, labels)
    )


def test_platt_scaling_recovers_parameters_and_threshold_meets_target_recall():
    rng = np.random.default_rng(2)
    scores = rng.normal(0, 4, 20_000)
    labels = rng.random(len(scores)) < sigmoid(0.5 * scores - 1)
    assert fit_platt(scores, labels) == pytest.approx((0.5, -1), abs=0.05)
    assert 0.95 <= np.mean(scores >= threshold_for_recall(scores, 0.95)) < 0.951
    assert threshold_for_recall(np.array([0.3, 0.9]), 0.99) == 0.3


def test_recall_precision_and_calibration_on_held_out_findings(corpus, model):
    rows = generate_synthetic_findings(corpus, examples=3000, seed=99).collect()
    scores = model.probabilities(
        [Snippet(row.before, row.value, row.after) for row in rows]
    )
    predictions = scores >= [model.thresholds[row.kind] for row in rows]
    labels = np.array([row.is_secret for row in rows])
    assert predictions[labels].mean() > 0.97
    assert labels[predictions].mean() > 0.95
    assert abs(scores.mean() - labels.mean()) < 0.02


def test_model_detects_additional_secrets_by_format_and_context(spark, model):
    value = "9F86D081884C7D659A2FEAA0C55AD015"
    cases = {
        "é use ghp_x8Kq2LmZ7vRt4NpW9sYb3JdH6cFg1AeU0oXi here": "é use [SECRET] here",
        "log in with pwd: Tr0ub4dor&3xQ today": "log in with pwd: [SECRET] today",
        f"Authorization: Bearer {value}": "Authorization: Bearer [SECRET]",
        f"the checksum {value}": None,
        "see /usr/share/docs/release2/index.html": None,
        "call getSessionManagerConfig now": None,
        'x token = "0123456789abcdef0123" y': 'x [SECRET]" y',
    }
    rows = collect_sorted_by_id(
        scan_secrets(create_documents_df(spark, list(cases)), model)
    )
    assert [row["redacted_text"] for row in rows] == [
        redacted or original for original, redacted in cases.items()
    ]


def test_pattern_matches_equal_reference_regex_matches(spark, model):
    rng = Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 200_000)} AKIA{'Q7' * 8} {'aB3' * 50_000}",
    ]
    scanned_df = scan_secrets(
        with_conflicting_columns(create_documents_df(spark, texts), "spans"), model
    )
    for row, text in zip(
        collect_sorted_by_id(summarize_spans(scanned_df, list(PATTERNS))),
        texts,
        strict=True,
    ):
        assert_base_summary(row, text)


def test_scans_empty_corpus_and_rejects_single_class_training_data(spark):
    empty_df = create_documents_df(spark, [])
    findings = generate_synthetic_findings(empty_df, examples=300)
    assert scan_secrets(empty_df, train_secret_model(findings, steps=5)).count() == 0
    with pytest.raises(ValueError, match="both needed"):
        train_secret_model(findings.filter("is_secret"))


def test_sample_corpus_matches_base_spans_with_few_extra_detections(spark, sample_dir):
    rows = collect_sorted_by_id(document_secrets(spark, sample_dir))
    pairs = list(zip(rows, load_sample_texts(sample_dir), strict=True))
    for row, text in pairs:
        assert_base_summary(row, text)
    assert (
        sum(
            row["spans"] != plain.format_spans(plain.find_secret_spans(text))
            for row, text in pairs
        )
        < 3
    )
