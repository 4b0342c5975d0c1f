"""Tests for PII detection and redaction. All personal data in this file is synthetic."""

import hashlib
import itertools
import re
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from roadpulse.llm import skip_chain
from roadpulse.llm.pii import scan_pii, train_pii_model
from roadpulse.llm.pii_examples import bootstrap_annotations
from roadpulse.llm.pii_patterns import PATTERN_KINDS
from roadpulse.llm.queries import personal_data
from roadpulse.llm.skip_chain import Beliefs, TokenGraph
from roadpulse.llm.spans import summarize_spans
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
        "ann",
        "a.b",
        "@",
        "@",
        "x.org",
        ".",
        ".",
        "-",
        " ",
        " ",
        "+",
        "+1 (555) ",
        "é",
        "😀",
        "\n",
    ),
    *(
        "1",
        "25",
        "255",
        "256",
        "007",
        "10.0.",
        "4111",
        "1111",
        "4111 1111 1111 1111",
        "0" * 7,
        "٣",
    ),
]


@pytest.fixture(scope="module")
def corpus(spark):
    random = Random(1)
    texts = [
        ". ".join(generate_text(random, 9).capitalize() for _ in range(9))
        for _ in range(300)
    ]
    return create_documents_df(spark, texts + EDGE_CASE_TEXTS)


@pytest.fixture(scope="module")
def model(corpus):
    return train_pii_model(bootstrap_annotations(corpus))


def assert_base_summary(row, text):
    spans = plain.find_pii_spans(text)
    assert (
        row["base_sha256"]
        == hashlib.sha256(plain.format_spans(spans).encode()).hexdigest()
    ), text
    assert all(
        row[f"n_{kind}"] == [s[0] for s in spans].count(kind) for kind in PATTERN_KINDS
    )


def build_small_crf(sequence_starts):
    """Build a six-token CRF with skip edges from the second token to the fourth and sixth."""
    random = np.random.default_rng(1)
    shapes = {"emission": (6, 3), "chain": (3, 3), "skip": (3, 3)}
    weights = {name: random.normal(0, 0.7, shape) for name, shape in shapes.items()}
    skip_edges = np.array([1, 1]), np.array([3, 5])
    return weights, TokenGraph(
        np.arange(6)[None], np.array(sequence_starts), *skip_edges
    )


def exact_distribution(weights, graph):
    labelings = np.array(list(itertools.product(range(3), repeat=6)))
    chain_targets = np.delete(np.arange(6), graph.openings)
    skip_labels = labelings[:, graph.first_mentions], labelings[:, graph.mentions]
    potentials = np.exp(
        weights["emission"][np.arange(6), labelings].sum(axis=1)
        + weights["chain"][
            labelings[:, chain_targets - 1], labelings[:, chain_targets]
        ].sum(axis=1)
        + weights["skip"][skip_labels].sum(axis=1)
    )
    return labelings, potentials / potentials.sum()


@pytest.mark.parametrize(("openings", "tolerance"), [([0, 2, 4], 1e-9), ([0], 0.03)])
def test_belief_propagation_is_exact_on_tree_and_approximate_with_cycles(
    openings, tolerance
):
    weights, graph = build_small_crf(openings)
    labelings, probabilities = exact_distribution(weights, graph)
    exact_marginals = [probabilities @ (labelings == label) for label in range(3)]
    assert (
        np.abs(Beliefs(weights, graph).marginals() - exact_marginals).max() < tolerance
    )


def test_crf_gradients_match_finite_differences_on_tree():
    weights, graph = build_small_crf([0, 2, 4])
    true_labels = exact_distribution(weights, graph)[0][200]
    plain.assert_gradients_match(
        lambda perturbed_weights: -np.log(
            exact_distribution(perturbed_weights, graph)[1][200]
        ),
        weights,
        skip_chain.compute_gradients(weights, graph, true_labels),
    )


def test_detecting_distant_name_mentions_requires_skip_edges(spark, model):
    filler = generate_text(Random(2), 3000)
    suffix = f"{filler} Okafor {filler} OKAFOR's {filler} Lisbon he"
    docs = create_documents_df(
        spark, [f"é he Mrs. Okafor {suffix}", f"é he in Okafor {suffix}"]
    )
    with_honorific, without_honorific = collect_sorted_by_id(scan_pii(docs, model))
    assert with_honorific["redacted_text"] == re.sub(
        "Okafor|OKAFOR", "[NAME]", with_honorific["text"]
    )
    assert without_honorific["spans"] == []
    no_skip_model = replace(
        model, weights={**model.weights, "skip": 0 * model.weights["skip"]}
    )
    assert len(collect_sorted_by_id(scan_pii(docs, no_skip_model))[0]["spans"]) == 1


def test_entity_precision_and_recall_on_unseen_documents(corpus, model):
    annotated = bootstrap_annotations(corpus, examples=400, seed=99)
    rows = scan_pii(annotated.withColumnRenamed("spans", "truth"), model).collect()

    def get_labeled_offsets(column):
        spans = ((i, span) for i, row in enumerate(rows) for span in row[column])
        entity_spans = (
            (i, span) for i, span in spans if span.kind not in PATTERN_KINDS
        )
        return {
            (i, s.kind, offset)
            for i, s in entity_spans
            for offset in range(s.start, s.end)
        }

    expected = get_labeled_offsets("truth")
    predicted = get_labeled_offsets("spans")
    assert len(expected & predicted) > 0.85 * len(expected)
    assert len(expected & predicted) > 0.95 * len(predicted)


def test_pattern_spans_match_reference_regexes(spark, model):
    random = Random(3)
    texts = ["".join(random.choices(FRAGMENTS, k=25)) for _ in range(3000)]
    texts += [text and text[:2000] for text in EDGE_CASE_TEXTS * 2]
    scanned = scan_pii(
        with_conflicting_columns(create_documents_df(spark, texts), "spans"), model
    )
    for row, text in zip(
        collect_sorted_by_id(summarize_spans(scanned, PATTERN_KINDS)),
        texts,
        strict=True,
    ):
        assert_base_summary(row, text)


def test_scans_long_character_runs_in_linear_time(spark, model):
    texts = [
        "a" * 500_000 + " b@c.de",
        "7" * 500_000 + " " + "0" * 9000 + ".0.0.1",
        None,
    ]
    rows = collect_sorted_by_id(
        summarize_spans(
            scan_pii(create_documents_df(spark, texts), model), PATTERN_KINDS
        )
    )
    assert [row["spans"] for row in rows] == [
        "email:500001:500007",
        "ip:500001:509007",
        "",
    ]


def test_untrained_model_detects_only_pattern_matches(spark):
    empty_docs = create_documents_df(spark, [])
    untrained_model = train_pii_model(
        bootstrap_annotations(empty_docs, examples=5).limit(0)
    )
    [row] = collect_sorted_by_id(
        scan_pii(create_documents_df(spark, ["Mr. Okafor, b@c.de"]), untrained_model)
    )
    assert row["redacted_text"] == "Mr. Okafor, [EMAIL]"
    assert scan_pii(empty_docs, untrained_model).count() == 0


def test_sample_corpus_matches_base_spans_with_few_extra_detections(spark, sample_dir):
    rows = collect_sorted_by_id(personal_data(spark, sample_dir))
    pairs = list(zip(rows, load_sample_texts(sample_dir), strict=True))
    for row, text in pairs:
        assert_base_summary(row, text)
    assert (
        sum(
            row["spans"] != plain.format_spans(plain.find_pii_spans(text))
            for row, text in pairs
        )
        < 10
    )
