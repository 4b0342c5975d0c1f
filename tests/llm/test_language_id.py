import zlib
from random import Random

import numpy as np
import pytest

from roadpulse.llm import gru
from roadpulse.llm.language_id import identify_languages, train_language_model
from roadpulse.llm.queries import document_languages, read_table
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)
    langs = ["north"] * 200 + ["south"] * 20 + ["east"] * 5
    texts = [generate_text(random, 60, lang) for lang in langs]
    docs = create_documents_df(
        spark, [*texts, None, "unlabelled"], [*langs, "silent", None]
    )
    return train_language_model(docs, steps=120)


def test_backpropagation_through_time_matches_finite_differences():
    random = np.random.default_rng(1)
    weights = {
        name: w.astype(float) for name, w in gru.init_weights(3, 4, random).items()
    }
    windows = random.integers(0, 200, (9, 5)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1, 0])
    windows[6:, 1] = gru.PADDING

    def loss(perturbed_weights):
        label_probs = gru.predict_probabilities(perturbed_weights, windows)[
            labels, :, np.arange(5)
        ]
        return -np.log(label_probs[windows.T != gru.PADDING]).mean()

    plain.assert_gradients_match(
        loss, weights, gru.compute_gradients(weights, windows, labels)
    )


def test_gru_ignores_padding_and_uses_bidirectional_context():
    weights = gru.init_weights(3, 4, np.random.default_rng(1))

    def predict(text):
        return gru.predict_probabilities(
            weights, np.frombuffer(text, np.uint8)[:, None]
        )

    assert np.allclose(predict(b"abc"), predict(b"abc\xff\xff")[:, :3])
    for modified_text in (b"xbc", b"abx"):
        assert not np.allclose(predict(b"abc")[:, 1], predict(modified_text)[:, 1])


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    random = Random(2)
    langs = [*SYLLABLES] * 20
    docs = create_documents_df(
        spark, [generate_text(random, 20, lang) for lang in langs], ["wrong"] * 60
    )
    assert model.languages == ("east", "north", "south")
    assert [
        row["lang_pred"]
        for row in collect_sorted_by_id(identify_languages(docs, model))
    ] == langs


def test_mixed_language_score_uses_full_text(spark, model):
    random = Random(3)
    north_text = generate_text(random, 10_000, "north")
    south_text = generate_text(random, 25_000, "south")
    [row] = collect_sorted_by_id(
        identify_languages(
            create_documents_df(spark, [f"{north_text} {south_text}"]), model
        )
    )
    expected_share = len(south_text.encode()) / len(
        f"{north_text} {south_text}".encode()
    )
    assert row["lang_pred"] == "south"
    assert row["score"] == pytest.approx(expected_share, abs=0.03)
    assert dict(row["lang_shares"])["south"] == pytest.approx(expected_share, abs=0.03)


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "score"
    )
    rows = collect_sorted_by_id(identify_languages(docs.union(docs), model))
    assert rows[0::2] == rows[1::2]
    for row in rows:
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
        assert 0 <= row["score"] <= 1
    assert identify_languages(docs.limit(0), model).count() == 0
    untrained_predictions = identify_languages(
        docs, train_language_model(docs.limit(0))
    )
    assert {
        row["lang_pred"] for row in collect_sorted_by_id(untrained_predictions)
    } == {"und"}


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs = read_table(spark, sample_dir)
    rows = collect_sorted_by_id(
        document_languages(spark, sample_dir).join(docs, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )
