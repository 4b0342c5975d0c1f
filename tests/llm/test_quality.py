import string
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm.kneser_ney import train_models, with_perplexity
from roadpulse.llm.quality import score_quality, with_base_rules
from roadpulse.llm.queries import document_quality
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)


def assert_base_counts(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        assert plain.compute_base_counts(text).items() <= row.items()


def test_base_rules_match_brute_force(spark):
    random = Random(0)
    fragments = ["a ", "b ", "a ", "b\n", "é#|", "\n", " ", "\r\n", "\xa0"]
    texts = EDGE_CASE_TEXTS + [
        "".join(random.choices(fragments, k=i // 3)) for i in range(300)
    ]
    assert_base_counts(
        collect_sorted_by_id(with_base_rules(create_documents_df(spark, texts))), texts
    )


def test_reference_model_probabilities_sum_to_one():
    model = plain.KneserNey([generate_text(Random(1), 300)], 3)
    for context in (tuple(b"th"), tuple(b"zq"), ("begin", "begin")):
        total = sum(
            model.probability((*context, symbol)) for symbol in (*range(254), "end")
        )
        assert total == pytest.approx(1)


def test_perplexity_matches_reference_with_and_without_broadcast(spark):
    random = Random(2)
    train_texts = [
        generate_text(random, 60, ("north", "east")[i % 2]) for i in range(20)
    ] + [None, "42"]
    eval_texts = [generate_text(random, 30) for _ in range(6)] + [
        text and text[:50] for text in EDGE_CASE_TEXTS
    ]
    models = train_models(
        create_documents_df(spark, train_texts).withColumn(
            "model", F.col("doc_id") % 2
        ),
        order=4,
    )
    hashes = np.concatenate(
        [row["hashes"] for row in collect_sorted_by_id(models.shards, "shard")]
    )
    assert (hashes[1:] > hashes[:-1]).all()

    reference_models = [
        plain.KneserNey(texts, 4)
        for texts in (train_texts[0::2], train_texts[1::2], [])
    ]
    expected = [
        reference_models[doc_id % 3].perplexity(text)
        for doc_id, text in enumerate(eval_texts)
    ]
    docs = create_documents_df(spark, eval_texts).withColumn(
        "model", F.col("doc_id") % 3
    )
    docs = with_conflicting_columns(docs, "block", "blocks", "row", "perplexity")

    def is_not_null(texts):
        return [texts.is_valid()]

    assert with_perplexity(docs.limit(0), models, max_broadcast_entries=0).count() == 0
    for broadcast_limit, block_bytes in ((10**6, 1), (0, 10**6), (0, 200)):
        rows = collect_sorted_by_id(
            with_perplexity(
                docs,
                models,
                broadcast_limit,
                ["known BOOLEAN"],
                is_not_null,
                block_bytes,
            )
        )
        assert [row["known"] for row in rows] == [
            text is not None for text in eval_texts
        ]
        assert [row["perplexity"] for row in rows] == pytest.approx(expected, rel=1e-5)
        assert rows[0]["block"] == "mine"


def test_rejects_documents_above_and_below_per_language_perplexity_bounds(spark):
    random = Random(3)
    langs = ["north"] * 150 + [None] * 150
    texts = [
        generate_text(random, random.randint(60, 200), lang or "south")
        for lang in langs
    ]
    gibberish = " ".join(
        "".join(random.choices(string.ascii_lowercase, k=6)) for _ in range(100)
    )
    templated_texts = [
        " ".join(f"serial{random.randrange(10**8):08}" for _ in range(80))
        for _ in range(8)
    ]
    outliers = [
        gibberish,
        gibberish,
        generate_text(random, 100, "south"),
        *templated_texts,
    ]
    texts += [*outliers, *EDGE_CASE_TEXTS, "a b c d e\n" * 4, gibberish]
    langs += ["north"] * (len(texts) - len(langs) - 1) + ["rare"]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, langs), "kept", "model", "language"
    )

    *rows, duplicate_row = collect_sorted_by_id(
        score_quality(docs.union(docs.filter("lang = 'rare'")))
    )
    assert_base_counts(rows, texts)
    assert [row["kept"] for row in rows] == [True] * 300 + [False] * (len(texts) - 300)
    assert all(
        row["byte_perplexity"] > row["max_byte_perplexity"] for row in rows[300:303]
    )
    assert all(
        row["byte_perplexity"] < row["min_byte_perplexity"] for row in rows[303:311]
    )
    assert duplicate_row == rows[-1]
    assert duplicate_row["byte_perplexity"] > duplicate_row["max_byte_perplexity"]


def test_rare_languages_fall_back_to_pooled_bounds(spark):
    random = Random(4)
    # Both the prose and the gibberish are synthetic.
    texts = [generate_text(random, 100) for _ in range(62)]
    texts.append(
        " ".join(
            "".join(random.choices(string.ascii_lowercase, k=6)) for _ in range(100)
        )
    )
    rows = collect_sorted_by_id(
        score_quality(create_documents_df(spark, texts, ["north"] * 60 + ["nroth"] * 3))
    )
    assert [row["kept"] for row in rows[60:]] == [True, True, False]
    assert [row["judged_by"] for row in rows] == ["language"] * 60 + ["pooled"] * 3


def test_skips_perplexity_filter_when_input_is_too_small(spark):
    [row] = collect_sorted_by_id(
        score_quality(create_documents_df(spark, [generate_text(Random(5), 100)]))
    )
    assert (row["kept"], row["judged_by"], row["max_word_perplexity"]) == (
        True,
        None,
        None,
    )


def test_empty_input_returns_no_rows(spark):
    assert score_quality(create_documents_df(spark, [])).count() == 0


def test_perplexity_filter_keeps_good_sample_documents_and_rejects_most_bad_ones(
    spark, sample_dir
):
    rows = collect_sorted_by_id(document_quality(spark, sample_dir))
    assert_base_counts(rows, load_sample_texts(sample_dir))
    labels = collect_sorted_by_id(spark.read.parquet(f"{sample_dir}/labels.parquet"))
    labeled_rows = [(label["quality"], rows[label["doc_id"]]) for label in labels]
    bad_pass_rate, good_pass_rate = (
        np.mean(
            [
                row["kept"]
                for quality, row in labeled_rows
                if quality == q and not row["base_failed"]
            ]
        )
        for q in (0, 1)
    )
    assert good_pass_rate > 0.95
    assert bad_pass_rate < 0.5
