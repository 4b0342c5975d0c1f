from random import Random

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    random = Random(1)
    langs = ["north", "south"] * 20
    clean_texts = [
        "\n".join(generate_text(random, 20, lang) for _ in range(4)) for lang in langs
    ]
    original_text = generate_text(random, 200)
    unique_line = generate_text(random, 30)
    # The token is a dummy value, not a real credential.
    text_with_secret = f"{generate_text(random, 20)} token=0123456789abcdefXYZ"
    dirty_texts = [
        None,
        "12 34",
        clean_texts[0],
        f"{unique_line}\n{clean_texts[2]}",
        original_text,
        f"{original_text} heat",
        text_with_secret,
    ]
    docs = create_documents_df(
        spark, clean_texts + dirty_texts, langs + ["north"] * 6 + [None]
    )
    docs = docs.union(docs.filter("doc_id = 1"))

    stage_outputs = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(collect_sorted_by_id(docs))
    *filter_outputs, packed_chunks = stage_outputs
    retained_ids = [
        [row["doc_id"] for row in rows if row["doc_id"] >= 40]
        for rows in filter_outputs
    ]
    assert retained_ids == [
        [42, 43, 44, 45, 46],
        [43, 44, 45, 46],
        [43, 44, 46],
        [43, 44, 46],
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for rows in filter_outputs for row in rows
    )
    expected_texts = [
        *clean_texts,
        unique_line,
        original_text,
        text_with_secret.replace("token=0123456789abcdefXYZ", "[SECRET]"),
    ]
    assert [row["text"] for row in filter_outputs[-1]] == expected_texts
    assert filter_outputs[-1][-1]["lang"] == "north"
    assert [chunk["n_tokens"] for chunk in packed_chunks] == [
        len(plain.WORD_PATTERN.findall(t)) for t in expected_texts
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = create_df(
        spark, [*rows, rows[5], (None, "no id", None, None, None)], DOCUMENTS_SCHEMA
    )
    result = stage(
        spark,
        with_conflicting_columns(docs, "score", "surplus", "spans", "cluster"),
        str(tmp_path),
    )
    assert name == "packing" or result.columns == COLUMNS
    assert {3, 5, 9, 10, None} <= {
        row["doc_id"] for row in collect_sorted_by_id(result)
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_dedup_keeps_one_row_per_cluster_with_duplicate_ids(spark, tmp_path):
    random = Random(4)
    first, second, third = (generate_text(random, 100) for _ in range(3))
    pairs = [(1, first), (5, f"{first} heat"), (5, second), (9, f"{second} heat")]
    pairs += [(7, third), (7, f"{third} heat")]
    rows = [(*pair, None, source, None) for pair in pairs for source in ("b", "a")]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    deduplicated = collect_sorted_by_id(
        corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    )
    actual = [
        (row["doc_id"], row["text"].removesuffix(" heat"), row["source"])
        for row in deduplicated
    ]
    assert actual == [(1, first, "a"), (5, second, "a"), (7, third, "a")]
