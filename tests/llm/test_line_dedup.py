from random import Random

import duckdb
import pytest

from roadpulse.llm.line_dedup import deduplicate_lines
from roadpulse.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize("window", [1, 3])
def test_line_dedup_matches_brute_force(spark, either_size, window):
    random = Random(window)
    lines = ["a", "b", "c", "a ", "", " ", "d\r", "é"]
    random_texts = [
        "\n".join(random.choices(lines, k=random.randint(1, 14))) for _ in range(90)
    ]
    texts = EDGE_CASE_TEXTS + random_texts
    rows = collect_sorted_by_id(
        deduplicate_lines(create_documents_df(spark, texts), window)
    )
    assert [row["text"] for row in rows] == plain.without_repeated_lines(texts, window)


def test_merges_removed_ranges_and_preserves_other_columns(spark):
    first = "a\nb\nc\nd"
    second = "x\na\nb\nc\nd\ny\na\nb\nz\nb\nc\nd"
    pairs = [(1, first), (1, first), (2, second), (None, first)]
    docs = create_df(
        spark, [(*pair, None, None, None) for pair in pairs], DOCUMENTS_SCHEMA
    )
    rows = collect_sorted_by_id(
        deduplicate_lines(
            with_conflicting_columns(docs, "lines", "place", "others", "n_lines")
        )
    )
    assert [row["text"] for row in rows] == [first, first, "x\ny\na\nb\nz", ""]
    assert rows[2]["removed_lines"] == [{"start": 1, "end": 5}, {"start": 9, "end": 12}]
    assert (rows[2]["n_lines"], rows[2]["n_removed_lines"], rows[2]["lines"]) == (
        12,
        7,
        "mine",
    )
    assert deduplicate_lines(docs.limit(0)).count() == 0


def test_deduplicates_long_document_without_python_udfs(spark):
    text = "\n".join(f"line {i}\nthe\nsame\nfooter" for i in range(30_000))
    deduplicated = deduplicate_lines(create_documents_df(spark, [text]))
    assert [
        row["text"] for row in collect_sorted_by_id(deduplicated)
    ] == plain.without_repeated_lines([text], 3)
    assert "Python" not in deduplicated._jdf.queryExecution().executedPlan().toString()


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = sorted(connection.sql(DEDUPLICATED_LINES_SQL).fetchall())
    assert collect_sorted_rows(deduplicated_lines(spark, sample_dir)) == expected
