"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the `documents` table schema, with `n_chars` recomputed; other columns are
dropped. Every stage handles empty input and null values.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.jaccard import ROW_KEY, find_jaccard_components
from roadpulse.llm.language_id import identify_languages, train_language_model
from roadpulse.llm.line_dedup import deduplicate_lines
from roadpulse.llm.packing import pack_documents, with_word_counts
from roadpulse.llm.queries import read_table
from roadpulse.llm.secret_examples import generate_synthetic_findings
from roadpulse.llm.secret_scan import scan_secrets, train_secret_model
from roadpulse.operators.joins import join_by_size
from roadpulse.storage.scratch import materialize_and_clean_up, materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score below `MIN_LANGUAGE_SCORE`.

    The language model is trained on the labels in `docs`, and its predictions fill missing labels.
    If no document is labelled, only documents without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return _select_document_columns(docs.filter(F.col("text").rlike(r"\p{L}")))
    accepted = identify_languages(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _select_document_columns(
        accepted.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line passages and drop documents left blank as a result."""
    deduplicated = deduplicate_lines(docs)
    is_blank_after_dedup = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    return _select_document_columns(deduplicated.filter(~is_blank_after_dedup))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Clusters use Jaccard similarity on five-word shingles with a threshold of 0.8. Different texts
    with the same id are evaluated separately. Among rows with the same id and text, the first by
    `lang` and `source` is kept. Blank texts and rows with a null id never count as duplicates.
    """
    components = find_jaccard_components(docs, width=5, threshold=0.8)
    row_counts = components.groupBy(*ROW_KEY, "kept").count()
    duplicate_keys = materialize(
        row_counts.filter("NOT kept OR count > 1").drop("count"), "copies"
    )
    hashed_docs = _select_document_columns(docs).withColumn(
        "text_hash", F.xxhash64("text")
    )
    flagged = join_by_size(hashed_docs, duplicate_keys, ROW_KEY, "left")
    first_metadata = F.min(F.struct("lang", "source")).alias("first")
    deduplicated = (
        flagged.filter("kept")
        .groupBy("doc_id", "text")
        .agg(first_metadata)
        .select("*", "first.*")
    )
    return _select_document_columns(flagged.filter("kept IS NULL")).union(
        _select_document_columns(deduplicated)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with `[SECRET]` without dropping any documents."""
    model = train_secret_model(generate_synthetic_findings(docs))
    return _select_document_columns(scan_secrets(docs, model), F.col("redacted_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-word sequence."""
    return pack_documents(with_word_counts(docs))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def _select_document_columns(df: DataFrame, text: Column | None = None) -> DataFrame:
    text = F.col("text") if text is None else text
    length = F.length(text).cast("long")
    return df.select(
        "doc_id", text.alias("text"), "lang", "source", length.alias("n_chars")
    )
