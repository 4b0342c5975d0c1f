"""Queries that run each operator on a full table in a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import secret_scan
from roadpulse.llm.archive_reader import read_archives, resolve_revisits
from roadpulse.llm.archive_writer import write_archives
from roadpulse.llm.bpe import decode_ids, encode_texts, load_ranks
from roadpulse.llm.embedding_dedup import find_embedding_components
from roadpulse.llm.jaccard import find_jaccard_components
from roadpulse.llm.language_id import identify_languages, train_language_model
from roadpulse.llm.line_dedup import deduplicate_lines
from roadpulse.llm.packing import count_and_cluster, pack_documents
from roadpulse.llm.pii import scan_pii, train_pii_model
from roadpulse.llm.pii_examples import bootstrap_annotations
from roadpulse.llm.pii_patterns import PATTERN_KINDS
from roadpulse.llm.quality import score_quality
from roadpulse.llm.secret_examples import generate_synthetic_findings
from roadpulse.llm.spans import summarize_spans
from roadpulse.storage.scratch import scratch_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-word sequences, each with no repeated source or near-duplicates.

    Near-duplicates are linked by a Jaccard similarity of 0.8 or more over five-word shingles.
    """
    return pack_documents(count_and_cluster(read_table(spark, data_dir)))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    components = find_jaccard_components(
        read_table(spark, data_dir), width=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using word counts and its language's perplexity bounds."""
    return score_quality(read_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir)
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line passages that occurred earlier in the corpus from each document."""
    cleaned = deduplicate_lines(read_table(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = load_ranks(RANKS_FILE, tokenizer_dir)
    encoded = encode_texts(read_table(spark, data_dir), ranks, packed=True)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document."""
    docs = read_table(spark, data_dir)
    model = secret_scan.train_secret_model(generate_synthetic_findings(docs))
    return summarize_spans(
        secret_scan.scan_secrets(docs, model), list(secret_scan.PATTERNS)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personally identifiable information (PII) in each document."""
    docs = read_table(spark, data_dir)
    model = train_pii_model(bootstrap_annotations(docs))
    return summarize_spans(scan_pii(docs, model), PATTERN_KINDS)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of 0.9 or more, and keep one per cluster."""
    return find_embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to archives, by default in a scratch directory, and read the records back."""
    archive_dir = output_dir or scratch_folder(spark, "web-archives").path
    archives = write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_archives(archives))


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM split),
windows AS (
    SELECT doc_id, n, line || chr(10) || lead(line) OVER down || chr(10) || lead(line, 2) OVER down
        AS passage
    FROM numbered WINDOW down AS (PARTITION BY doc_id ORDER BY n)
),
covered AS (
    SELECT doc_id, unnest([n, n + 1, n + 2]) AS n FROM (
        FROM windows WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, n) > 1)
),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY n) AS rest, count(*) AS n_kept
    FROM numbered ANTI JOIN covered USING (doc_id, n) GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text,
    coalesce(len(lines), 0) AS n_lines, coalesce(len(lines), 0) - coalesce(n_kept, 0)
    AS n_removed_lines
FROM split LEFT JOIN kept USING (doc_id)
"""
