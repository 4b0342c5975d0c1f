"""Score document quality using count-based rules and per-language perplexity bounds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import with_arrow_columns, text_bytes
from roadpulse.llm.kneser_ney import train_models, with_perplexity
from roadpulse.llm.texts import (
    ByteRanges,
    Texts,
    hash_ranges,
    hash_windows,
    is_continuation,
    mix64,
)
from roadpulse.operators.joins import join_by_size
from roadpulse.storage.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNT_FIELDS = [f"{name} BIGINT" for name in _COUNT_COLUMNS]
_FAILS_BASE_RULES = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
)

# Sampling noise alone can give the log perplexity of an n-word text a relative deviation from the
# median of up to scale / sqrt(n).
_NOISE_SCALES = {"byte": 1.0, "word": 2.0}


def score_quality(
    docs: DataFrame, order: int = 5, iqr_factor: float = 2.0, min_documents: int = 20
) -> DataFrame:
    """Return each row's `doc_id`, `with_base_rules` columns, `kept`, perplexities and bounds.

    Byte-level Kneser-Ney models of the given n-gram `order` are trained per `lang`, with null as
    its own language. All documents are split into two folds by text hash, and each fold is scored
    by the other's model. This prevents leakage from a document or its duplicates into its score.

    Per-byte perplexity detects garbled text and boilerplate; per-word perplexity detects words
    padded with predictable filler. For each, a language's bounds lie `iqr_factor` interquartile
    ranges beyond the log-perplexity quartiles of its documents that pass the base rules. Bounds are
    wider for short texts, whose perplexity is noisier. A document is `kept` if it passes the base
    rules and both perplexities are within their inclusive bounds. Null texts fail like empty ones,
    duplicate rows get identical results, and only `doc_id`, `text` and `lang` are read.

    A language with fewer than `min_documents` documents passing the base rules falls back to models
    and bounds pooled over all documents, which requires a second pass. The fallback also rejects
    valid text that differs from the rest of the corpus, so `judged_by` records `language` or
    `pooled`. It is null when only the base rules apply: no document in the language passes them, or
    fewer than `min_documents` in the whole table do.
    """
    texts = docs.selectExpr(
        "doc_id", "string(text) AS text", "nvl(string(lang), '') AS language"
    )
    scored = _with_peer_statistics(
        texts.withColumn("peers", F.col("language")), order, min_documents
    )
    scored = scored.selectExpr("*", "nvl2(quartiles, 'language', NULL) AS judged_by")
    fallback_docs = scored.filter("judged_by IS NULL AND NOT base_failed")
    rare_langs = materialize(
        fallback_docs.select("language").distinct(), "rare-languages"
    )
    if not rare_langs.isEmpty():
        pooled = _with_peer_statistics(
            texts.withColumn("peers", F.lit("")), order, min_documents
        )
        pooled = pooled.selectExpr("*", "nvl2(quartiles, 'pooled', NULL) AS judged_by")
        per_lang = join_by_size(scored, rare_langs, ["language"], "left_anti")
        scored = per_lang.unionByName(
            join_by_size(pooled, rare_langs, ["language"], "left_semi")
        )
    conditions, metrics = ["NOT base_failed"], []
    for unit, scale in _NOISE_SCALES.items():
        q1, median, q3 = (f"quartiles['{unit}'][{k}]" for k in range(3))
        margin = f"{iqr_factor}D * ({q3} - {q1})"
        noise = f"{scale}D / sqrt(greatest(n_words, 1))"
        lower = f"least({q1} - {margin}, {median} * (1 - {noise}))"
        upper = f"greatest({q3} + {margin}, {median} * (1 + {noise}))"
        conditions.append(f"nvl({unit}_log BETWEEN {lower} AND {upper}, true)")
        exprs = {"": f"{unit}_log", "min_": lower, "max_": upper}
        metrics += [
            f"exp({expr}) AS {prefix}{unit}_perplexity"
            for prefix, expr in exprs.items()
        ]
    kept_expr = f"{' AND '.join(conditions)} AS kept"
    return scored.selectExpr(
        "doc_id", *_COUNT_COLUMNS, "base_failed", kept_expr, *metrics, "judged_by"
    )


def with_base_rules(docs: DataFrame) -> DataFrame:
    """Add count metrics and a `base_failed` flag for `text`, splitting words on ASCII whitespace.

    `word_chars` counts code points in words and `n_symbols` counts the characters `#*$%&|<>`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the
    words in five-word windows that occur more than once in the text. `base_failed` flags texts with
    fewer than ten words or more than 20% repeated words.
    """
    counts_df = with_arrow_columns(
        docs, [text_bytes()], ", ".join(_COUNT_FIELDS), lambda: _compute_text_counts
    )
    return counts_df.withColumn("base_failed", F.expr(_FAILS_BASE_RULES))


def _with_peer_statistics(
    texts: DataFrame, order: int, min_documents: int
) -> DataFrame:
    """Compute per-row counts and log perplexities, and join each `peers` group's `quartiles`."""
    fold = F.pmod(F.xxhash64("text"), F.lit(2))
    models = train_models(texts.withColumn("model", F.xxhash64("peers", fold)), order)
    out_of_fold = texts.withColumn("model", F.xxhash64("peers", 1 - fold))
    scored = with_perplexity(
        out_of_fold, models, more_fields=_COUNT_FIELDS, measure=_compute_text_counts
    )
    metrics_df = scored.selectExpr(
        "* EXCEPT (text, model, perplexity)",
        f"{_FAILS_BASE_RULES} AS base_failed",
        "ln(perplexity) AS byte_log",
        "ln(perplexity) * (nvl(octet_length(text), 0) + 1) / (n_words + 1) AS word_log",
    )
    metrics_df = materialize(metrics_df, "quality")
    quartiles = materialize(_compute_quartiles(metrics_df, min_documents), "quartiles")
    return join_by_size(metrics_df, quartiles, ["peers"], "left")


def _compute_quartiles(metrics_df: DataFrame, min_documents: int) -> DataFrame:
    """Compute quartiles per peer group and unit from histograms, so no task reads a whole group."""
    bin_exprs = ", ".join(f"'{unit}', round({unit}_log, 3)" for unit in _NOISE_SCALES)
    return (
        metrics_df.filter("NOT base_failed")
        .selectExpr(
            "peers", f"stack({len(_NOISE_SCALES)}, {bin_exprs}) AS (unit, level)"
        )
        .groupBy("peers", "unit", "level")
        .count()
        .groupBy("peers", "unit")
        .agg(
            F.expr("percentile(level, array(0.25, 0.5, 0.75), count) AS values"),
            F.sum("count").alias("documents"),
        )
        .filter(f"documents >= {min_documents}")
        .groupBy("peers")
        .agg(
            F.expr("map_from_entries(collect_list(struct(unit, values))) AS quartiles")
        )
    )


def _compute_text_counts(values: pa.Array) -> tuple:
    texts = Texts.of(values)
    words = texts.words()
    word_bytes = np.diff(
        np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.bounds]
    )
    return (
        np.diff(words.bounds),
        word_bytes - texts.count(is_continuation(texts.data)),
        texts.count(_IS_SYMBOL[texts.data]),
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(texts, words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(texts: Texts, words: ByteRanges) -> np.ndarray:
    rows = words.owners()
    windows = hash_windows(
        hash_ranges(texts.data, words.starts, words.ends), REPEAT_WINDOW
    )
    starts = np.flatnonzero(rows[: len(windows)] == rows[REPEAT_WINDOW - 1 :])
    salts = mix64(np.arange(len(texts), dtype=np.uint64))
    codes = (
        pa.array(windows[starts] ^ salts[rows[starts]])
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_repeated = np.zeros(len(rows), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(rows[is_repeated], minlength=len(texts))
