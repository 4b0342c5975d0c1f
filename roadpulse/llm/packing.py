"""Best-fit packing of documents into training sequences with distinct sources and no duplicates."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import with_arrow_columns, quoted_column, text_bytes
from roadpulse.llm.jaccard import find_jaccard_components
from roadpulse.llm.texts import Texts, hash_ranges
from roadpulse.operators.joins import join_by_size
from roadpulse.storage.scratch import materialize

SHARD_PIECES = 4096
_COPIES_PER_RUN = 4096

_RESULT_SCHEMA = (
    "doc_id BIGINT, piece INT, token_start BIGINT, n_tokens BIGINT, bin_id BIGINT, "
    "bin_offset BIGINT, source STRING, cluster STRING"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    length_col: str = "n_tokens",
    source_col: str | None = "source",
    cluster_col: str | None = "cluster",
    pieces_per_shard: int = SHARD_PIECES,
) -> DataFrame:
    """Pack all tokens into bins of size `capacity`, with no source or cluster repeated in a bin.

    Set `source_col` or `cluster_col` (the duplicate cluster) to None to disable that constraint. Null
    values never conflict, and extra columns are ignored. A document is split only if `length_col`
    exceeds `capacity`, into full pieces and a remainder. Returns one row per piece: `doc_id`, `piece`,
    `token_start` (offset in the document), `n_tokens`, `bin_id`, `bin_offset`, `source` and `cluster`.
    A document with a null or non-positive length produces one row with zero tokens and no bin.
    Duplicate rows are each packed, and ties are broken by smallest id and earliest bin.

    Pieces are hash-partitioned into shards of about `pieces_per_shard`, which are packed
    independently. This spreads a skewed source, cluster or id, or even duplicates of a single row,
    across all shards, and makes the result independent of the input partitioning.
    """
    if capacity < 1:
        raise ValueError("a bin must hold at least one token")
    lengths_df = docs.select(
        F.col("doc_id").cast("long"),
        F.greatest(quoted_column(length_col).cast("long"), F.lit(0)).alias("length"),
        (quoted_column(source_col) if source_col else F.lit(None))
        .cast("string")
        .alias("source"),
        (quoted_column(cluster_col) if cluster_col else F.lit(None))
        .cast("string")
        .alias("cluster"),
    )
    starts_expr = f"sequence(0L, greatest(length - 1, 0), {capacity}L)"
    exploded_df = _number_duplicates(lengths_df).selectExpr(
        "*", f"posexplode({starts_expr}) AS (piece, token_start)"
    )
    pieces_df = exploded_df.selectExpr(
        "* EXCEPT (length, copy)",
        f"least(length - token_start, {capacity}L) AS n_tokens",
        "xxhash64(*) AS shard",
    )
    pieces_df = materialize(pieces_df, "pieces")
    num_shards = max(1, ceil(pieces_df.count() / pieces_per_shard))

    def pack_group(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity)

    sharded_df = pieces_df.withColumn("shard", F.pmod("shard", F.lit(num_shards)))
    return sharded_df.groupBy("shard").applyInArrow(pack_group, _RESULT_SCHEMA)


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add fallback packing columns when tokenization and near-duplicate detection have not run.

    `n_tokens` is the word count. Texts that differ only in whitespace and ASCII case share a
    `cluster`. Null text is treated as empty.
    """
    return with_arrow_columns(
        docs, [text_bytes()], "n_tokens BIGINT, cluster STRING", lambda: _count_words
    )


def count_and_cluster(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source`, word count (`n_tokens`) and near-duplicate `cluster`.

    Clusters come from `find_jaccard_components`. Rows are keyed by a hash of id and text, so
    duplicates with null ids are still detected and different texts sharing an id do not conflict.
    """
    keyed_df = docs.selectExpr(
        "doc_id", "source", "text", "xxhash64(doc_id, text) AS key"
    )
    components_df = find_jaccard_components(
        keyed_df.selectExpr("key AS doc_id", "text")
    )
    duplicates_df = components_df.where("component_id != doc_id").groupBy(
        F.col("doc_id").alias("key")
    )
    duplicates_df = materialize(
        duplicates_df.agg(F.min("component_id").alias("component_id")), "copies"
    )
    word_counts_df = with_word_counts(keyed_df).select(
        "doc_id", "source", "n_tokens", "key"
    )
    return join_by_size(word_counts_df, duplicates_df, ["key"], "left").selectExpr(
        "doc_id", "source", "n_tokens", "nvl(component_id, key) AS cluster"
    )


@dataclass
class _Bin:
    """Bitmasks of the sources and clusters present in a bin."""

    sources: int = 0
    clusters: int = 0


def pack_best_fit(
    items: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield `(bin_id, offset)` for each `(length, source_bit, cluster_bit)`, packing in input order."""
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length, source_bit, cluster_bit in items:
        for idx in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            candidate = bins[open_bins[idx][1]]
            if not (candidate.sources & source_bit or candidate.clusters & cluster_bit):
                residual, bin_id = open_bins.pop(idx)
                break
        else:
            residual, bin_id = capacity, len(bins)
            bins.append(_Bin())
        bins[bin_id].sources |= source_bit
        bins[bin_id].clusters |= cluster_bit
        if residual > length:
            insort(open_bins, (residual - length, bin_id))
        yield bin_id, capacity - residual


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a `copy` index to identical rows, shuffling them as one count and exploding it in batches."""
    counts_df = df.groupBy(*df.columns).count()
    batches_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {_COPIES_PER_RUN}L)) AS run"
    )
    copy_indices_expr = f"sequence(run, least(run + {_COPIES_PER_RUN}, count) - 1)"
    return batches_df.selectExpr(*df.columns, f"explode({copy_indices_expr}) AS copy")


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
    ]
    shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
    lengths = shard["n_tokens"].to_numpy()
    num_nonempty = np.count_nonzero(lengths)
    (source_bits, is_top_source), (cluster_bits, is_top_cluster) = (
        _assign_conflict_bits(shard[name][:num_nonempty])
        for name in ("source", "cluster")
    )
    # Each piece in the largest conflict group needs its own bin anyway. Pack that group first so
    # the remaining pieces can fill those bins.
    order = np.argsort(
        ~max(is_top_source, is_top_cluster, key=np.sum), kind="stable"
    ).tolist()
    items = ((int(lengths[row]), source_bits[row], cluster_bits[row]) for row in order)
    assignments = np.zeros((len(shard), 2), np.int64)
    assignments[order] = np.reshape(list(pack_best_fit(items, capacity)), (-1, 2))
    bin_ids = pa.array(
        (shard["shard"].to_numpy() << 32) + assignments[:, 0], mask=lengths == 0
    )
    packed = shard.drop_columns("shard").append_column("bin_id", bin_ids)
    return packed.append_column(
        "bin_offset", pa.array(assignments[:, 1], mask=lengths == 0)
    )


def _assign_conflict_bits(values: pa.ChunkedArray) -> tuple[list[int], np.ndarray]:
    """Return each value's conflict bit (0 if unique or null) and a row mask of the most repeated value."""
    series = values.to_pandas()
    codes, _ = pd.factorize(series.where(series.duplicated(keep=False)))
    most_frequent_code = np.bincount(codes[codes >= 0], minlength=1).argmax()
    return [
        1 << code if code >= 0 else 0 for code in codes.tolist()
    ], codes == most_frequent_code


def _count_words(values: pa.Array) -> tuple[np.ndarray, list[str]]:
    texts = Texts.of(values).lowered()
    words = texts.words()
    hashes_by_text = np.split(
        hash_ranges(texts.data, words.starts, words.ends), words.bounds[1:-1]
    )
    return np.diff(words.bounds), [
        xxhash.xxh3_64_hexdigest(hashes.tobytes()) for hashes in hashes_by_text
    ]
