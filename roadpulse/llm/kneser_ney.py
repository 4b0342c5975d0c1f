"""Byte-level n-gram models with interpolated modified Kneser-Ney smoothing, trained in Spark.

Byte-level models need no tokenizer and have no out-of-vocabulary words in any script. An n-gram is
packed into an integer with its last byte least significant, so `gram >> 8` is its context and its
low bytes are its suffixes. Multiple models (e.g. one per language) are trained together, keyed by
a numeric `model` id.

All models are stored together as sorted arrays of 64-bit hashes, one row per shard. An n-gram hash
maps to its log probability, and a context hash maps to its log backoff weight.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from roadpulse.llm.batches import (
    with_arrow_columns,
    columns_except,
    iter_slices,
    text_bytes,
)
from roadpulse.llm.shingles import sorted_unique
from roadpulse.llm.texts import read_64bit_words, mix64
from roadpulse.operators.joins import join_by_size, sort_merge_join
from roadpulse.storage.scratch import materialize_and_clean_up, materialize

# Entries take 12 bytes each, so this caps the broadcast size at 72 MB.
MAX_BROADCAST_ENTRIES = 6_000_000

# Bytes of text a task scores at a time when the models are too large to broadcast. Larger blocks
# contain more repeated n-grams, so fewer model entries are shuffled per byte of text.
BLOCK_BYTES = 16 << 20

# Two bytes that never occur in UTF-8 mark the start and end of a text. Digits are normalized to 0.
BEGIN, END = 0xFF, 0xFE
_NORMALIZATION_TABLE = bytes.maketrans(b"123456789\xfe\xff", b"000000000\xfd\xfd")
_UNIFORM_PROB = 1 / 255

_SLICE_BYTES = 2 << 20
_ROW_BYTES = 64
_COUNTS_PER_FLUSH = 2_000_000
_SHARD_ENTRIES = 1 << 10

_PROBABILITY, _BACKOFF = 0, 1


@dataclass(frozen=True)
class KneserNeyModels:
    """Trained models stored as a sharded lookup table.

    `shards` has columns `shard`, `hashes` and `values`. Ordering it by `shard` gives all hashes in
    ascending order.
    """

    shards: DataFrame
    order: int

    def entries(self) -> int:
        return self.shards.selectExpr("nvl(sum(size(values)), 0)").first()[0]


def train_models(docs: DataFrame, order: int = 5) -> KneserNeyModels:
    """Train one model per value of `model` (a non-null long) on all n-grams in `text`.

    No sampling or pruning is applied. Null text is treated as empty, and rows are not deduplicated.
    """
    if not 1 <= order <= 7:
        raise ValueError("the order must be from 1 to 7")

    def build() -> DataFrame:
        partial_counts_df = docs.select("model", text_bytes()).mapInArrow(
            partial(_count_ngrams, order=order),
            "model BIGINT, gram BIGINT, count BIGINT",
        )
        highest_order_df = partial_counts_df.groupBy("model", "gram").agg(
            F.sum("count").alias("count")
        )
        counts_df = materialize(
            _with_lower_orders(highest_order_df, order), "ngram-counts"
        )
        discounted_df = materialize(_discount_counts(counts_df), "ngram-weights")
        return _build_sorted_shards(
            _interpolate(discounted_df, order), 2 * counts_df.count()
        )

    return KneserNeyModels(
        materialize_and_clean_up(docs.sparkSession, build, "ngram-model"), order
    )


def with_perplexity(
    docs: DataFrame,
    models: KneserNeyModels,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    more_fields: Sequence[str] = (),
    measure: Callable[[pa.Array], Sequence] = lambda _texts: (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the per-byte `perplexity` of `text`, including the END marker, under the row's `model`.

    A model with no training data uses a uniform distribution. The models are broadcast if they have
    at most `max_broadcast_entries` entries in total. Otherwise, each model's texts are
    hash-partitioned into blocks of about `block_bytes`, and each block is joined with only the
    entries it needs. Both paths give the same results. `measure` can compute `more_fields` from the
    same texts, which avoids a second Python worker per task.
    """
    fields = ", ".join(["perplexity DOUBLE", *more_fields])
    if models.entries() > max_broadcast_entries:
        return _score_in_blocks(
            docs, models, StructType.fromDDL(fields), measure, block_bytes
        )
    shards = models.shards.toArrow().sort_by("shard")
    arrays = [pc.list_flatten(shards[name]).to_numpy() for name in ("hashes", "values")]
    broadcast_arrays = docs.sparkSession.sparkContext.broadcast(arrays)
    order = models.order

    def score_batch(texts: pa.Array, model_ids: pa.Array) -> list:
        return [
            _SortedHashLookup(*broadcast_arrays.value, order).perplexities(
                texts, model_ids
            ),
            *measure(texts),
        ]

    return with_arrow_columns(
        docs, [text_bytes(), F.col("model")], fields, lambda: score_batch, _SLICE_BYTES
    )


def _with_lower_orders(highest_order_df: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding bytes).

    N-grams at the start of a text use their occurrence counts instead.
    """
    order_dfs = [highest_order_df.withColumn("n", F.lit(order))]
    for n in reversed(range(1, order)):
        count_expr = (
            f"if(gram >> {8 * (n - 1)} = {BEGIN}, occurrences, extensions) AS count"
        )
        order_dfs.append(
            order_dfs[-1]
            .selectExpr("model", f"gram & {_ngram_mask(n)}L AS gram", "count")
            .groupBy("model", "gram")
            .agg(F.sum("count").alias("occurrences"), F.count("*").alias("extensions"))
            .selectExpr("model", "gram", count_expr, f"{n} AS n")
        )
    return reduce(DataFrame.unionByName, order_dfs)


def _discount_counts(counts_df: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`share`) and its context's `backoff` weight.

    The three discounts are estimated from counts of counts, falling back to half the count when the
    data is too sparse. A context has at most 255 continuations, so window partitions stay bounded
    regardless of corpus size.
    """
    counts_of_counts_df = counts_df.groupBy("model", "n").agg(
        *(
            F.expr(f"double(nullif(count_if(count = {k}), 0)) AS seen{k}")
            for k in range(1, 5)
        )
    )
    estimates = [
        f"{k} - {k + 1} * seen1 / (seen1 + 2 * seen2) * seen{k + 1} / seen{k}"
        for k in range(1, 4)
    ]
    discount_exprs = [
        f"if({expr} > 0, {expr}, {k / 2}D)" for k, expr in enumerate(estimates, 1)
    ]
    discounts_df = counts_of_counts_df.selectExpr(
        "model", "n", f"array({', '.join(discount_exprs)}) AS discounts"
    )
    ngrams_df = join_by_size(
        counts_df, materialize(discounts_df, "discounts"), ["model", "n"]
    ).selectExpr(
        "*", "gram >> 8 AS context", "discounts[int(least(count, 3)) - 1] AS discount"
    )
    context_window = Window.partitionBy("model", "n", "context")
    context_total = F.sum("count").over(context_window)
    # Sum integer counts rather than float discounts so the result is independent of row order.
    discount_mass = sum(
        F.count_if(F.expr(f"least(count, 3) = {k + 1}")).over(context_window)
        * F.col("discounts")[k]
        for k in range(3)
    )
    return ngrams_df.select(
        "model",
        "n",
        "gram",
        ((F.col("count") - F.col("discount")) / context_total).alias("share"),
        (discount_mass / context_total).alias("backoff"),
        (F.col("gram") == F.min("gram").over(context_window)).alias("first_sibling"),
    )


def _interpolate(discounted_df: DataFrame, order: int) -> DataFrame:
    """Compute interpolated log probabilities for n-grams and log backoff weights for contexts."""
    order_df = discounted_df.where("n = 1").selectExpr(
        "*", f"share + backoff * {_UNIFORM_PROB}D AS p"
    )
    order_dfs = [order_df]
    for n in range(2, order + 1):
        lower_order_df = order_df.selectExpr("model", "gram AS suffix", "p AS suffix_p")
        ngrams_df = discounted_df.where(f"n = {n}").selectExpr(
            "*", f"gram & {_ngram_mask(n - 1)}L AS suffix"
        )
        order_df = ngrams_df.join(lower_order_df, ["model", "suffix"]).selectExpr(
            *discounted_df.columns, "share + backoff * suffix_p AS p"
        )
        order_dfs.append(order_df)
    unpivot_expr = f"stack(2, {_PROBABILITY}, gram, p, {_BACKOFF}, gram >> 8, backoff) AS (kind, gram, p)"
    return (
        reduce(DataFrame.unionByName, order_dfs)
        .selectExpr("model", "n", "first_sibling", unpivot_expr)
        .where(f"kind = {_PROBABILITY} OR first_sibling")
        .selectExpr("model", "n", "kind", "gram", "float(ln(p)) AS value")
    )


def _build_sorted_shards(entries_df: DataFrame, max_entries: int) -> DataFrame:
    shard_bits = ceil(max_entries / _SHARD_ENTRIES + 1).bit_length()
    return (
        entries_df.mapInArrow(_hash_entries, "hash BIGINT, value FLOAT")
        .groupBy(F.shiftright("hash", 64 - shard_bits).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("hash", "value"))).alias("entries"))
        .selectExpr("shard", "entries.hash AS hashes", "entries.value AS values")
    )


def _hash_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _hash_ngrams(
            *(batch[name].to_numpy() for name in ("model", "n", "kind", "gram"))
        )
        yield pa.record_batch({"hash": hashes, "value": batch["value"]})


def _hash_ngrams(model_id, n, kind, ngrams: np.ndarray) -> np.ndarray:
    seed = mix64(np.atleast_1d(model_id).astype(np.uint64)) + np.asarray(
        2 * n + kind, np.uint64
    )
    return mix64(mix64(seed) + ngrams.view(np.uint64)).view(np.int64)


def _ngram_mask(n: int) -> int:
    return (1 << 8 * n) - 1


def _iter_ngrams_by_model(
    texts: pa.Array, model_ids: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each model's id, row indices and concatenated n-grams; END terminates each text."""
    model_ids_np = model_ids.to_numpy()
    prefix = bytes([BEGIN]) * (order - 1)
    suffix = bytes([END])
    for model_id in np.unique(model_ids_np).tolist():
        rows = np.flatnonzero(model_ids_np == model_id)
        model_texts = texts.take(rows).fill_null(b"").to_pylist()
        stream = b"".join(
            prefix + text.translate(_NORMALIZATION_TABLE) + suffix
            for text in model_texts
        )
        data = np.frombuffer(stream, np.uint8)
        ngrams = read_64bit_words(data, ">u8")[: len(data) - order + 1] >> np.uint64(
            64 - 8 * order
        )
        yield model_id, rows, ngrams[data[order - 1 :] != BEGIN].view(np.int64)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-gram counts before the shuffle, flushing when the buffer fills."""
    buffers: dict[int, list[pa.StructArray]] = {}
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            rows = batch[row_slice]
            for model_id, _, ngrams in _iter_ngrams_by_model(
                rows["text"], rows["model"], order
            ):
                buffers.setdefault(model_id, []).append(pc.value_counts(ngrams))
            if (
                sum(len(counts) for buffer in buffers.values() for counts in buffer)
                > _COUNTS_PER_FLUSH
            ):
                yield from _flush_counts(buffers)
    yield from _flush_counts(buffers)


def _flush_counts(buffers: dict[int, list[pa.StructArray]]) -> Iterator[pa.RecordBatch]:
    while buffers:
        model_id, partial_counts = buffers.popitem()
        ngrams, counts = pa.concat_arrays(partial_counts).flatten()
        encoded = ngrams.dictionary_encode()
        totals = np.bincount(encoded.indices, counts.to_numpy()).astype(np.int64)
        columns = [np.full(len(totals), model_id), encoded.dictionary, totals]
        yield pa.record_batch(columns, names=["model", "gram", "count"])


@dataclass(frozen=True)
class _SortedHashLookup:
    """Binary search lookup over all model entries, or the subset needed to score a block."""

    hashes: np.ndarray
    values: np.ndarray
    order: int

    def perplexities(self, texts: pa.Array, model_ids: pa.Array) -> np.ndarray:
        result = np.empty(len(texts))
        for model_id, rows, ngrams in _iter_ngrams_by_model(
            texts, model_ids, self.order
        ):
            encoded = pc.dictionary_encode(ngrams)
            log_probs = self._log_probabilities(model_id, encoded.dictionary.to_numpy())
            ends = np.flatnonzero(ngrams.astype(np.uint8) == END) + 1
            starts = np.concatenate([[0], ends[:-1]])
            log_likelihoods = np.add.reduceat(
                log_probs.take(encoded.indices.to_numpy()), starts
            )
            result[rows] = np.exp(-log_likelihoods / (ends - starts))
        return result

    def _log_probabilities(self, model_id: int, ngrams: np.ndarray) -> np.ndarray:
        """Score each n-gram by backing off to its longest known suffix, adding backoff weights."""
        log_probs = np.zeros(len(ngrams))
        unmatched = np.arange(len(ngrams))
        for n in range(self.order, 0, -1):
            suffixes = ngrams[unmatched] & _ngram_mask(n)
            found, values = self._look_up(
                _hash_ngrams(model_id, n, _PROBABILITY, suffixes)
            )
            log_probs[unmatched[found]] += values
            unmatched = unmatched[~found]
            found, values = self._look_up(
                _hash_ngrams(model_id, n, _BACKOFF, suffixes[~found] >> 8)
            )
            log_probs[unmatched[found]] += values
        log_probs[unmatched] += log(_UNIFORM_PROB)
        return log_probs

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Search in ascending key order for better CPU cache locality.
        sort_order = np.argsort(keys)
        positions = np.empty(len(keys), np.intp)
        positions[sort_order] = self.hashes.searchsorted(keys[sort_order])
        found = positions < len(self.hashes)
        found[found] = self.hashes[positions[found]] == keys[found]
        return found, self.values[positions[found]]


def _score_in_blocks(
    docs: DataFrame,
    models: KneserNeyModels,
    fields: StructType,
    measure: Callable[[pa.Array], Sequence],
    block_bytes: int,
) -> DataFrame:
    """Score documents in blocks, joining each block with only the model entries it needs.

    Both passes over the blocks are in one query plan so that they reuse one shuffle of the texts.
    """
    order = models.order
    score_schema = to_arrow_schema(fields)
    docs = docs.select(columns_except(docs, fields.names))
    blocks = _assign_blocks(docs, block_bytes).groupBy("block")

    def build_lookup_keys(block: pa.Table) -> pa.Table:
        hashes = _get_lookup_hashes(block, order)
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(hashes)), "hash": hashes}
        )

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("hash")
        lookup = _SortedHashLookup(
            entries["hash"].to_numpy(), entries["value"].to_numpy(), order
        )
        score_tables = [
            pa.table(
                [lookup.perplexities(texts, model_ids), *measure(texts)],
                schema=score_schema,
            )
            for texts, model_ids in _iter_texts_and_models(block)
        ]
        return pa.concat_tables(score_tables).append_column("row", block["row"])

    lookup_keys_df = blocks.applyInArrow(build_lookup_keys, "block BIGINT, hash BIGINT")
    entries_df = models.shards.selectExpr(
        "inline(arrays_zip(hashes, values)) AS (hash, value)"
    )
    entries_by_block = sort_merge_join(lookup_keys_df, entries_df, ["hash"]).groupBy(
        "block"
    )
    schema = StructType([*fields, StructField("row", docs.schema)])
    return (
        blocks.cogroup(entries_by_block)
        .applyInArrow(score_block, schema)
        .select("row.*", *fields.names)
    )


def _assign_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack each row into a `row` struct and hash it to a `block`.

    The number of blocks per model is proportional to the total size of its texts.
    """
    n_blocks_expr = f"ceil(sum(nvl(octet_length(text), 0) + {_ROW_BYTES}) / {block_bytes}) AS blocks"
    block_counts_df = materialize(
        docs.groupBy("model").agg(F.expr(n_blocks_expr)), "ngram-blocks"
    )
    rows_df = join_by_size(
        docs.select("model", F.struct("*").alias("row")),
        block_counts_df,
        ["model"],
        "left",
    )
    block_expr = (
        "xxhash64(model, pmod(xxhash64(row.doc_id, row.text), blocks)) AS block"
    )
    return rows_df.selectExpr(block_expr, "row")


def _get_lookup_hashes(block: pa.Table, order: int) -> np.ndarray:
    """Return all entry hashes that scoring a block may need. Its rows must share one model."""
    unique_ngrams = [
        pc.unique(ngrams).to_numpy()
        for texts, model_ids in _iter_texts_and_models(block)
        for _, _, ngrams in _iter_ngrams_by_model(texts, model_ids, order)
    ]
    model_id, ngrams, hashes = (
        block["row"][0]["model"].as_py(),
        np.concatenate(unique_ngrams),
        [],
    )
    for n in range(order, 0, -1):
        ngrams = sorted_unique(ngrams & _ngram_mask(n))
        hashes.append(_hash_ngrams(model_id, n, _PROBABILITY, ngrams))
        hashes.append(_hash_ngrams(model_id, n, _BACKOFF, sorted_unique(ngrams >> 8)))
    return np.concatenate(hashes)


def _iter_texts_and_models(block: pa.Table) -> Iterator[tuple[pa.Array, pa.Array]]:
    for rows in block["row"].chunks:
        texts = rows.field("text").cast(pa.binary())
        for row_slice in iter_slices(texts, _SLICE_BYTES):
            yield texts[row_slice], rows.field("model")[row_slice]
