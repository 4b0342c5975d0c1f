"""Joins that check sizes before broadcasting and avoid per-key Cartesian products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from roadpulse.functions.measures import max_of, alias_expressions
from roadpulse.functions.road import bucket
from roadpulse.operators.ordered import with_running_aggregates
from roadpulse.storage.scratch import materialize

MAX_BROADCAST_BYTES_SETTING = "spark.roadpulse.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 24 << 20

# Maximum number of intervals a row is compared with at each level of a broadcast as-of join.
_FAN_OUT = 32

# With three bits per key, this many keys per 64-bit word gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4
_WORD_ROW_BYTES = 24


def join_by_size(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Measure `right` and use a broadcast join if it is small enough, otherwise `sort_merge_join`.

    Spark's own size estimate is not used because it ignores the rows added by `explode`.
    """
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys), how)
    return sort_merge_join(left, right, keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df`, including string and array contents, fits the broadcast size limit."""
    return (
        df.select(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    ) <= _max_broadcast_bytes(df)


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a sort-merge join that is always eligible for AQE skew join optimization.

    AQE splits skewed partitions only if no upstream or downstream operator shares the join's
    partitioning. Adding a hash of the first key as a private join key guarantees that.
    """
    # Cast to string before hashing, so the two sides can use integer keys of different widths.
    key_hash = f"hash(string({keys[0]})) AS _key_hash"
    hashed_left, hashed_right = (df.selectExpr("*", key_hash) for df in (left, right))
    return hashed_left.join(hashed_right.hint("merge"), [*keys, "_key_hash"], how).drop(
        "_key_hash"
    )


def with_bloom_filter_flag(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true for all rows whose `keys` are in `build_df` and a few false positives.

    `df` is never shuffled. The Bloom filter is capped at the broadcast size limit, so a very large
    key set only raises the false positive rate. `build_df` is read twice. The keys must have the
    same types in both DataFrames, and matching is null-safe.
    """
    max_words = _max_broadcast_bytes(build_df) // _WORD_ROW_BYTES
    num_words = max(min(build_df.count() // _KEYS_PER_WORD, max_words), 1)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {num_words} AS _word"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = materialize(
        build_df.groupBy(F.expr(word_index)).agg(
            *alias_expressions(_set=f"bit_or({bit_mask})")
        ),
        "bloom",
    )
    return (
        df.selectExpr("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
        .selectExpr(*df.columns, f"(({bit_mask}) & ~nvl(_set, 0L)) = 0 AS {flag_col}")
    )


def join_spans(
    df: DataFrame, spans: DataFrame, keys: Sequence[str], bucket_s: int
) -> DataFrame:
    """Range join `df` to `spans` on `keys` and `span_start <= time <= span_end`.

    Each row is compared only with spans that overlap its bucket of `bucket_s` seconds, so the cost
    is linear as long as few spans of the same key overlap.
    """
    span_buckets = (
        f"sequence({bucket('span_start', bucket_s)}, {bucket('span_end', bucket_s)})"
    )
    bucketed_spans = spans.selectExpr("*", f"explode({span_buckets}) AS _bucket")
    bucketed_rows = df.selectExpr("*", f"{bucket('time', bucket_s)} AS _bucket")
    return (
        join_by_size(bucketed_rows, bucketed_spans, [*keys, "_bucket"])
        .filter("time BETWEEN span_start AND span_end")
        .drop("_bucket", "span_start", "span_end")
    )


def join_as_of(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, tie_break: str
) -> DataFrame:
    """Join each row to the version of its key that was in effect at the time in column `at`.

    The match is the version with the latest `valid_from <= at`, with ties resolved by the greatest
    `tie_break`. Its other columns are added unchanged, including nulls, and are null if no version
    matches. Rows are never dropped or duplicated.

    A small history is broadcast as intervals, which avoids shuffling `df`. A large one is unioned
    with `df`, sorted and forward-filled.
    """
    payload_cols = [
        name
        for name in versions.columns
        if name not in (*keys, "valid_from", tie_break)
    ]
    version_expr = f"max_by(struct(valid_from, {', '.join(payload_cols)}), {tie_break})"
    history = (
        versions.dropna(subset=list(keys))
        .groupBy(*keys, "valid_from")
        .agg(*alias_expressions(_held=version_expr))
    )
    key_sizes = versions.groupBy(*keys).agg(
        F.sum(_estimate_row_bytes(versions)).alias("bytes"), F.count("*").alias("rows")
    )
    total_bytes, max_versions = key_sizes.selectExpr(
        "nvl(sum(bytes), 0)", "nvl(max(rows), 0)"
    ).first()
    if total_bytes <= _max_broadcast_bytes(versions):
        joined = _look_up_intervals(df, history, keys, at, max_versions)
    else:
        joined = _forward_fill_versions(df, history, keys, at)
    return joined.selectExpr(
        *df.columns, *(f"_held.{name} AS {name}" for name in payload_cols)
    )


def _look_up_intervals(
    df: DataFrame, history: DataFrame, keys: Sequence[str], at: str, max_versions: int
) -> DataFrame:
    """Find each row's validity interval using broadcast joins.

    `max_versions` is an upper bound on the versions per key. Short histories need a single join.
    Longer ones use a multi-level search: first every 32nd version, then the 32 versions starting
    at the match, with more levels as needed.
    """
    strides = [1]
    while strides[-1] * _FAN_OUT < max_versions:
        strides.append(strides[-1] * _FAN_OUT)
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY valid_from)"
    ranked = history.selectExpr("*", f"row_number() {over_clause} - 1 AS _rank")
    join_conditions = [f"{key} = _{key}" for key in keys] + [
        "_found = _found_before",
        f"_held.valid_from <= {at} AND (_until IS NULL OR {at} < _until)",
    ]
    joined = df.selectExpr("*", "0 AS _rank")
    for stride in reversed(strides):
        intervals = ranked.filter(f"_rank % {stride} = 0").selectExpr(
            *(f"{key} AS _{key}" for key in keys),
            "_held",
            "_rank",
            f"_rank - _rank % {stride * _FAN_OUT} AS _found_before",
            f"lead(valid_from) {over_clause} AS _until",
        )
        joined = joined.selectExpr(*df.columns, "_rank AS _found").join(
            F.broadcast(intervals), F.expr(" AND ".join(join_conditions)), "left"
        )
    return joined


def _forward_fill_versions(
    df: DataFrame, history: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    changes = history.selectExpr(
        *keys, "valid_from AS _at", "false AS _asks", "_held AS _change"
    )
    timeline = df.selectExpr("*", f"{at} AS _at", "true AS _asks").unionByName(
        changes, allowMissingColumns=True
    )
    filled = with_running_aggregates(
        timeline, keys, ["_at", "_asks"], {"_held": max_of("_change")}
    )
    return filled.filter("_asks")


def _estimate_row_bytes(df: DataFrame) -> Column:
    return _estimate_value_bytes(F.struct("*"), df.schema)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark memory: eight bytes plus any variable-length contents."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_value_bytes(F.map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        total_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
        return F.coalesce(total_bytes, slot_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    return slot_bytes


def _max_broadcast_bytes(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    return int(conf.get(MAX_BROADCAST_BYTES_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)))
