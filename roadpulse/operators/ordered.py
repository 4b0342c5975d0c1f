"""Skew-tolerant window functions over ordered groups.

A standard window sorts each group in a single task, which fails when a default vehicle id or one
huge file accounts for a large share of the rows. `with_predecessor` buckets every group by time.
The other functions count the group sizes first, so calling them triggers a Spark job and `df`
should be cheap to read twice. Groups that fit in a task use a standard window. Skewed groups are
range-partitioned into consecutive slices, and each slice is prefixed with seed rows that carry the
state of the preceding slices. Both paths produce the same result.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roadpulse.functions.measures import Measures, merge_partial_measures, count_rows
from roadpulse.functions.road import bucket, difference
from roadpulse.storage.scratch import materialize

# A group is skewed if its row count exceeds this setting. When unset, a group is skewed if it is
# larger than an average shuffle partition and large enough to justify the extra stages.
MAX_GROUP_ROWS_SETTING = "spark.roadpulse.maxGroupRows"
_MIN_SKEWED_ROWS = 200_000

# Caps the number of skewed keys. Any group beyond the cap has under 1/20,000 of the rows, so it is
# no larger than a typical shuffle partition and uses the standard window.
_MAX_SKEWED_GROUPS = 20_000

# The rank error of a percentile sketch is at most the row count divided by this value.
_SKETCH_ACCURACY = 10_000


def with_predecessor(
    df: DataFrame,
    keys: Sequence[str],
    tie_break: str,
    bucket_s: int,
    *,
    reach_s: int | None = None,
) -> DataFrame:
    """Add a `previous` struct: the preceding row in the group by `time` and `tie_break`, or null.

    Rows are sorted within buckets of `bucket_s` seconds, and only each bucket's first and last rows
    enter the cross-bucket window. This needs one scan and no count, regardless of key skew.

    `reach_s` limits the lookback in seconds and must not exceed `bucket_s`. When it is set, only one
    shuffle is needed, and the result stays partitioned by `keys` and the added `bucket` column.
    """
    if reach_s is not None:
        return _with_bounded_predecessor(df, keys, tie_break, bucket_s, reach_s)
    row_struct = (
        f"struct({', '.join(name for name in df.columns if name not in keys)}) AS _row"
    )
    bucket_window = _window_spec_sql(
        [*keys, "_bucket"], ["_row.time", f"_row.{tie_break}"]
    )
    lagged = (
        df.selectExpr(*keys, f"{bucket('time', bucket_s)} AS _bucket", row_struct)
        .repartition(*keys, "_bucket")
        .selectExpr(
            "*",
            f"lag(_row) OVER ({bucket_window}) AS _before",
            f"lead(_bucket) OVER ({bucket_window}) IS NULL AS _is_last",
        )
    )
    cross_bucket_window = _window_spec_sql(keys, ["_bucket", "_is_last"])
    first_rows = (
        lagged.filter("_before IS NULL OR _is_last")
        .selectExpr("*", f"lag(_row) OVER ({cross_bucket_window}) AS previous")
        .filter("_before IS NULL")
    )
    remaining_rows = lagged.filter("_before IS NOT NULL").selectExpr(
        "*", "_before AS previous"
    )
    return first_rows.union(remaining_rows).select(*keys, "_row.*", "previous")


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lags: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add lagged columns within each group; `lags` maps each output name to `(column, offset)`.

    Groups are sorted ascending by `order`. Tied rows must have equal values in the lagged columns.
    """
    max_offset = max(offset for _, offset in lags.values())

    def build_window_exprs(window: str) -> list[str]:
        return [
            f"lag({column}, {offset}) OVER ({window}) AS {name}"
            for name, (column, offset) in lags.items()
        ]

    def get_preceding_rows(slices: DataFrame) -> DataFrame:
        descending_window = _window_spec_sql(
            [*keys, "_slice"], [f"{column} DESC" for column in order]
        )
        cross_slice_window = _window_spec_sql(keys, ["_slice", "_from_end DESC"])
        return (
            slices.selectExpr(
                "*", f"row_number() OVER ({descending_window}) AS _from_end"
            )
            .filter(f"_from_end <= {max_offset}")
            .selectExpr(
                "_from_end",
                f"lead(_slice) OVER ({cross_slice_window}) AS _next_slice",
                f"collect_list(struct({', '.join(df.columns)}))"
                f" OVER ({cross_slice_window} ROWS {max_offset - 1} PRECEDING) AS _tail",
            )
            .filter("_from_end = 1 AND _next_slice IS NOT NULL")
            .selectExpr("inline(_tail)", "_next_slice AS _slice")
        )

    return _apply_skew_aware_window(
        df, keys, order, build_window_exprs, get_preceding_rows
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add cumulative `measures` per group, ascending by `order` and including the current row.

    If `df` is expensive to compute, pass a cheaper superset as `sized_by` to count group sizes on.
    """
    input_measures = {f"_{name}_input": measure for name, measure in measures.items()}

    def build_window_exprs(window: str) -> list[str]:
        return [
            f"{agg_func}(_{name}_input) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, (agg_func, _) in measures.items()
        ]

    def aggregate_preceding_slices(slices: DataFrame) -> DataFrame:
        preceding_window = f"{_window_spec_sql(keys, ['_slice'])} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        prefix_exprs = [
            f"{agg_func}({name}) OVER ({preceding_window}) AS {name}"
            for name, (agg_func, _) in input_measures.items()
        ]
        slice_totals = slices.groupBy(*keys, "_slice").agg(
            *merge_partial_measures(input_measures)
        )
        return slice_totals.selectExpr(*keys, "_slice", *prefix_exprs)

    input_df = df.selectExpr(
        "*", *(f"{value} AS {name}" for name, (_, value) in input_measures.items())
    )
    return _apply_skew_aware_window(
        input_df, keys, order, build_window_exprs, aggregate_preceding_slices, sized_by
    ).drop(*input_measures)


def values_at_ranks(
    df: DataFrame, order: Sequence[str], ranks: Sequence[int]
) -> list[Row]:
    """Return the `order` columns at a small number of `ranks`, each from 1 to the row count.

    The first column must be numeric and non-null. A percentile sketch with bounded error gives a
    value range for each rank, and only rows within those ranges are ranked. The result is exact.
    """
    if not ranks:
        return []
    value, row_count = F.col(order[0]), df.count()
    rank_margin = 2 * row_count / _SKETCH_ACCURACY + 1
    quantiles = [
        min(max((rank + offset) / row_count, 0.0), 1.0)
        for rank in ranks
        for offset in (-rank_margin, rank_margin)
    ]
    bounds = df.select(F.percentile_approx(value, quantiles, _SKETCH_ACCURACY)).first()[
        0
    ]
    lower_bounds = bounds[::2]
    upper_bounds = bounds[1::2]
    counts_below = df.select(
        *(F.count_if(value < bound) for bound in lower_bounds)
    ).first()
    range_matches = [
        F.when(
            value.between(lower_bounds[i], upper_bounds[i]),
            F.expr(f"struct({i} AS _n, {rank - counts_below[i]}L AS _rank)"),
        )
        for i, rank in enumerate(ranks)
    ]
    candidates = df.select(*order, F.inline(F.array_compact(F.array(*range_matches))))
    ranked = with_running_aggregates(
        candidates, ["_n"], order, {"_place": count_rows()}
    )
    rows_by_index = dict(
        ranked.filter("_place = _rank").select("_n", F.struct(*order)).collect()
    )
    return [rows_by_index[i] for i in range(len(ranks))]


def _with_bounded_predecessor(
    df: DataFrame, keys: Sequence[str], tie_break: str, bucket_s: int, reach_s: int
) -> DataFrame:
    """Add `previous` by replicating each bucket's last `reach_s` seconds into the next bucket."""
    if not 0 <= reach_s <= bucket_s:
        raise ValueError("the reach must lie between zero and the length of a bucket")
    source_bucket = bucket("time", bucket_s)
    overlap_bucket = bucket(f"bigint(time) + {reach_s}", bucket_s)
    row_struct = f"struct({', '.join(name for name in df.columns if name not in keys)})"
    bucket_window = _window_spec_sql([*keys, "bucket"], ["time", tie_break])
    within_lookback = f"{difference('time', '_before.time')} <= {reach_s}"
    buckets = f"if({source_bucket} < {overlap_bucket}, array({source_bucket}, {overlap_bucket}), array({source_bucket}))"
    return (
        df.selectExpr("*", f"explode({buckets}) AS bucket")
        .repartition(*keys, "bucket")
        .selectExpr("*", f"lag({row_struct}) OVER ({bucket_window}) AS _before")
        .filter(f"bucket <=> {source_bucket}")
        .selectExpr(
            *df.columns, "bucket", f"if({within_lookback}, _before, NULL) AS previous"
        )
    )


def _apply_skew_aware_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    build_window_exprs: Callable[[str], list[str]],
    build_seed_rows: Callable[[DataFrame], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the columns from `build_window_exprs`, prefixing each slice with its seed rows."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_keys = _find_skewed_keys(
        df if sized_by is None else sized_by, keys, num_partitions
    )
    if skewed_keys is None:
        return df.selectExpr("*", *build_window_exprs(_window_spec_sql(keys, order)))

    slices = _assign_range_slices(
        df.join(skewed_keys, list(keys), "left_semi"), [*keys, *order], num_partitions
    )
    # Each partition gets one slice of the skewed groups. Other groups are hash-partitioned intact.
    return (
        df.join(skewed_keys, list(keys), "left_anti")
        .selectExpr("*", f"pmod(hash({', '.join(keys)}), {num_partitions}) AS _slice")
        .unionByName(slices)
        .selectExpr("*", "true AS _real")
        .unionByName(
            build_seed_rows(slices).selectExpr("*", "false AS _real"),
            allowMissingColumns=True,
        )
        .repartitionById(num_partitions, "_slice")
        .selectExpr(
            *df.columns,
            "_real",
            *build_window_exprs(_window_spec_sql([*keys, "_slice"], ["_real", *order])),
        )
        .filter("_real")
        .drop("_real")
    )


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame | None:
    """Return the keys of skewed groups with a broadcast hint, or None if there are none."""
    spark = df.sparkSession
    max_group_rows = spark.conf.get(MAX_GROUP_ROWS_SETTING, None)
    group_sizes = (
        df.groupBy(*keys)
        .count()
        .filter(f"count > {int(max_group_rows or _MIN_SKEWED_ROWS)}")
    )
    largest_groups = (
        group_sizes.orderBy(F.desc("count")).limit(_MAX_SKEWED_GROUPS).toArrow()
    )
    if largest_groups.num_rows and max_group_rows is None:
        largest_groups = largest_groups.filter(
            pc.field("count") > df.count() // num_partitions
        )
    return (
        F.broadcast(spark.createDataFrame(largest_groups))
        if largest_groups.num_rows
        else None
    )


def _assign_range_slices(
    df: DataFrame, order: Sequence[str], num_slices: int
) -> DataFrame:
    """Range-partition `df` into slices of roughly equal size, numbered in the `_slice` column.

    The source partition id breaks ties, so even large runs of identical rows are split. Range bounds
    are sampled, so the result is materialized to give every consumer the same boundaries.
    """
    partitioned = (
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(num_slices, *order, "_origin")
        .selectExpr("* EXCEPT (_origin)", "spark_partition_id() AS _slice")
    )
    return materialize(partitioned, "slices")


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
