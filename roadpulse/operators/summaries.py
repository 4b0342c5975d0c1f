"""Exact percentiles, threshold counts and subtotals, all from pre-aggregated rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from roadpulse.functions.measures import (
    Measures,
    aggregate_measures,
    merge_partial_measures,
    alias_expressions,
)


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    measures: Measures,
) -> DataFrame:
    """Compute `measures` and nearest-rank `percentiles` (rank `ceil(percent * n / 100)`) per key.

    Null values are not ranked. Only a histogram is shuffled and sorted, so this suits
    low-cardinality columns, such as speeds and durations, in groups of any size.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        *alias_expressions(_n=f"count({value_col})"), *aggregate_measures(measures)
    )
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(_n) OVER ({window_prefix} CURRENT ROW) AS _up_to",
        f"sum(_n) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS _all",
    )
    percentile_exprs = {
        name: f"min({value_col}) FILTER (WHERE _up_to * 100 >= {percent} * _all)"
        for name, percent in percentiles.items()
    }
    return cumulative.groupBy(*keys).agg(
        *merge_partial_measures(measures), *alias_expressions(**percentile_exprs)
    )


def count_above_thresholds(
    df: DataFrame, key: str, value_col: str, thresholds: Sequence[int]
) -> DataFrame:
    """Return `all_rows`, `rows_above` and `keys_above` for each `threshold`, even on empty input."""
    thresholds_by_name = {
        f"above_{i}": threshold for i, threshold in enumerate(thresholds)
    }
    count_exprs = {
        name: f"count_if({value_col} > {threshold})"
        for name, threshold in thresholds_by_name.items()
    }
    result_structs = ", ".join(
        f"struct({threshold} AS threshold, nvl(sum(n), 0) AS all_rows,"
        f" nvl(sum({name}), 0) AS rows_above, count_if({name} > 0) AS keys_above)"
        for name, threshold in thresholds_by_name.items()
    )
    per_key = df.groupBy(key).agg(*alias_expressions(n="count(*)", **count_exprs))
    return per_key.selectExpr(f"array({result_structs}) AS results").selectExpr(
        "inline(results)"
    )


def with_subtotals(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Apply `rollup` over non-null keys, returning a grand total even on empty input.

    `aggregates` must ignore null inputs, as `sum` does.
    """
    placeholder_row = df.sparkSession.range(1, numPartitions=1).drop("id")
    padded = df.selectExpr("*", "true AS _real").unionByName(
        placeholder_row, allowMissingColumns=True
    )
    keep_flag = alias_expressions(_wanted=f"bool_or(_real) OR grouping({keys[0]}) = 1")
    return (
        padded.rollup(*keys)
        .agg(*aggregates, *keep_flag)
        .filter("_wanted")
        .drop("_wanted")
    )
