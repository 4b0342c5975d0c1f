"""Aggregations over many overlapping time periods, at linear cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadpulse.functions.measures import (
    Measures,
    merge_partial_measures,
    alias_expressions,
)
from roadpulse.functions.road import bucket
from roadpulse.operators.joins import join_by_size, sort_merge_join
from roadpulse.rules import DAY_S


def aggregate_periods(
    periods: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    length_s: int,
    measures: Measures,
    per: Sequence[str],
) -> DataFrame:
    """Aggregate the events that match each period on `keys` and `start <= time < start + length_s`.

    Returns one row per distinct value of the `per` columns in `periods`, with `measures` aggregated
    over all its periods, or null if there are no events. `periods` is read twice.

    To avoid a range join, time is split into blocks of `length_s`. Each period is then a suffix of
    one block plus a prefix of the next, and both come from running aggregates. Events are
    pre-aggregated per second, so a block has at most `length_s` rows regardless of key skew.
    """
    value_exprs = [f"{value} AS {name}" for name, (_, value) in measures.items()]
    boundaries = periods.selectExpr(
        *keys,
        f"stack(2, bigint(start), true, bigint(start) + {length_s}, false) AS (time, _opens)",
    )
    per_second = (
        events.selectExpr(*keys, "time", *value_exprs)
        .unionByName(boundaries, allowMissingColumns=True)
        .groupBy(*keys, "time")
        .agg(
            *merge_partial_measures(measures),
            *alias_expressions(_opens="bool_or(_opens)", _closes="bool_or(NOT _opens)"),
        )
    )

    def build_running_aggregates(direction: str, frame_end: str) -> str:
        window = (
            f"PARTITION BY {', '.join(keys)}, _block ORDER BY time {direction}"
            f" ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        )
        return ", ".join(
            f"{agg_func}({name}) OVER ({window}) AS {name}"
            for name, (agg_func, _) in measures.items()
        )

    partial_aggregates = (
        per_second.selectExpr("*", f"{bucket('time', length_s)} AS _block")
        .selectExpr(
            f"struct(_opens AS wanted, time AS start, {build_running_aggregates('DESC', 'CURRENT ROW')}) AS _tail",
            f"struct(_closes AS wanted, time - {length_s} AS start,"
            f" {build_running_aggregates('ASC', '1 PRECEDING')}) AS _head",
            *keys,
        )
        .filter("_tail.wanted OR _head.wanted")
        .selectExpr(*keys, "inline(array(_tail, _head))")
        .filter("wanted")
        .drop("wanted")
    )
    joined = sort_merge_join(periods, partial_aggregates, [*keys, "start"], "left")
    return joined.groupBy(*per).agg(*merge_partial_measures(measures))


def prefilter_events(
    periods: DataFrame, events: DataFrame, keys: Sequence[str], length_s: int
) -> DataFrame:
    """Keep only events in blocks that overlap a period, reducing the input to `aggregate_periods`."""
    first_block = bucket("start", length_s)
    period_blocks = periods.selectExpr(
        *keys, f"explode(array({first_block}, {first_block} + 1)) AS _block"
    )
    bucketed_events = events.selectExpr("*", f"{bucket('time', length_s)} AS _block")
    return join_by_size(
        bucketed_events, period_blocks.distinct(), [*keys, "_block"], "left_semi"
    ).drop("_block")


def count_overlapping_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count concurrent spans per key, treating `span_start` and `span_end` as inclusive.

    Returns one row per key and span start `time`, with the number of spans `starting` and `open` at
    that time. Spans are split at midnight and their endpoints are aggregated per second, so each
    window partition covers at most one day of seconds for a key.
    """
    days = f"sequence({bucket('span_start', DAY_S)}, {bucket('span_end', DAY_S)})"
    day_start = f"_day * {DAY_S}"
    deltas = spans.selectExpr("*", f"explode({days}) AS _day").selectExpr(
        *keys,
        "_day",
        f"""stack(2, greatest(span_start, {day_start}), 1, span_start >= {day_start},
                     least(span_end + 1L, {day_start} + {DAY_S}), -1, false)
            AS (time, step, starts)""",
    )
    running_window = (
        f"PARTITION BY {', '.join(keys)}, _day ORDER BY time ROWS UNBOUNDED PRECEDING"
    )
    return (
        deltas.groupBy(*keys, "_day", "time")
        .agg(*alias_expressions(step="sum(step)", starting="count_if(starts)"))
        .selectExpr(
            *keys, "time", "starting", f"sum(step) OVER ({running_window}) AS open"
        )
        .filter("starting > 0")
    )
