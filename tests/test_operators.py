"""Test the operators against brute-force reference implementations."""

import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from roadpulse.functions.measures import (
    count_rows,
    max_of,
    min_of,
    alias_expressions,
    sum_of,
)
from roadpulse.operators.forest import find_roots
from roadpulse.operators.joins import join_as_of, join_spans, with_bloom_filter_flag
from roadpulse.operators.ordered import (
    values_at_ranks,
    with_predecessor,
    with_lags,
    with_running_aggregates,
)
from roadpulse.operators.periods import (
    prefilter_events,
    count_overlapping_spans,
    aggregate_periods,
)
from roadpulse.operators.regions import summarize_regions
from roadpulse.operators.sessions import merge_sessions, sessionize
from roadpulse.operators.summaries import (
    compute_exact_percentiles,
    count_above_thresholds,
    with_subtotals,
)
from tests.support import INT_MAX, INT_MIN, create_df, collect_sorted_rows

EVENTS_SCHEMA = "key INT, time INT, value INT"


def generate_skewed_events(count=300, span=200, seed=0):
    """Return sorted `(key, time, value)` rows with ties, singleton keys and over 50% in key 0."""
    rng = random.Random(seed)
    keys = [rng.choice((0, 0, 0, 1, rng.randrange(40))) for _ in range(count)]
    return sorted((key, rng.randrange(-span, span), rng.randrange(9)) for key in keys)


def group_by_key(rows):
    return [
        list(group)
        for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0])
    ]


class TestSessions:
    MEASURES = {"n": count_rows(), "top": max_of("value")}

    @staticmethod
    def brute_force(events, gap):
        sessions = []
        for key, time, value in sorted(events):
            if sessions and sessions[-1][0] == key and time - sessions[-1][2] <= gap:
                _, start_time, _, count, max_value = sessions.pop()
                sessions.append(
                    (key, start_time, time, count + 1, max(max_value, value))
                )
            else:
                sessions.append((key, time, time, 1, value))
        return sessions

    @given(seed=st.integers(0, 1000), gap=st.integers(1, 12))
    def test_sessionize_matches_brute_force(self, spark, seed, gap):
        events = generate_skewed_events(seed=seed)
        sessions_df = sessionize(
            create_df(spark, events, EVENTS_SCHEMA), ["key"], gap, self.MEASURES
        )
        assert collect_sorted_rows(sessions_df) == self.brute_force(events, gap)

    def test_merged_partial_sessions_match_full_sessionization(self, spark):
        events = generate_skewed_events()
        split_dfs = (
            create_df(spark, events[offset::2], EVENTS_SCHEMA) for offset in (0, 1)
        )
        even_df, odd_df = (
            sessionize(df, ["key"], 5, self.MEASURES) for df in split_dfs
        )
        merged_df = merge_sessions(odd_df.union(even_df), ["key"], 5, self.MEASURES)
        assert collect_sorted_rows(merged_df) == self.brute_force(events, 5)


class TestOrderedGroups:
    @pytest.mark.usefixtures("either_size")
    def test_values_at_ranks_with_many_ties(self, spark):
        df = spark.range(60_000).selectExpr(
            "if(id % 3 = 0, 0, hash(id)) / 7 AS value", "id"
        )
        ranks = [1, 2, 15_000, 30_000, 30_000, 45_001, 60_000]
        expected = collect_sorted_rows(df)
        actual = values_at_ranks(df, ["value", "id"], ranks)
        assert actual == [expected[rank - 1] for rank in ranks]

    @pytest.mark.parametrize("bucket_s", [1, 7, 1000])
    def test_finds_predecessors_across_populated_and_empty_buckets(
        self, spark, bucket_s
    ):
        events = generate_skewed_events() + [(0, 0, 0)] * 5
        result_df = with_predecessor(
            create_df(spark, events, EVENTS_SCHEMA), ["key"], "value", bucket_s
        )
        expected = [
            (*row, *(group[i - 1][1:] if i else (None, None)))
            for group in group_by_key(events)
            for i, row in enumerate(group)
        ]
        actual = collect_sorted_rows(result_df, "key", "time", "value", "previous.*")
        assert sorted(actual, key=str) == sorted(expected, key=str)

    @pytest.mark.parametrize(
        ("bucket_s", "reach_s"), [(1, 0), (1, 1), (7, 3), (7, 7), (1000, 2)]
    )
    def test_finds_predecessors_within_lookback_window(self, spark, bucket_s, reach_s):
        events = generate_skewed_events() + [(0, 0, 0)] * 5
        events += [
            (0, time, 0) for time in (INT_MIN, INT_MIN + 1, INT_MAX - 1, INT_MAX)
        ]
        df = create_df(spark, events, EVENTS_SCHEMA)
        result_df = with_predecessor(df, ["key"], "value", bucket_s, reach_s=reach_s)
        expected = [
            (
                *row,
                *(prev[1:] if prev and row[1] - prev[1] <= reach_s else (None, None)),
            )
            for group in group_by_key(events)
            for prev, row in itertools.pairwise([None, *group])
        ]
        actual = collect_sorted_rows(result_df, "key", "time", "value", "previous.*")
        assert sorted(actual, key=str) == sorted(expected, key=str)

    @pytest.mark.usefixtures("either_size")
    @pytest.mark.parametrize("count", [12, 300])
    def test_lags_match_brute_force(self, spark, count):
        events = generate_skewed_events(count) + [(0, 0, 0)] * (count // 3)
        lags = {"one": ("value", 1), "three": ("time", 3)}
        result_df = with_lags(
            create_df(spark, events, EVENTS_SCHEMA), ["key"], ["time", "value"], lags
        )
        expected = [
            (
                *row,
                group[i - 1][2] if i >= 1 else None,
                group[i - 3][1] if i >= 3 else None,
            )
            for group in group_by_key(events)
            for i, row in enumerate(group)
        ]
        assert sorted(collect_sorted_rows(result_df), key=str) == sorted(
            expected, key=str
        )

    @pytest.mark.usefixtures("either_size")
    def test_running_aggregates_match_brute_force(self, spark):
        events = generate_skewed_events() + [(0, 0, 1)] * 100
        measures = {"place": count_rows(), "so_far": sum_of("value")}
        result_df = with_running_aggregates(
            create_df(spark, events, EVENTS_SCHEMA),
            ["key"],
            ["time", "value"],
            measures,
        )
        assert collect_sorted_rows(result_df) == [
            (*row, i + 1, sum(value for *_, value in group[: i + 1]))
            for group in group_by_key(events)
            for i, row in enumerate(group)
        ]

    @pytest.mark.parametrize(
        "time", ["id", "0"], ids=["distinct rows", "identical rows"]
    )
    def test_skewed_group_is_split_across_partitions(self, spark, time):
        df = spark.range(240_000, numPartitions=16).selectExpr(
            "1 AS key", f"{time} AS time"
        )
        result_df = with_running_aggregates(
            df, ["key"], ["time"], {"place": count_rows()}
        )
        partition_counts_df = result_df.groupBy(
            *alias_expressions(task="spark_partition_id()")
        ).agg(*alias_expressions(n="count(place)"))
        assert (
            max(count for _, count in collect_sorted_rows(partition_counts_df))
            <= 60_000
        )


@pytest.mark.usefixtures("either_size")
class TestJoins:
    @pytest.mark.parametrize(
        ("count", "span"), [(60, 15), (4_000, 2_000)], ids=["short", "long"]
    )
    def test_as_of_join_matches_brute_force(self, spark, count, span):
        events = generate_skewed_events(span=span + 5)
        versions = [
            (key, time, serial, value or None)
            for serial, (key, time, value) in enumerate(
                generate_skewed_events(count, span, seed=1)
            )
        ]
        history_df = create_df(
            spark, versions * 2, "key INT, valid_from INT, serial INT, held INT"
        )
        joined_df = join_as_of(
            create_df(spark, events, EVENTS_SCHEMA),
            history_df,
            ["key"],
            "time",
            "serial",
        )
        assert collect_sorted_rows(joined_df) == [
            (
                k,
                t,
                v,
                max((x for x in versions if x[0] == k and x[1] <= t), default=[None])[
                    -1
                ],
            )
            for k, t, v in events
        ]

    def test_range_join_matches_brute_force(self, spark):
        events = generate_skewed_events()
        spans = [
            (k, t, t + 5 * v, i)
            for i, (k, t, v) in enumerate(generate_skewed_events(40, seed=1))
        ]
        spans_df = create_df(
            spark, spans, "key INT, span_start INT, span_end INT, span INT"
        )
        assert collect_sorted_rows(
            join_spans(create_df(spark, events, EVENTS_SCHEMA), spans_df, ["key"], 7)
        ) == sorted(
            (key, time, value, span)
            for key, time, value in events
            for span_key, start, end, span in spans
            if key == span_key and start <= time <= end
        )

    @pytest.mark.parametrize(
        ("max_bytes", "most_marked"), [(0, 20_000), (1 << 20, 1_400)]
    )
    def test_bloom_filter_has_no_false_negatives(
        self, spark, configure, max_bytes, most_marked
    ):
        configure("spark.roadpulse.maxBroadcastBytes", max_bytes)
        df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
        actual = collect_sorted_rows(
            with_bloom_filter_flag(df, df.filter("id % 20 = 0"), ["key"], "maybe")
        )
        assert [row_id for row_id, _, _ in actual] == list(range(20_000))
        assert all(might_match for _, _, might_match in actual[::20])
        assert sum(might_match for _, _, might_match in actual) <= most_marked
        assert (
            with_bloom_filter_flag(df, df.limit(0), ["key"], "maybe")
            .filter("maybe")
            .isEmpty()
        )


class TestPeriods:
    @given(seed=st.integers(0, 1000), length=st.integers(1, 60))
    def test_aggregates_match_brute_force(self, spark, seed, length):
        events = generate_skewed_events(seed=seed)
        periods = [
            (i, k, t)
            for i, (k, t, _) in enumerate(generate_skewed_events(80, seed=seed + 1))
        ]
        periods_df = create_df(
            spark, [*periods, (-1, None, 0)], "id INT, key INT, start INT"
        )
        events_df = prefilter_events(
            periods_df, create_df(spark, events, EVENTS_SCHEMA), ["key"], length
        )
        measures = {"sum": sum_of("value"), "low": min_of("value")}
        values_by_period = {
            period_id: [
                v for k, t, v in events if k == key and start <= t < start + length
            ]
            for period_id, key, start in [(-1, None, 0), *periods]
        }
        assert collect_sorted_rows(
            aggregate_periods(periods_df, events_df, ["key"], length, measures, ["id"])
        ) == [
            (period_id, sum(values), min(values)) if values else (period_id, None, None)
            for period_id, values in values_by_period.items()
        ]

    def test_counts_overlaps_across_day_boundaries(self, spark):
        spans = [
            (k, t * 1_800, (t + 20 * v) * 1_800 - v % 2)
            for k, t, v in generate_skewed_events()
        ]
        spans_df = create_df(spark, spans, "key INT, span_start INT, span_end INT")
        assert collect_sorted_rows(count_overlapping_spans(spans_df, ["key"])) == [
            (
                key,
                time,
                sum(k == key and start == time for k, start, _ in spans),
                sum(k == key and start <= time <= end for k, start, end in spans),
            )
            for key, time in sorted({span[:2] for span in spans})
        ]


class TestSummaries:
    def test_percentiles_use_nearest_rank(self, spark):
        events = generate_skewed_events()
        df = create_df(spark, [*events, (0, None, 0), (99, None, 0)], EVENTS_SCHEMA)
        result_df = compute_exact_percentiles(
            df, ["key"], "time", {"p50": 50, "p85": 85}, {}
        )
        expected = [
            (group[0][0], *(group[-(-p * len(group) // 100) - 1][1] for p in (50, 85)))
            for group in group_by_key(events)
        ]
        assert collect_sorted_rows(result_df) == [*expected, (99, None, None)]

    def test_threshold_counts(self, spark):
        df = create_df(
            spark, [(1, 0, 5), (1, 0, 6), (2, 0, 6), (3, 0, 0)], EVENTS_SCHEMA
        )
        counts_df = count_above_thresholds(df, "key", "value", [0, 5, 6])
        assert collect_sorted_rows(counts_df) == [
            (0, 4, 3, 2),
            (5, 4, 2, 2),
            (6, 4, 0, 0),
        ]

    def test_subtotals_always_include_grand_total(self, spark):
        df = create_df(spark, [(1, 2, 3)], EVENTS_SCHEMA)
        agg_exprs = alias_expressions(n="count(value)")
        expected = [(None, None, 1), (1, None, 1), (1, 2, 1)]
        assert (
            collect_sorted_rows(with_subtotals(df, ["key", "time"], agg_exprs))
            == expected
        )
        assert collect_sorted_rows(
            with_subtotals(df.limit(0), ["key", "time"], agg_exprs)
        ) == [(None, None, 0)]


class TestForest:
    NODES = "node BIGINT, parent BIGINT, place INT"

    @pytest.mark.parametrize("helpful_order", [True, False])
    def test_finds_roots_of_deep_and_wide_trees(self, spark, helpful_order):
        rng, base_id = random.Random(0), 2**62
        parents = [None, *range(39), None, *[40] * 30, None]
        parents += [rng.randrange(i) for i in range(len(parents), 120)]
        expected = []
        for node, parent in enumerate(parents):
            _, root, depth = (
                (0, base_id + node, -1) if parent is None else expected[parent]
            )
            expected.append((base_id + node, root, depth + 1))
        nodes = [
            (
                base_id + i,
                None if p is None else base_id + p,
                i if helpful_order else rng.randrange(999),
            )
            for i, p in enumerate(parents)
        ]
        roots_df = find_roots(create_df(spark, nodes, self.NODES), ["place"])
        assert collect_sorted_rows(roots_df, "node", "root", "depth") == expected

    def test_raises_on_cycle(self, spark):
        with pytest.raises(PySparkException, match="cycle"):
            find_roots(create_df(spark, [(1, 2, 0), (2, 1, 0)], self.NODES), ["place"])

    @pytest.fixture(autouse=True)
    def small_batches(self, configure, monkeypatch):
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
        monkeypatch.setattr("roadpulse.operators.forest._CHUNK_ROWS", 10)


class TestRegions:
    @staticmethod
    def brute_force(cells):
        unvisited = set(cells)
        while unvisited:
            region = [min(unvisited)]
            unvisited.remove(region[0])
            for key, x, y in region:
                neighbors = unvisited & {
                    (key, x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
                }
                unvisited -= neighbors
                region += neighbors
            yield region[0][0], region[0][1:], len(region)

    @pytest.mark.parametrize("tile_size", [1, 4, 256])
    def test_regions_match_flood_fill(self, spark, tile_size):
        grid = list(itertools.product((0, 1), range(-10, 10), range(-10, 10)))
        cells = random.Random(tile_size).sample(grid, 300)
        cells_with_ids = [(*cell, cell_id) for cell_id, cell in enumerate(cells, 2**62)]
        cells_df = create_df(
            spark, cells_with_ids, "key INT, x BIGINT, y BIGINT, cell_id BIGINT"
        )
        measures = {"first": min_of("struct(x, y)"), "cells": count_rows()}
        regions_df = summarize_regions(cells_df, ["key"], measures, tile_size)
        assert collect_sorted_rows(regions_df) == sorted(self.brute_force(cells))
