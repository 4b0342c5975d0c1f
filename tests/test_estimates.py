"""Tests that compare sketch estimates and samples against exact results."""

import math
from collections import Counter

import pytest

from roadpulse.analytics import sketches
from roadpulse.analytics.speeding import sample_fines
from roadpulse.plans import flow, radar, zone
from roadpulse.plans.definitions import with_report_ctes
from tests.support import create_df, report, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, query, key_length):
    """Run a DuckDB query and map each row's first `key_length` values to its remaining values."""
    rows = (
        tuple(row.values())
        for row in run_sql(data_dir, with_report_ctes(query)).to_pylist()
    )
    return {row[:key_length]: row[key_length:] for row in rows}


class TestDistinctVehicles:
    def test_estimates_are_within_tolerance_at_every_rollup_level(
        self, spark, data_dir
    ):
        expected = query_exact_results(
            data_dir,
            """SELECT xway, floor(time / 3600)::BIGINT AS hour_no, count(*), count(DISTINCT vid),
                      count(DISTINCT vid) FILTER (spd > 90)
               FROM reports GROUP BY ROLLUP (xway, hour_no)""",
            key_length=2,
        )
        estimates = collect_sorted_rows(flow.approx_distinct_vehicles(spark, data_dir))
        assert Counter(row[:2] for row in estimates) == Counter(expected.keys())
        for xway, hour_no, report_count, *distinct_counts in estimates:
            assert report_count == expected[xway, hour_no][0]
            assert distinct_counts == pytest.approx(
                expected[xway, hour_no][1:], rel=0.05
            )

    def test_merges_sketches_of_overlapping_loads(self, spark):
        def build_sketches(start, end):
            columns = (
                "id AS vid",
                "0 AS xway",
                "0 AS time",
                "int(id % 2) * 100 AS spd",
            )
            return sketches.build_hourly_vehicle_sketches(
                spark.range(start, end).selectExpr(*columns)
            )

        def estimate_grand_totals(hourly_sketches):
            totals = sketches.estimate_distinct_vehicles(hourly_sketches).filter(
                "xway IS NULL"
            )
            return collect_sorted_rows(totals, "vehicles", "speeders")[0]

        merged_totals = estimate_grand_totals(
            build_sketches(0, 70_000).union(build_sketches(30_000, 100_000))
        )
        assert merged_totals == estimate_grand_totals(build_sketches(0, 100_000))
        assert merged_totals == pytest.approx((100_000, 50_000), rel=0.03)


def test_crossing_speed_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    query = (
        "SELECT xway, dir, list(true_spd ORDER BY true_spd) FROM crossings GROUP BY ALL"
    )
    expected = query_exact_results(data_dir, query, key_length=2)
    estimates = collect_sorted_rows(
        zone.approx_crossing_speed_percentiles(spark, data_dir)
    )
    assert [row[:2] for row in estimates] == sorted(expected)
    for xway, direction, n, *quantiles in estimates:
        (speeds,) = expected[xway, direction]
        assert n == len(speeds)
        for q, speed in zip((0.5, 0.85, 0.95), quantiles, strict=True):
            min_rank = max(1, math.floor((q - 0.01) * n))
            max_rank = min(n, math.ceil((q + 0.01) * n) + 1)
            assert speeds[min_rank - 1] <= speed <= speeds[max_rank - 1]


class TestHeavySpeeders:
    @staticmethod
    def check(rows, exact_counts):
        total_fines = sum(exact_counts.values())
        estimated_counts = {vid: fines for vid, fines, _ in rows}
        assert all(total == total_fines for *_, total in rows)
        assert estimated_counts.keys() >= {
            vid for vid, n in exact_counts.items() if n >= 0.002 * total_fines
        }
        for vid, fines in estimated_counts.items():
            assert exact_counts[vid] >= 0.001 * total_fines
            assert abs(fines - exact_counts[vid]) <= 0.001 * total_fines

    def test_estimates_are_within_error_bounds(self, spark, data_dir):
        expected = query_exact_results(
            data_dir, "SELECT vid, count(*) FROM speeding GROUP BY vid", key_length=1
        )
        rows = collect_sorted_rows(radar.approx_heavy_speeders(spark, data_dir))
        self.check(rows, {vid: n for (vid,), (n,) in expected.items()})

    def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(self, spark):
        vid_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 999 IN (1, 2) THEN -2"
        vid_expr += " WHEN id % 1002 = 4 THEN -3 ELSE id END AS vid"
        reports = spark.range(200_000, numPartitions=6).selectExpr(
            vid_expr, "99 AS spd"
        )
        rows = collect_sorted_rows(sketches.find_frequent_speeders(reports))
        self.check(rows, dict(collect_sorted_rows(reports.groupBy("vid").count())))
        assert [row[0] for row in rows] == [-2, -1]


class TestFineSample:
    def test_samples_up_to_twenty_distinct_fines_per_group(self, spark, data_dir):
        query = """SELECT xway, floor(time / 86400)::BIGINT, list(DISTINCT report_id)
                   FROM speeding GROUP BY ALL"""
        groups = query_exact_results(data_dir, query, key_length=2)
        sample = collect_sorted_rows(radar.fine_audit_sample(spark, data_dir))
        assert [row[:4] for row in sample] == [
            (*key, draw_no, len(ids))
            for key, (ids,) in sorted(groups.items())
            for draw_no in range(1, min(20, len(ids)) + 1)
        ]
        assert all(row[4] in groups[row[:2]][0] for row in sample)
        assert len({row[4] for row in sample}) == len(sample)

    def test_is_unbiased_and_ignores_row_order_and_duplicates(self, spark):
        fines = [report(time, spd=99, report_id=time) for time in range(4_000)]
        sample = collect_sorted_rows(
            sample_fines(create_df(spark, fines), size=400), "time"
        )
        reversed_with_duplicates = create_df(spark, fines[::-1] + fines[:500] * 5)
        assert (
            collect_sorted_rows(
                sample_fines(reversed_with_duplicates, size=400), "time"
            )
            == sample
        )
        assert sum(time for (time,) in sample) / 400 == pytest.approx(2_000, abs=200)
