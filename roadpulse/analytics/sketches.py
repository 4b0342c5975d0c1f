"""Approximate aggregations using fixed-size sketches."""

from pyspark.sql import DataFrame

from roadpulse.detectors.average_speed import get_crossings, zone_sessions
from roadpulse.functions.measures import alias_expressions
from roadpulse.functions.road import bucket, is_speeding
from roadpulse.operators.summaries import with_subtotals
from roadpulse.rules import HOUR_S
from roadpulse.schemas import CARRIAGEWAY_KEYS

# 2^14 registers keep the standard error of a distinct count under 1%.
_LOG2_REGISTERS = 14

# Pre-merge frequent-item sketches in this many groups so no single task merges them all.
_MERGE_GROUPS = 512


def build_hourly_vehicle_sketches(reports: DataFrame) -> DataFrame:
    """Count reports and build HLL sketches of vehicles and speeders per expressway and hour."""
    return reports.groupBy(
        "xway", *alias_expressions(hour_no=bucket("time", HOUR_S))
    ).agg(
        *alias_expressions(
            reports="count(*)",
            vehicles=f"hll_sketch_agg(vid, {_LOG2_REGISTERS})",
            speeders=f"hll_sketch_agg(if({is_speeding()}, vid, NULL), {_LOG2_REGISTERS})",
        )
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and speeders from sketches, per hour, per expressway and overall.

    Multiple sketches for the same hour, such as those from incremental loads, are merged.
    """

    # Union the sketch with itself to make the estimate independent of insertion order.
    def estimate_cardinality(sketch_col: str) -> str:
        merged = f"hll_union_agg({sketch_col}, true)"
        return f"hll_sketch_estimate(hll_union({merged}, {merged}))"

    aggregations = alias_expressions(
        reports="nvl(sum(reports), 0)",
        vehicles=estimate_cardinality("vehicles"),
        speeders=estimate_cardinality("speeders"),
    )
    return with_subtotals(sketches, ["xway", "hour_no"], aggregations)


def estimate_crossing_speed_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate the p50, p85 and p95 of untruncated zone crossing speeds per carriageway."""
    return (
        get_crossings(zone_sessions(reports), truncate=False)
        .groupBy(*CARRIAGEWAY_KEYS)
        .agg(
            *alias_expressions(
                crossings="count(*)",
                q="percentile_approx(avg_spd, array(0.5, 0.85, 0.95))",
            )
        )
        .selectExpr(
            *CARRIAGEWAY_KEYS, "crossings", "q[0] AS p50", "q[1] AS p85", "q[2] AS p95"
        )
    )


def find_frequent_speeders(reports: DataFrame, error: float = 0.001) -> DataFrame:
    """Find vehicle ids with a large share of radar fines using an approximate top-k sketch.

    Ids with a share of at least `2 * error` are always returned, and those below `error` never are.
    A sketch tracking `6 / error` ids overestimates a share by less than `error / 2`.
    """
    max_items_tracked = int(6 / error)
    return (
        reports.filter(is_speeding())
        .groupBy(
            *alias_expressions(merge_group=f"spark_partition_id() % {_MERGE_GROUPS}")
        )
        .agg(
            *alias_expressions(
                n="count(*)",
                summary=f"approx_top_k_accumulate(vid, {max_items_tracked})",
            )
        )
        # Group by a constant because Spark's ungrouped merge fails on empty input.
        .groupBy(*alias_expressions(fleet="true"))
        .agg(
            *alias_expressions(
                total_fines="sum(n)",
                summary=f"approx_top_k_combine(summary, {max_items_tracked})",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(summary, {int(1 / error)}))", "total_fines"
        )
        .filter(f"count >= {1.5 * error} * total_fines")
        .selectExpr("item AS vid", "count AS fines", "total_fines")
    )
