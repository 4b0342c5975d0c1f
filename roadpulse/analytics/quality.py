"""Data quality checks for malformed files, out-of-order records, duplicates and invalid values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadpulse.functions.measures import max_of, alias_expressions
from roadpulse.functions.parsing import field_value, is_valid_line
from roadpulse.functions.road import (
    DELAY,
    IS_COMPLETE,
    IS_SEGMENT_MISMATCH,
    bucket,
    difference,
    in_zone,
)
from roadpulse.operators.joins import join_by_size
from roadpulse.operators.ordered import with_predecessor, with_running_aggregates
from roadpulse.operators.summaries import count_above_thresholds
from roadpulse.rules import (
    DEFAULT_ZONE,
    EXIT_LANE,
    HOUR_S,
    MAX_DELAY_S,
    MAX_METRES_PER_SECOND,
    MAX_SPEED_MPH,
    SEGMENTS,
    SLOT_S,
    Zone,
)
from roadpulse.storage.scratch import materialize

WATERMARK_DELAYS_S = (0, 1, 5, 30, 300, 3600)


def validate_files(lines: DataFrame) -> DataFrame:
    """Report whether each file passes strict validation and, if not, its first invalid line."""
    return (
        lines.selectExpr(
            "file_name", f"if({is_valid_line('line')}, NULL, line_no) AS bad_line_no"
        )
        .groupBy("file_name")
        .agg(
            *alias_expressions(
                line_count="count(*)",
                bad_lines="count(bad_line_no)",
                first_bad_line_no="min(bad_line_no)",
                accepted="count(bad_line_no) = 0",
            )
        )
    )


def find_out_of_order_lines(lines: DataFrame) -> DataFrame:
    """Return valid lines with an earlier event time than a preceding valid line in their file."""
    valid_lines = lines.filter(is_valid_line("line")).selectExpr(
        "line_id", "file_name", "line_no", f"{field_value('line', 'time')} AS time"
    )
    # Break ties by ascending time so lines with the same number do not flag each other.
    with_max_time = with_running_aggregates(
        valid_lines,
        ["file_name"],
        ["line_no", "time"],
        {"high_time": max_of("time")},
        sized_by=lines,
    )
    return with_max_time.filter("time < high_time").selectExpr(
        "*", f"{difference('high_time', 'time')} AS behind_s"
    )


def summarize_feed_quality(all_reports: DataFrame) -> DataFrame:
    """Count data quality issues per expressway and arrival hour, including rows with nulls."""
    in_range = (
        f"spd BETWEEN 0 AND {MAX_SPEED_MPH} AND lane BETWEEN 0 AND {EXIT_LANE}"
        f" AND dir BETWEEN 0 AND 1 AND seg BETWEEN 0 AND {SEGMENTS - 1}"
    )
    return all_reports.groupBy(
        "xway", *alias_expressions(hour_no=bucket("received", HOUR_S))
    ).agg(
        *alias_expressions(
            reports="count(*)",
            repeated="count(*) - count(DISTINCT report_id)",
            incomplete=f"count_if(NOT {IS_COMPLETE})",
            out_of_range=f"count_if(NOT ({in_range}))",
            misplaced=f"count_if({IS_SEGMENT_MISMATCH})",
            late=f"count_if({DELAY} > {MAX_DELAY_S})",
            ahead="count_if(time > received)",
        )
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by vehicle and second, keeping the most recently received.

    `copies` is the number of input rows for the key, and `conflicting` flags differing values.
    """
    fields = ("spd", "xway", "lane", "dir", "seg", "pos")
    return (
        reports.groupBy("vid", "time")
        .agg(
            *alias_expressions(
                latest=f"max(struct(received, report_id, {', '.join(fields)}))",
                copies="count(*)",
                conflicting=" OR ".join(
                    f"min({name}) < max({name})" for name in fields
                ),
            )
        )
        .select("vid", "time", "latest.*", "copies", "conflicting")
        .drop("received")
    )


def find_implausible_moves(reports: DataFrame) -> DataFrame:
    """Return reports further from the vehicle's previous position than it could have travelled.

    Deduplication is unnecessary because duplicates sort together and are zero distance apart.
    """
    positions = reports.select("report_id", "vid", "xway", "time", "pos")
    return (
        with_predecessor(positions, ["vid", "xway"], "report_id", SLOT_S)
        .selectExpr(
            *(
                "report_id",
                "previous.report_id AS prev_report_id",
                "vid",
                "xway",
                "time",
            ),
            f"{difference('time', 'previous.time')} AS gap_s",
            f"abs({difference('pos', 'previous.pos')}) AS jump_m",
        )
        .filter(f"jump_m > {MAX_METRES_PER_SECOND} * gap_s")
    )


def count_late_reports_by_watermark(
    reports: DataFrame,
    delays_s: Sequence[int] = WATERMARK_DELAYS_S,
    zone: Zone = DEFAULT_ZONE,
) -> DataFrame:
    """Count the zone reports each watermark delay would drop, and the vehicles affected.

    A report's lag is the maximum event time received before it minus its own event time. Reports
    from clocks running ahead of the collector's are excluded.
    """
    zone_reports = reports.filter(f"{in_zone(zone)} AND time <= received")
    lags = join_by_size(
        zone_reports, _compute_prior_max_event_time(zone_reports), ["received"]
    ).selectExpr("vid", f"nvl({difference('high_time', 'time')}, 0) AS lag_s")
    return count_above_thresholds(lags, "vid", "lag_s", delays_s).toDF(
        "allowance_s", "reports", "late_reports", "late_vehicles"
    )


def _compute_prior_max_event_time(reports: DataFrame) -> DataFrame:
    """Return the maximum event time received before each arrival second, as `high_time`.

    The running maximum is global. It is computed within hourly partitions and then across hours,
    so the single-partition window processes only one row per hour.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    max_times = materialize(
        reports.groupBy("received").agg(*alias_expressions(high="max(time)")),
        "arrivals",
    )
    max_by_second = max_times.selectExpr(
        "*", f"{bucket('received', HOUR_S)} AS hour_no"
    )
    prior_max_by_hour = (
        max_by_second.groupBy("hour_no")
        .agg(*alias_expressions(high="max(high)"))
        .selectExpr(
            "hour_no",
            f"max(high) OVER (ORDER BY hour_no {preceding_frame}) AS earlier_hours",
        )
    )
    max_within_hour = (
        f"max(high) OVER (PARTITION BY hour_no ORDER BY received {preceding_frame})"
    )
    return max_by_second.join(prior_max_by_hour, "hour_no").selectExpr(
        "received", f"greatest(earlier_hours, {max_within_hour}) AS high_time"
    )
