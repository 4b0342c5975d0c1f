"""Upstream traffic warnings, late-data corrections and audits for accident alerts."""

from pyspark.sql import DataFrame

from roadpulse.detectors.accidents import accident_alerts
from roadpulse.functions.measures import count_rows, min_of, alias_expressions
from roadpulse.functions.road import (
    DELAY,
    IS_MOVING,
    bucket,
    difference,
    upstream_segment,
)
from roadpulse.operators.joins import join_spans
from roadpulse.operators.periods import aggregate_periods
from roadpulse.rules import MAX_DELAY_S
from roadpulse.schemas import CARRIAGEWAY_KEYS, SEGMENT_KEYS
from roadpulse.storage.scratch import cache_in_scope

WARNING_S = 60

_WARNING_BUCKET_S = 15
_POSITION_BUCKET_M = 25


def accident_warnings(
    reports: DataFrame, alerts: DataFrame, segments_ahead: int = 4
) -> DataFrame:
    """Return one warning per moving report with an active alert in or ahead of its segment.

    Only other vehicles' alerts count. An alert is active from 1 to `WARNING_S` seconds after its
    `time2`. The warning gives the nearest such segment and its latest alert. Each report joins to
    at most one row per segment.
    """
    # Cache the spans because the join reads them twice, first to determine their size.
    warning_spans = (
        cache_in_scope(_latest_alert_spans(alerts))
        .selectExpr("*", f"explode(sequence(0, {segments_ahead})) AS distance")
        .selectExpr(
            "* EXCEPT (seg)",
            "seg AS accident_seg",
            f"{upstream_segment('distance')} AS seg",
        )
    )
    report_cols = ["report_id", "vid", "time", *SEGMENT_KEYS]
    return (
        join_spans(
            reports.filter(IS_MOVING).select(*report_cols),
            warning_spans,
            SEGMENT_KEYS,
            _WARNING_BUCKET_S,
        )
        .selectExpr("*", "if(vid <=> sole_vid, latest_of_others, latest) AS alert_time")
        .filter(f"{difference('time', 'alert_time')} <= {WARNING_S}")
        .groupBy(*report_cols)
        .agg(
            *alias_expressions(
                accident_seg="min_by(accident_seg, distance)",
                alert_time="min_by(alert_time, distance)",
            )
        )
    )


def _latest_alert_spans(alerts: DataFrame) -> DataFrame:
    """Build non-overlapping time spans per segment, each with its `latest` active alert time.

    If only one vehicle raised alerts at that time, `sole_vid` is its id and `latest_of_others` is
    the time of the most recent earlier alert from any other vehicle.
    """
    alerts_by_second = alerts.groupBy(
        *SEGMENT_KEYS, *alias_expressions(latest="time2")
    ).agg(*alias_expressions(sole_vid="if(min(vid) = max(vid), min(vid), NULL)"))
    window = f"PARTITION BY {', '.join(SEGMENT_KEYS)} ORDER BY latest"
    return alerts_by_second.selectExpr(
        "*",
        "latest + 1L AS span_start",
        f"least(latest + {WARNING_S}L, lead(latest) OVER ({window})) AS span_end",
        f"if(sole_vid = lag(sole_vid) OVER ({window}), NULL, lag(latest) OVER ({window})) AS other",
    ).selectExpr(
        "* EXCEPT (other)",
        f"max(other) OVER ({window} ROWS UNBOUNDED PRECEDING) AS latest_of_others",
    )


def find_late_corrections(
    reports: DataFrame, max_delay_s: int = MAX_DELAY_S
) -> DataFrame:
    """Return accident alerts whose count changes when late-arriving reports are included."""
    views = f"if({DELAY} <= {max_delay_s}, array('before', 'after'), array('after'))"
    alerts = accident_alerts(
        reports.selectExpr("*", f"explode({views}) AS view"), separately=["view"]
    )
    return (
        alerts.groupBy(*alerts.drop("view").columns)
        .agg(
            *alias_expressions(
                before_count="count_if(view = 'before')",
                after_count="count_if(view = 'after')",
            )
        )
        .filter("before_count <> after_count")
    )


def audit_accident_detection(
    reports: DataFrame, patrol_logs: DataFrame, within_m: int = 300, within_s: int = 900
) -> DataFrame:
    """Count alerts near each confirmed crash and compute the first one's lead time over the log.

    Logs and alerts are both skewed towards hotspots, so this avoids a pairwise join. Alerts are
    pre-aggregated per metre and per 25 m bucket. Each log sums the full buckets within its range
    and the remaining single metres at both ends.
    """
    alerts = accident_alerts(reports).selectExpr(
        *CARRIAGEWAY_KEYS,
        "time2 AS time",
        f"stack(2, 1, bigint(pos), {_POSITION_BUCKET_M}, {bucket('pos', _POSITION_BUCKET_M)} * {_POSITION_BUCKET_M})"
        " AS (width, origin)",
    )
    bucket_start = f"origin - pmod(origin, {_POSITION_BUCKET_M})"
    is_full_bucket = (
        f"{bucket_start} >= low AND {bucket_start} + {_POSITION_BUCKET_M - 1} <= high"
    )
    search_ranges = (
        patrol_logs.filter("crash")
        .selectExpr("*", f"pos - {within_m}L AS low", f"pos + {within_m}L AS high")
        .selectExpr("*", "explode_outer(sequence(low, high)) AS origin")
        .selectExpr("*", f"if({is_full_bucket}, {_POSITION_BUCKET_M}, 1) AS width")
        .filter("pmod(origin, width) = 0 OR origin IS NULL")
        .selectExpr(
            *("log_id", "logged_at", *CARRIAGEWAY_KEYS, "width", "origin"),
            f"logged_at - {within_s}L AS start",
        )
    )
    totals = aggregate_periods(
        search_ranges,
        alerts,
        keys=[*CARRIAGEWAY_KEYS, "width", "origin"],
        length_s=2 * within_s + 1,
        measures={"alerts": count_rows(), "first_alert_time": min_of("time")},
        per=["log_id", "logged_at"],
    )
    return totals.selectExpr(
        "log_id",
        "nvl(alerts, 0) AS alerts",
        "first_alert_time",
        f"{difference('logged_at', 'first_alert_time')} AS lead_s",
    )
