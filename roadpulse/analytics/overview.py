"""Alerts from all detectors, aggregated by vehicle, hour and location."""

from pyspark.sql import DataFrame

from roadpulse.detectors.accidents import STOP_KEY, accident_alerts
from roadpulse.detectors.average_speed import avg_speed_fines
from roadpulse.detectors.radar import speed_fines
from roadpulse.functions.measures import alias_expressions
from roadpulse.functions.road import IS_STOPPED, bucket, is_speeding
from roadpulse.operators.summaries import with_subtotals
from roadpulse.rules import ACCIDENT_REPORTS, HOUR_S
from roadpulse.schemas import CARRIAGEWAY_KEYS, SEGMENT_KEYS


def build_vehicle_profiles(reports: DataFrame) -> DataFrame:
    """Return per-vehicle totals from the three detectors, including vehicles without alerts."""
    zone_fines = avg_speed_fines(reports).select("vid", "avg_spd")
    # Derive each stop's alert count from its report count to avoid a sort.
    stops = (
        reports.filter(IS_STOPPED)
        .groupBy(*STOP_KEY)
        .agg(*alias_expressions(alerts=f"count(*) - {ACCIDENT_REPORTS - 1}"))
        .filter("alerts > 0")
    )
    return (
        reports.select("vid", "spd")
        .unionByName(zone_fines, allowMissingColumns=True)
        .unionByName(stops, allowMissingColumns=True)
        .groupBy("vid")
        .agg(
            *alias_expressions(
                reports="count(spd)",
                top_spd="max(spd)",
                speed_fines=f"count_if({is_speeding()})",
                avg_speed_fines="count(avg_spd)",
                accident_alerts="nvl(sum(alerts), 0)",
            )
        )
    )


def build_alert_rollup(reports: DataFrame) -> DataFrame:
    """Count alerts of each kind per carriageway and hour, with subtotals and a grand total."""

    def bucket_by_hour(alerts: DataFrame, kind: str, time_col: str) -> DataFrame:
        hour_expr = f"{bucket(time_col, HOUR_S)} AS hour_no"
        return alerts.selectExpr(*CARRIAGEWAY_KEYS, hour_expr, f"'{kind}' AS kind")

    alerts = (
        bucket_by_hour(speed_fines(reports), "speed", "time")
        .unionByName(bucket_by_hour(avg_speed_fines(reports), "average", "time2"))
        .unionByName(bucket_by_hour(accident_alerts(reports), "accident", "time2"))
    )
    aggregations = alias_expressions(
        speed_fines="count_if(kind = 'speed')",
        avg_speed_fines="count_if(kind = 'average')",
        accident_alerts="count_if(kind = 'accident')",
    )
    return with_subtotals(alerts, [*CARRIAGEWAY_KEYS, "hour_no"], aggregations)


def find_alert_hotspots(reports: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each expressway's top speeding and accident segments, ranked by distinct vehicles."""
    speeding = speed_fines(reports).selectExpr("'speed' AS kind", *SEGMENT_KEYS, "vid")
    accidents = accident_alerts(reports).selectExpr(
        "'accident' AS kind", *SEGMENT_KEYS, "vid"
    )
    rank_window = (
        "PARTITION BY kind, xway ORDER BY vehicles DESC, alerts DESC, dir, seg"
    )
    return (
        speeding.unionByName(accidents)
        .groupBy("kind", *SEGMENT_KEYS)
        .agg(*alias_expressions(vehicles="count(DISTINCT vid)", alerts="count(*)"))
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS rank_no")
        .filter(f"rank_no <= {top_n}")
        .select("kind", "xway", "rank_no", "dir", "seg", "vehicles", "alerts")
    )
