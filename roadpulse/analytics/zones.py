"""Average-speed zone analytics: rule variants, fine audits and traffic impact."""

from pyspark.sql import DataFrame

from roadpulse.detectors.average_speed import (
    DURATION,
    FINE_COLUMNS,
    IS_CROSSING,
    get_crossings,
    get_fined_crossings,
    session_measures,
    session_speed,
    zone_sessions,
)
from roadpulse.functions.measures import (
    count_rows,
    max_of,
    min_of,
    alias_expressions,
    sum_of,
)
from roadpulse.functions.road import IS_SEGMENT_MISMATCH, bucket, in_zone, is_speeding
from roadpulse.operators.joins import join_by_size, join_spans
from roadpulse.operators.ordered import with_running_aggregates
from roadpulse.operators.periods import count_overlapping_spans
from roadpulse.operators.sessions import sessionize
from roadpulse.operators.summaries import compute_exact_percentiles
from roadpulse.rules import DEFAULT_ZONE, HOUR_S, MAX_SPEED_MPH, SEGMENTS, SLOT_S, Zone
from roadpulse.schemas import CARRIAGEWAY_KEYS, VEHICLE_CARRIAGEWAY_KEYS
from roadpulse.storage.scratch import materialize


def build_zone_visits(reports: DataFrame, zone: Zone = DEFAULT_ZONE) -> DataFrame:
    """Return zone sessions with a report count and a `saw_<segment>` flag per boundary segment."""
    return zone_sessions(reports, zone, reports=count_rows()).selectExpr(
        *VEHICLE_CARRIAGEWAY_KEYS,
        *("time1", "time2", "min_pos", "max_pos", "reports"),
        f"saw_first AS `saw_{zone.first_seg}`",
        f"saw_last AS `saw_{zone.last_seg}`",
    )


def compute_true_speed_fines(
    reports: DataFrame, zone: Zone = DEFAULT_ZONE
) -> DataFrame:
    """Compute fines from untruncated speeds; `missed` flags those the standard rule omits."""
    fines = get_fined_crossings(
        zone_sessions(reports, zone), zone.limit_mph, truncate=False
    )
    return fines.selectExpr(
        *FINE_COLUMNS, f"{session_speed()} <= {zone.limit_mph} AS missed"
    )


def compute_multi_zone_fines(
    reports: DataFrame, control_zones: DataFrame, gap_s: int = DEFAULT_ZONE.gap_s
) -> DataFrame:
    """Compute average-speed fines per control zone, using its own segment range and speed limit.

    A report counts toward every zone that contains it. Zones with null fields or a non-positive
    length are ignored.
    """

    # Clamp out-of-range segments to bound the number of join keys a zone explodes into.
    def seg_join_key(seg: str) -> str:
        return f"least(greatest({seg}, -1), {SEGMENTS})"

    zone_segments = control_zones.filter(
        "first_seg < last_seg AND limit_mph IS NOT NULL"
    ).selectExpr(
        "*",
        f"explode(sequence({seg_join_key('first_seg')}, {seg_join_key('last_seg')})) AS seg_key",
    )
    keyed_reports = reports.selectExpr("*", f"{seg_join_key('seg')} AS seg_key")
    zone_reports = join_by_size(
        keyed_reports, zone_segments, ["xway", "seg_key"]
    ).filter("seg BETWEEN first_seg AND last_seg")
    session_keys = ["zone_id", "limit_mph", *VEHICLE_CARRIAGEWAY_KEYS]
    sessions = sessionize(
        zone_reports, session_keys, gap_s, session_measures("first_seg", "last_seg")
    )
    return get_fined_crossings(sessions, "limit_mph").select(
        "zone_id", *FINE_COLUMNS, "limit_mph"
    )


def find_double_fined_crossings(
    reports: DataFrame, zone: Zone = DEFAULT_ZONE
) -> DataFrame:
    """Find crossings that incurred both an average-speed fine and a radar fine."""
    sessions = zone_sessions(
        reports,
        zone,
        radar_fines=count_rows(is_speeding()),
        first_radar_time=min_of(f"if({is_speeding()}, time, NULL)"),
        top_spd=max_of("spd"),
    )
    return (
        get_fined_crossings(sessions, zone.limit_mph)
        .filter("radar_fines > 0")
        .select(*FINE_COLUMNS, "radar_fines", "first_radar_time", "top_spd")
    )


def find_inconsistent_fines(reports: DataFrame, zone: Zone = DEFAULT_ZONE) -> DataFrame:
    """Find average-speed fines that are inconsistent with their source reports.

    The rule uses the min and max positions, so one bad position can cause a false positive. A fine
    is flagged if a position lies outside its reported segment (`misplaced_reports`), the average
    speed exceeds `MAX_SPEED_MPH` (`impossible`), or no report exceeds the limit (`uncorroborated`).
    """
    sessions = zone_sessions(
        reports,
        zone,
        misplaced_reports=count_rows(IS_SEGMENT_MISMATCH),
        top_spd=max_of("spd"),
    )
    return (
        get_fined_crossings(sessions, zone.limit_mph)
        .selectExpr(
            *(*FINE_COLUMNS, "top_spd", "misplaced_reports"),
            f"avg_spd > {MAX_SPEED_MPH} AS impossible",
            f"top_spd <= {zone.limit_mph} AS uncorroborated",
        )
        .filter("misplaced_reports > 0 OR impossible OR uncorroborated")
    )


def get_fine_evidence(reports: DataFrame, zone: Zone = DEFAULT_ZONE) -> DataFrame:
    """Return each fined crossing's deduplicated reports, numbered in time order by `seq_no`."""
    fine_keys = [*VEHICLE_CARRIAGEWAY_KEYS, "time1"]
    fines = materialize(
        get_fined_crossings(zone_sessions(reports, zone), zone.limit_mph).selectExpr(
            *fine_keys, "avg_spd", "time1 AS span_start", "time2 AS span_end"
        ),
        "fines",
    )
    matched_reports = join_spans(
        reports.filter(in_zone(zone)), fines, VEHICLE_CARRIAGEWAY_KEYS, SLOT_S
    ).select("report_id", *fine_keys, "avg_spd", "time", "seg", "pos", "spd")
    distinct_reports = materialize(matched_reports.distinct(), "evidence")
    numbered_reports = with_running_aggregates(
        distinct_reports, fine_keys, ["time", "report_id"], {"seq_no": count_rows()}
    )
    return numbered_reports.selectExpr(
        "report_id",
        *fine_keys,
        "avg_spd",
        "int(seq_no) AS seq_no",
        "time",
        "seg",
        "pos",
        "spd",
    )


def compute_hourly_zone_metrics(
    reports: DataFrame, zone: Zone = DEFAULT_ZONE
) -> DataFrame:
    """Aggregate zone metrics per carriageway and entry hour.

    Includes session, crossing and fine counts, and exact percentiles of crossing duration.
    """
    sessions = zone_sessions(reports, zone).selectExpr(
        *CARRIAGEWAY_KEYS,
        f"{bucket('time1', HOUR_S)} AS hour_no",
        f"if({IS_CROSSING}, {DURATION}, NULL) AS crossing_s",
        f"{IS_CROSSING} AND {session_speed()} > {zone.limit_mph} AS fined",
    )
    counts = {
        "sessions": count_rows(),
        "crossings": count_rows("crossing_s IS NOT NULL"),
        "fines": count_rows("fined"),
    }
    group_keys = [*CARRIAGEWAY_KEYS, "hour_no"]
    return compute_exact_percentiles(
        sessions, group_keys, "crossing_s", {"p50_s": 50, "p95_s": 95}, counts
    )


def compute_peak_occupancy(reports: DataFrame, zone: Zone = DEFAULT_ZONE) -> DataFrame:
    """Compute peak concurrent vehicles in the zone and the earliest peak time per carriageway."""
    session_spans = zone_sessions(reports, zone).selectExpr(
        *CARRIAGEWAY_KEYS, "time1 AS span_start", "time2 AS span_end"
    )
    return (
        count_overlapping_spans(session_spans, CARRIAGEWAY_KEYS)
        .groupBy(*CARRIAGEWAY_KEYS)
        .agg(
            *alias_expressions(
                sessions="sum(starting)",
                peak_vehicles="max(open)",
                peak_time="int(min_by(time, struct(-open, time)))",
            )
        )
    )


def compute_speeds_around_zone(
    reports: DataFrame, zone: Zone = DEFAULT_ZONE, margin_s: int = 180
) -> DataFrame:
    """Compute each crossing's mean reported speed just before, inside and just after the zone.

    Join fan-out is bounded: a vehicle's sessions are more than the session gap apart, so a report
    outside the zone matches only a few of them, even if vehicles share an ID.
    """
    crossing_keys = [*VEHICLE_CARRIAGEWAY_KEYS, "time1", "time2"]
    sessions = zone_sessions(reports, zone, n=count_rows(), spd_sum=sum_of("spd"))
    crossings = materialize(
        get_crossings(sessions).selectExpr(*crossing_keys, "spd_sum / n AS spd_inside"),
        "crossings",
    )
    margin_spans = crossings.selectExpr(
        *crossing_keys,
        f"""stack(2, time1 - {margin_s}L, time1 - 1L, time2 + 1L, time2 + {margin_s}L)
            AS (span_start, span_end)""",
    )
    outside_reports = reports.filter(f"NOT {in_zone(zone)}").select(
        *VEHICLE_CARRIAGEWAY_KEYS, "time", "spd"
    )
    return (
        join_spans(outside_reports, margin_spans, VEHICLE_CARRIAGEWAY_KEYS, SLOT_S)
        .unionByName(crossings, allowMissingColumns=True)
        .groupBy(*crossing_keys)
        .agg(
            *alias_expressions(
                spd_before="avg(spd) FILTER (WHERE time < time1)",
                spd_inside="max(spd_inside)",
                spd_after="avg(spd) FILTER (WHERE time > time2)",
            )
        )
    )
