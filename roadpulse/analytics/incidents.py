"""Incident analytics: vehicles involved, preceding events and traffic impact.

An *incident* is a session of four or more stopped reports from one vehicle at one position, with
no gap longer than two minutes.
"""

from pyspark.sql import DataFrame

from roadpulse.detectors.radar import speed_fines
from roadpulse.functions.measures import (
    Measure,
    count_rows,
    max_of,
    min_of,
    alias_expressions,
    sum_of,
)
from roadpulse.functions.road import (
    IS_MOVING,
    IS_STOPPED,
    bucket,
    difference,
    upstream_segment,
)
from roadpulse.operators.forest import find_roots
from roadpulse.operators.joins import join_as_of, join_by_size, sort_merge_join
from roadpulse.operators.ordered import with_running_aggregates
from roadpulse.operators.periods import prefilter_events, aggregate_periods
from roadpulse.operators.sessions import sessionize
from roadpulse.rules import ACCIDENT_REPORTS, MAX_SILENCE_S, SLOT_S
from roadpulse.schemas import CARRIAGEWAY_KEYS, SEGMENT_KEYS, VEHICLE_CARRIAGEWAY_KEYS
from roadpulse.storage.scratch import materialize

_STOP_KEY = ("vid", "xway", "dir", "seg", "pos")
_INCIDENT_KEY = (*_STOP_KEY, "time1")


def detect_incidents(reports: DataFrame, **extra_measures: Measure) -> DataFrame:
    """Return each incident's vehicle, location, `time1`, `time2`, `reports` and extra measures."""
    measures = {"reports": count_rows(), **extra_measures}
    stop_sessions = sessionize(
        reports.filter(IS_STOPPED), _STOP_KEY, MAX_SILENCE_S, measures
    )
    return stop_sessions.filter(f"reports >= {ACCIDENT_REPORTS}")


def detect_incidents_with_departure(reports: DataFrame) -> DataFrame:
    """Return incidents with `moved_at`, when the vehicle next moved on that carriageway, or null.

    Only the first moving report per five-minute slot is needed, unless an incident ends in it.
    """
    incidents = materialize(detect_incidents(reports), "incidents")
    end_slots = incidents.selectExpr(
        *VEHICLE_CARRIAGEWAY_KEYS, f"{bucket('time2', SLOT_S)} AS slot", "true AS ends"
    )
    moving = reports.filter(IS_MOVING).selectExpr(
        "*", f"{bucket('time', SLOT_S)} AS slot"
    )
    moving = join_by_size(
        moving,
        incidents.select(*VEHICLE_CARRIAGEWAY_KEYS),
        VEHICLE_CARRIAGEWAY_KEYS,
        "left_semi",
    )
    departure_candidates = (
        join_by_size(
            moving, end_slots.distinct(), [*VEHICLE_CARRIAGEWAY_KEYS, "slot"], "left"
        )
        .groupBy(
            *VEHICLE_CARRIAGEWAY_KEYS,
            "slot",
            *alias_expressions(second="if(ends, time, NULL)"),
        )
        .agg(*alias_expressions(moving_time="min(time)"))
        .drop("slot", "second")
    )
    # In descending time order, the running minimum of `moving_time` is the next departure.
    timeline = incidents.unionByName(
        departure_candidates, allowMissingColumns=True
    ).selectExpr(
        "*",
        "-bigint(nvl(moving_time, time2)) AS backwards",
        "moving_time IS NOT NULL AS moves",
    )
    with_departures = with_running_aggregates(
        materialize(timeline, "timeline"),
        keys=VEHICLE_CARRIAGEWAY_KEYS,
        order=["backwards", "moves"],
        measures={"moved_at": min_of("moving_time")},
    )
    return with_departures.filter("NOT moves").select(*incidents.columns, "moved_at")


def detect_pile_ups(reports: DataFrame) -> DataFrame:
    """Find groups of incidents at one position that overlap in time and involve multiple vehicles.

    Incidents are pre-aggregated by position and start second, so the window's cost depends on the
    number of distinct seconds, even when thousands of vehicles share a position.
    """
    position_keys = [*CARRIAGEWAY_KEYS, "pos"]
    incidents = materialize(detect_incidents(reports), "incidents")
    window_prefix = f"PARTITION BY {', '.join(position_keys)} ORDER BY time1 ROWS BETWEEN UNBOUNDED PRECEDING AND"
    overlap_groups = (
        incidents.groupBy(*position_keys, "time1")
        .agg(*alias_expressions(until="max(time2)"))
        .selectExpr(
            "*", f"max(until) OVER ({window_prefix} 1 PRECEDING) >= time1 AS joins"
        )
        .selectExpr(
            "*",
            f"max(if(joins, NULL, time1)) OVER ({window_prefix} CURRENT ROW) AS began",
        )
    )
    return (
        incidents.join(overlap_groups, [*position_keys, "time1"])
        .groupBy(*position_keys, "began")
        .agg(
            *alias_expressions(
                ended="max(time2)",
                vehicles="count(DISTINCT vid)",
                first_vid="min(vid) FILTER (WHERE time1 = began)",
            )
        )
        .filter("vehicles >= 2")
    )


def summarize_prior_speeding(reports: DataFrame, lookback_s: int = 600) -> DataFrame:
    """Summarize the vehicle's radar fines on any road in each incident's lookback period."""
    lookback_periods = materialize(detect_incidents(reports), "incidents").selectExpr(
        *_INCIDENT_KEY, f"time1 - {lookback_s}L AS start"
    )
    measures = {
        "fines": count_rows(),
        "last_fine_time": max_of("time"),
        "top_spd": max_of("spd"),
    }
    totals = aggregate_periods(
        lookback_periods,
        speed_fines(reports),
        ["vid"],
        lookback_s,
        measures,
        _INCIDENT_KEY,
    )
    return totals.fillna({"fines": 0})


def compute_speed_impact(
    reports: DataFrame, period_s: int = 600, segments_behind: int = 2
) -> DataFrame:
    """Compute the volume and mean speed of approaching traffic before and after each incident.

    The stopped vehicle is excluded by subtracting its totals from those of all traffic. Both are
    computed in one pass: each period aggregates all reports with weight 1 and the stopped vehicle's
    reports with weight -1.
    """
    periods = (
        materialize(detect_incidents(reports), "incidents")
        .selectExpr("*", f"explode(sequence(0, {segments_behind})) AS behind")
        .selectExpr(
            f"struct({', '.join(_INCIDENT_KEY)}) AS incident",
            *VEHICLE_CARRIAGEWAY_KEYS,
            f"{upstream_segment('behind')} AS seg",
            f"stack(2, false, time1 - {period_s}L, true, bigint(time1)) AS (after, start)",
        )
    )
    stopped_vehicles = periods.selectExpr(
        "vid", *SEGMENT_KEYS, "true AS own"
    ).distinct()
    nearby_reports = prefilter_events(periods, reports, SEGMENT_KEYS, period_s)

    def with_weights(df: DataFrame, is_stopped_vehicle: str) -> DataFrame:
        weights = (
            f"explode(if({is_stopped_vehicle}, array(1L, -1L), array(1L))) AS weight"
        )
        return df.selectExpr("*", weights).selectExpr(
            "*", "if(weight < 0, vid, 0) AS whose"
        )

    totals = aggregate_periods(
        with_weights(periods, "true"),
        with_weights(
            join_by_size(
                nearby_reports, stopped_vehicles, ["vid", *SEGMENT_KEYS], "left"
            ),
            "own",
        ),
        keys=[*SEGMENT_KEYS, "weight", "whose"],
        length_s=period_s,
        measures={"n": sum_of("weight"), "spd_sum": sum_of("weight * spd")},
        per=["incident", "after"],
    )
    return (
        totals.groupBy("incident")
        .agg(
            *alias_expressions(
                reports_before="nvl(max(n) FILTER (WHERE NOT after), 0)",
                mean_spd_before="max(try_divide(spd_sum, n)) FILTER (WHERE NOT after)",
                reports_after="nvl(max(n) FILTER (WHERE after), 0)",
                mean_spd_after="max(try_divide(spd_sum, n)) FILTER (WHERE after)",
            )
        )
        .selectExpr("incident.*", "* EXCEPT (incident)")
    )


def build_incident_chains(
    reports: DataFrame, within_s: int = 1800, segments_ahead: int = 2
) -> DataFrame:
    """Return each incident with its root and `depth` in a chain of secondary accidents.

    An incident's parent is the latest one that began up to `within_s` seconds earlier, in the same
    segment or up to `segments_ahead` downstream. Ties are broken by the lowest vehicle id, segment
    and position.
    """
    incidents = materialize(
        detect_incidents(reports, node=min_of("report_id")), "incidents"
    )
    # The join picks the highest precedence; bitwise NOT reverses the order without overflow.
    parent_candidates = incidents.selectExpr(
        "*", f"explode(sequence(0, {segments_ahead})) AS behind"
    ).selectExpr(
        *CARRIAGEWAY_KEYS,
        f"{upstream_segment('behind')} AS seg",
        "time1 AS valid_from",
        "struct(~vid, ~seg, ~pos) AS precedence",
        "node AS cause",
        "time1 AS cause_time",
    )
    child_candidates = incidents.selectExpr("*", "time1 - 1L AS just_before")
    with_parents = join_as_of(
        child_candidates, parent_candidates, SEGMENT_KEYS, "just_before", "precedence"
    ).selectExpr(
        *_INCIDENT_KEY,
        "node",
        f"if({difference('time1', 'cause_time')} <= {within_s}, cause, NULL) AS parent",
    )
    root_cols = [f"root_{name}" for name in ("vid", "seg", "pos", "time1")]
    roots = incidents.select("node", "vid", "seg", "pos", "time1").toDF(
        "root", *root_cols
    )
    with_roots = find_roots(with_parents, [*CARRIAGEWAY_KEYS, "time1", "node"])
    return sort_merge_join(with_roots, roots, ["root"]).selectExpr(
        *_INCIDENT_KEY, "int(depth) AS depth", *root_cols
    )
