"""Trip anomaly scores for dangerous driving that the three rule-based detectors do not cover."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.analytics.tracks import with_vehicle_keys
from roadpulse.detectors.accidents import accident_alerts
from roadpulse.detectors.average_speed import avg_speed_fines
from roadpulse.functions.measures import Measures, count_rows, alias_expressions
from roadpulse.functions.road import bucket, difference, is_speeding
from roadpulse.operators.joins import join_by_size
from roadpulse.operators.ordered import with_predecessor
from roadpulse.operators.sessions import merge_sessions, sessionize
from roadpulse.rules import (
    EXIT_LANE,
    HOUR_S,
    MAX_SILENCE_S,
    MAX_SPEED_MPH,
    REPORT_INTERVAL_S,
    SPEED_LIMIT_MPH,
)
from roadpulse.schemas import CARRIAGEWAY_KEYS, SEGMENT_KEYS, VEHICLE_CARRIAGEWAY_KEYS
from roadpulse.storage.scratch import materialize

BEHAVIOURS = ("weaving", "braking", "rushing", "crawling")
_ALERTS = ("speed_fines", "avg_speed_fines", "accident_alerts")
_COUNTS = ("reports", *_ALERTS, *BEHAVIOURS)

# Stages that process every report keep the vehicle key in flat columns, which use less space.
_VEHICLE_KEYS = ("vid", "shared", "track_id")
_VEHICLE_CARRIAGEWAY_KEYS = (*_VEHICLE_KEYS, *CARRIAGEWAY_KEYS)

_PERIOD_S = 900
_HARD_BRAKING_MPH = 15
_QUEUE_MPH, _RUSH_MARGIN_MPH = 45, 15
_FREE_FLOW_MPH, _CRAWL_MPH = 55, 42
_MAX_REPORT_GAP_S = REPORT_INTERVAL_S + 5


def score_trips(reports: DataFrame) -> DataFrame:
    """Return one row per trip, with an anomaly `score` that is below about 2 for normal driving.

    Four behaviours are counted, using reports from moving vehicles in the travel lanes:

    - `weaving`: lane changes between consecutive reports;
    - `braking`: speed drops of 15 mph or more, excluding the part above the speed limit;
    - `rushing`: segments driven at least 15 mph faster than other vehicles queuing there;
    - `crawling`: segments driven below 42 mph while other vehicles are in free flow there.

    Other vehicles are those in the same segment and 15-minute period. Each count is compared with
    the expected count for a trip of that length. Speeders have a separate baseline because they
    must overtake. The score is the Euclidean norm of the positive deviations, in standard
    deviations, and `pattern` names the largest. Speeding or stopping alone does not raise the score.
    `caught` flags trips with a fine or an alert. Each track of a `shared` id is treated as a
    separate vehicle, identified by `track_id`.
    """
    keyed_reports = with_vehicle_keys(reports, reused=True)
    flat_reports = keyed_reports.selectExpr("vid.*", "* EXCEPT (vid)")
    event_sources = [
        _nest_vehicle_keys(_find_outlier_passages(flat_reports)),
        avg_speed_fines(keyed_reports).selectExpr(
            "*", "time2 AS time", "true AS avg_speed_fines"
        ),
        accident_alerts(keyed_reports).selectExpr(
            "*", "time2 AS time", "true AS accident_alerts"
        ),
    ]
    events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), event_sources
    )
    movements = _with_movement_features(flat_reports)
    # Aggregate movements within their existing sort buckets, so only partial trips are shuffled.
    movement_sessions = sessionize(
        movements,
        [*_VEHICLE_CARRIAGEWAY_KEYS, "bucket"],
        MAX_SILENCE_S,
        _count_measures(movements),
    )
    event_sessions = sessionize(
        events, VEHICLE_CARRIAGEWAY_KEYS, MAX_SILENCE_S, _count_measures(events)
    )
    partial_trips = (
        _nest_vehicle_keys(movement_sessions)
        .unionByName(event_sessions, allowMissingColumns=True)
        .fillna(0, _COUNTS)
    )
    trips = merge_sessions(
        partial_trips,
        VEHICLE_CARRIAGEWAY_KEYS,
        MAX_SILENCE_S,
        _count_measures(partial_trips),
    )
    trips = materialize(trips, "trips")

    trips = trips.selectExpr("*", "speed_fines > 0 AS speeder")
    rate_fields = ", ".join(
        f"sum({behaviour}) / sum(reports) AS {behaviour}" for behaviour in BEHAVIOURS
    )
    baseline_rates = trips.groupBy("speeder").agg(
        *alias_expressions(rate=f"struct({rate_fields})")
    )
    trips = trips.join(F.broadcast(baseline_rates), "speeder")
    # The Anscombe transform gives Poisson counts a variance of about 1, regardless of their mean.
    deviations = {
        behaviour: f"greatest(2 * (sqrt({behaviour} + 0.375) - sqrt(rate.{behaviour} * reports + 0.375)), 0)"
        for behaviour in BEHAVIOURS
    }
    deviation_structs = ", ".join(
        f"struct({deviation} AS by, '{behaviour}' AS habit)"
        for behaviour, deviation in deviations.items()
    )
    return trips.selectExpr(
        *(
            "vid.*",
            "* EXCEPT (vid, speeder, rate)",
            f"{' + '.join(_ALERTS)} > 0 AS caught",
        ),
        f"sqrt({' + '.join(f'pow({deviation}, 2)' for deviation in deviations.values())}) AS score",
        f"if(score > 0, greatest({deviation_structs}).habit, NULL) AS pattern",
    )


def _nest_vehicle_keys(df: DataFrame) -> DataFrame:
    fields = ", ".join(_VEHICLE_KEYS)
    return df.selectExpr(f"struct({fields}) AS vid", f"* EXCEPT ({fields})")


def _count_measures(df: DataFrame) -> Measures:
    return {name: count_rows(name) for name in _COUNTS if name in df.columns}


def _is_scorable(prefix: str = "") -> str:
    """Return a SQL predicate for reports moving at a plausible speed in a travel lane.

    Ramps and the shoulder are slow by design, and impossible speeds are sensor faults.
    """
    in_travel_lane = f"{prefix}lane BETWEEN 1 AND {EXIT_LANE - 1}"
    return f"({prefix}spd BETWEEN 1 AND {MAX_SPEED_MPH} AND {in_travel_lane})"


def _with_movement_features(reports: DataFrame) -> DataFrame:
    """Flag each report for speeding, and for a lane change or hard braking since the previous one."""
    is_consecutive = (
        f"{difference('time', 'previous.time')} BETWEEN 1 AND {_MAX_REPORT_GAP_S}"
    )
    is_valid_move = (
        f"{is_consecutive} AND {_is_scorable()} AND {_is_scorable('previous.')}"
    )
    speed_drop = difference(f"least(previous.spd, {SPEED_LIMIT_MPH})", "spd")
    states = reports.select(
        *_VEHICLE_CARRIAGEWAY_KEYS, "time", "report_id", "spd", "lane"
    )
    transitions = with_predecessor(
        states,
        _VEHICLE_CARRIAGEWAY_KEYS,
        "report_id",
        HOUR_S,
        reach_s=_MAX_REPORT_GAP_S,
    )
    return transitions.selectExpr(
        *(*_VEHICLE_CARRIAGEWAY_KEYS, "bucket", "time", "true AS reports"),
        f"{is_speeding()} AS speed_fines",
        f"{is_valid_move} AND lane <> previous.lane AS weaving",
        f"{is_valid_move} AND {speed_drop} >= {_HARD_BRAKING_MPH} AS braking",
    )


def _find_outlier_passages(reports: DataFrame) -> DataFrame:
    """Return segment passages that were much faster or slower than the surrounding traffic."""
    passages = (
        reports.filter(_is_scorable())
        .groupBy(
            *_VEHICLE_KEYS,
            *SEGMENT_KEYS,
            *alias_expressions(period=bucket("time", _PERIOD_S)),
        )
        .agg(*alias_expressions(time="min(time)", mph="sum(spd) div count(*)"))
    )
    passages = materialize(passages, "passages")
    segment_period_keys = [*SEGMENT_KEYS, "period"]
    traffic = (
        passages.groupBy(*segment_period_keys)
        .agg(*alias_expressions(n="count(*)", all_mph="sum(mph)"))
        .filter("n > 1")
    )
    peer_avg_mph = "try_divide(all_mph - mph, n - 1)"
    return (
        join_by_size(passages, materialize(traffic, "traffic"), segment_period_keys)
        .selectExpr(
            *(*_VEHICLE_CARRIAGEWAY_KEYS, "time"),
            f"{peer_avg_mph} < {_QUEUE_MPH} AND mph >= {peer_avg_mph} + {_RUSH_MARGIN_MPH} AS rushing",
            f"{peer_avg_mph} >= {_FREE_FLOW_MPH} AND mph < {_CRAWL_MPH} AS crawling",
        )
        .filter("rushing OR crawling")
    )
