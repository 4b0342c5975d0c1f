"""Average-speed enforcement within a control zone.

A *session* groups a vehicle's in-zone reports for one expressway and direction, with no gap longer
than the zone's `gap_s`. A *crossing* is a session that includes both boundary segments and has a
positive duration. Its speed is the distance between its min and max positions divided by its
duration; reported speeds are not used.

These functions accept both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame

from roadpulse.functions.measures import Measure, Measures, any_row, max_of, min_of
from roadpulse.functions.road import average_mph, difference, in_zone
from roadpulse.operators.sessions import sessionize
from roadpulse.rules import DEFAULT_ZONE, Zone
from roadpulse.schemas import VEHICLE_CARRIAGEWAY_KEYS

FINE_COLUMNS = ("time1", "time2", "vid", "xway", "dir", "avg_spd")

IS_CROSSING = "(saw_first AND saw_last AND time1 < time2)"
DURATION = difference("time2", "time1")


def session_measures(first_seg: int | str, last_seg: int | str) -> Measures:
    """Return the rule's session aggregates. Boundary segments may be literals or column names."""
    return {
        "min_pos": min_of("pos"),
        "max_pos": max_of("pos"),
        "saw_first": any_row(f"seg = {first_seg}"),
        "saw_last": any_row(f"seg = {last_seg}"),
    }


def session_speed(*, truncate: bool = True) -> str:
    """Return a SQL expression for a session's average speed in mph."""
    return average_mph(difference("max_pos", "min_pos"), DURATION, truncate=truncate)


def zone_sessions(
    reports: DataFrame, /, zone: Zone = DEFAULT_ZONE, **extra_measures: Measure
) -> DataFrame:
    """Return zone sessions with `time1`, `time2`, the `session_measures` and `extra_measures`."""
    measures = {**session_measures(zone.first_seg, zone.last_seg), **extra_measures}
    return sessionize(
        reports.filter(in_zone(zone)), VEHICLE_CARRIAGEWAY_KEYS, zone.gap_s, measures
    )


def get_crossings(sessions: DataFrame, *, truncate: bool = True) -> DataFrame:
    """Filter sessions to zone crossings and add their average speed as `avg_spd`."""
    speed_expr = session_speed(truncate=truncate)
    return sessions.filter(IS_CROSSING).selectExpr("*", f"{speed_expr} AS avg_spd")


def get_fined_crossings(
    sessions: DataFrame, limit_mph: float | str, *, truncate: bool = True
) -> DataFrame:
    """Return crossings whose average speed exceeds `limit_mph`, a literal or column name."""
    return get_crossings(sessions, truncate=truncate).filter(f"avg_spd > {limit_mph}")


def avg_speed_fines(
    reports: DataFrame, zone: Zone = DEFAULT_ZONE, *, truncate: bool = True
) -> DataFrame:
    """Return one fine per crossing whose average speed exceeds the zone's limit.

    The standard rule truncates speed to whole metres per second, so with a 60 mph limit fines start
    at 27 m/s (60.4 mph). Pass `truncate=False` to use the untruncated speed.
    """
    sessions = zone_sessions(reports, zone)
    return get_fined_crossings(sessions, zone.limit_mph, truncate=truncate).select(
        *FINE_COLUMNS
    )
