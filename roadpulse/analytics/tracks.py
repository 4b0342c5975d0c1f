"""Track reconstruction for vehicles that share an id.

A default or cloned id mixes reports from multiple vehicles, producing false crossings and hiding
real ones. Each report with a shared id is linked to its predecessor, and each chain of links forms
a track.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from roadpulse.detectors.average_speed import avg_speed_fines
from roadpulse.functions.measures import count_rows, alias_expressions
from roadpulse.functions.road import DIRECTION_SIGN, bucket, difference
from roadpulse.operators.forest import find_roots
from roadpulse.operators.joins import join_by_size, with_bloom_filter_flag
from roadpulse.operators.sessions import sessionize
from roadpulse.rules import (
    MAX_METRES_PER_SECOND,
    MAX_SILENCE_S,
    MAX_SPEED_MPH,
    MPH_PER_METRE_PER_SECOND,
    REPORT_INTERVAL_S,
)
from roadpulse.schemas import VEHICLE_CARRIAGEWAY_KEYS
from roadpulse.storage.scratch import materialize

# Map the gap between consecutive reports (seconds) to the position tolerance (metres). Regular
# steps are linked first; unmatched observations are then retried with irregular steps to allow for
# clock jitter and missing reports.
_REGULAR_STEPS = {30: 30}
_IRREGULAR_STEPS = {
    29: 100,
    30: 300,
    31: 100,
    59: 400,
    60: 600,
    61: 400,
    90: 900,
    120: 1200,
}

# Matching is partitioned by second and by road section of this length. Any real road fits in one
# section, and with at most one observation per metre, a section fits in one task.
_SECTION_M = 500_000

_OBSERVATION_KEY = (*VEHICLE_CARRIAGEWAY_KEYS, "time", "pos")
_MULTIPLE_REPORTS_COL = "_accompanied"


def find_shared_ids(reports: DataFrame, min_conflicts: int = 3) -> DataFrame:
    """Find ids used by multiple vehicles, with the time range and count of their conflicts.

    A conflict is a 30-second interval in which an id appears on two carriageways or at positions
    too far apart for one vehicle. A bad position or a road change causes an isolated conflict, so
    only sessions with at least `min_conflicts` conflicts count.
    """
    max_distance = f"{MAX_METRES_PER_SECOND} * {difference('max(time)', 'min(time)')}"
    has_conflict = (
        "min(xway) < max(xway) OR min(dir) < max(dir)"
        f" OR {difference('max(pos)', 'min(pos)')} > {max_distance}"
    )
    conflicts = (
        _with_multiple_reports_flag(reports)
        .filter(_MULTIPLE_REPORTS_COL)
        .groupBy(
            "vid", *alias_expressions(interval_no=bucket("time", REPORT_INTERVAL_S))
        )
        .agg(*alias_expressions(began="min(time)", conflict=has_conflict))
        .filter("conflict")
        .selectExpr("vid", "began AS time")
    )
    return (
        sessionize(conflicts, ["vid"], MAX_SILENCE_S, {"n": count_rows()})
        .filter(f"n >= {min_conflicts}")
        .groupBy("vid")
        .agg(
            *alias_expressions(
                first_conflict="min(time1)",
                last_conflict="max(time2)",
                conflicts="sum(n)",
            )
        )
    )


def with_tracks(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and add `shared` and `track_id`; `(vid, track_id)` identifies a vehicle.

    For a shared id, a track follows one vehicle along one carriageway, and `track_id` is the id of
    its first report. All reports with an unshared id are assigned to track 0.
    """
    unshared_reports, shared_reports = _split_by_shared_id(
        _with_multiple_reports_flag(reports)
    )
    deduplicated = unshared_reports.filter(f"NOT {_MULTIPLE_REPORTS_COL}").union(
        unshared_reports.filter(_MULTIPLE_REPORTS_COL).distinct()
    )
    return deduplicated.drop(_MULTIPLE_REPORTS_COL).unionByName(
        _assign_track_ids(shared_reports)
    )


def with_vehicle_keys(reports: DataFrame, *, reused: bool = False) -> DataFrame:
    """Replace `vid` with a composite vehicle key: a struct of `vid`, `shared` and `track_id`.

    Reports with unshared ids pass through without a shuffle or deduplication. Set `reused` if the
    result will be read more than once.
    """
    unshared_reports, shared_reports = _split_by_shared_id(reports)
    tracked = _assign_track_ids(shared_reports)
    return unshared_reports.unionByName(
        materialize(tracked, "tracks") if reused else tracked
    ).selectExpr(
        "* EXCEPT (vid, shared, track_id)", "struct(vid, shared, track_id) AS vid"
    )


def compute_tracked_avg_speed_fines(reports: DataFrame) -> DataFrame:
    """Compute average-speed fines, treating each track of a shared id as a separate vehicle."""
    keyed_reports = with_vehicle_keys(reports)
    return avg_speed_fines(keyed_reports).select(
        "time1", "time2", "vid.*", "xway", "dir", "avg_spd"
    )


def _with_multiple_reports_flag(reports: DataFrame) -> DataFrame:
    """Flag reports whose id may have multiple reports in the same 30-second interval.

    An existing flag column is left as is. False positives are possible, but unflagged reports (the
    majority) have no conflicts or duplicates and can skip the shuffle.

    Each id's intervals are stored in bitmaps, 64 per row. An interval seen an even number of times
    has at least two reports; if that accounts for all of a row's extra reports, its other intervals
    have exactly one.
    """
    if _MULTIPLE_REPORTS_COL in reports.columns:
        return reports
    interval_expr = f"nvl({bucket('time', REPORT_INTERVAL_S)}, 0) AS interval_no"
    bucketed_reports = reports.selectExpr("*", interval_expr)
    bitmask = "shiftleft(1L, int(interval_no & 63))"
    candidate_bitmaps = (
        bucketed_reports.groupBy(
            "vid", *alias_expressions(first_no="interval_no & -64")
        )
        .agg(
            *alias_expressions(
                n="count(*)",
                seen=f"bit_or({bitmask})",
                even=f"bit_or({bitmask}) ^ bit_xor({bitmask})",
            )
        )
        .filter("n > bit_count(seen)")
        .selectExpr(
            "vid",
            "first_no",
            "if(n = bit_count(seen) + bit_count(even), even, seen) AS bits",
        )
    )
    candidate_intervals = (
        materialize(candidate_bitmaps, "busy-intervals")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("getbit(bits, place) = 1")
        .selectExpr("vid", "first_no + place AS interval_no")
    )
    flagged = with_bloom_filter_flag(
        bucketed_reports,
        candidate_intervals,
        ["vid", "interval_no"],
        _MULTIPLE_REPORTS_COL,
    )
    return flagged.drop("interval_no")


def _split_by_shared_id(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reports into unshared ids (track 0) and shared ids (deduplicated and materialized)."""
    shared_ids = materialize(find_shared_ids(reports).select("vid"), "shared-ids")
    flagged = join_by_size(
        reports, shared_ids.selectExpr("vid", "true AS shared"), ["vid"], "left"
    )
    unshared_reports = flagged.filter("shared IS NULL").drop("shared")
    shared_reports = materialize(
        flagged.filter("shared").drop(_MULTIPLE_REPORTS_COL).distinct(),
        "shared-reports",
    )
    return (
        unshared_reports.selectExpr(
            *reports.columns, "false AS shared", "0L AS track_id"
        ),
        shared_reports,
    )


def _assign_track_ids(shared_reports: DataFrame) -> DataFrame:
    # Deduplicate re-sent reports into one observation so they are assigned to the same track.
    observations = materialize(
        shared_reports.groupBy(*_OBSERVATION_KEY).agg(
            *alias_expressions(node="min(report_id)", spd="min_by(spd, report_id)")
        ),
        "sightings",
    )
    tracks = find_roots(_with_parents(observations), _OBSERVATION_KEY)
    return shared_reports.join(
        tracks.selectExpr(*_OBSERVATION_KEY, "root AS track_id"), list(_OBSERVATION_KEY)
    )


def _with_parents(observations: DataFrame) -> DataFrame:
    """Add `parent`, the previous observation in the track, or null at the start of a track."""
    regular_links = materialize(
        _link_observations(observations, observations, _REGULAR_STEPS), "links"
    )
    parent_nodes = regular_links.selectExpr("parent AS node", "true AS continued")
    linked = materialize(
        observations.join(regular_links, "node", "left").join(
            parent_nodes, "node", "left"
        ),
        "chains",
    )
    irregular_links = _link_observations(
        linked.filter("continued IS NULL"),
        linked.filter("parent IS NULL"),
        _IRREGULAR_STEPS,
    ).withColumnRenamed("parent", "bridged_parent")
    return linked.join(
        materialize(irregular_links, "links"), "node", "left"
    ).selectExpr(*_OBSERVATION_KEY, "node", "nvl(parent, bridged_parent) AS parent")


def _link_observations(
    earlier: DataFrame, later: DataFrame, step_tolerances: Mapping[int, int]
) -> DataFrame:
    """Return one-to-one links from a `node` in `later` to its `parent` in `earlier`.

    Two reports from one vehicle have about the same position when each is extrapolated at its own
    speed to the midpoint in time. Sorting by that position makes candidates adjacent and avoids
    pairwise comparison. Competing candidates are ranked by tolerance plus position error, which
    favours tighter tolerances and closer matches.
    """
    stack_args = ", ".join(
        f"{step}, {tolerance}" for step, tolerance in step_tolerances.items()
    )
    half_step_distance = f"least(greatest(spd, 0), {MAX_SPEED_MPH}) / {MPH_PER_METRE_PER_SECOND}D * step / 2"
    extrapolated = (
        earlier.selectExpr("*", "true AS leads")
        .unionByName(later.selectExpr("*", "false AS leads"))
        .selectExpr(
            "*", f"stack({len(step_tolerances)}, {stack_args}) AS (step, tolerance)"
        )
        .selectExpr(
            *(*VEHICLE_CARRIAGEWAY_KEYS, "node", "leads", "step", "tolerance"),
            "bigint(time) + if(leads, step, 0) AS due",
            f"{DIRECTION_SIGN} * pos + if(leads, 1, -1) * {half_step_distance} AS point",
        )
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(VEHICLE_CARRIAGEWAY_KEYS)}, due, step, rint(point / {_SECTION_M})"
        " ORDER BY point, node)"
    )
    lag_exprs = (
        f"lag({name}) {over_clause} AS other_{name}"
        for name in ("node", "leads", "point")
    )
    candidates = (
        extrapolated.selectExpr("*", *lag_exprs)
        .filter("leads <> other_leads AND point - other_point <= tolerance")
        .selectExpr(
            "if(leads, other_node, node) AS node",
            "if(leads, node, other_node) AS parent",
            "tolerance + point - other_point AS cost",
        )
    )
    return (
        candidates.groupBy("node")
        .agg(*alias_expressions(best="min(struct(cost, parent))"))
        .groupBy("best.parent")
        .agg(*alias_expressions(node="min(struct(best.cost, node)).node"))
    )
