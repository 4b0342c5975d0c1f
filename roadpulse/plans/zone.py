"""Query plans for average-speed enforcement and control zone analytics."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import sketches, zones
from roadpulse.functions.road import DELAY
from roadpulse.jobs.fine_ledger import FineLedger
from roadpulse.plans.definitions import (
    COMPLETE_REPORTS,
    sessionize_sql,
    with_report_ctes,
)
from roadpulse.plans.outputs import resolve_output_dir
from roadpulse.rules import DAY_S, HOUR_S, REPORT_INTERVAL_S
from roadpulse.sources.tables import read_complete_reports, read_table

SECOND_LOAD_FROM = 25 * DAY_S + 8 * HOUR_S


def zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per zone visit with the fields used by the average-speed rule."""
    return zones.build_zone_visits(read_complete_reports(spark, data_dir))


ZONE_SESSIONS_SQL = with_report_ctes("SELECT * EXCLUDE (run) FROM sessions")


def avg_speed_fines_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fines from true crossing speeds and flag those the standard rule misses."""
    return zones.compute_true_speed_fines(read_complete_reports(spark, data_dir))


TRUE_SPEED_FINES_SQL = with_report_ctes("""
    SELECT time1, time2, vid, xway, dir, true_spd AS avg_spd, crossings.avg_spd <= 60 AS missed
    FROM crossings WHERE true_spd > 60""")


def multi_zone_avg_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average-speed fines for all configured zones."""
    control_zones = read_table(spark, data_dir, "control_zones")
    return zones.compute_multi_zone_fines(
        read_complete_reports(spark, data_dir), control_zones
    )


MULTI_ZONE_FINES_SQL = with_report_ctes(
    f"""
    WITH inside AS (
      SELECT * FROM reports JOIN control_zones USING (xway)
      WHERE seg BETWEEN first_seg AND last_seg AND first_seg < last_seg)
    SELECT zone_id, min(time) AS time1, max(time) AS time2, vid, xway, dir,
           ((max(pos)::BIGINT - min(pos)) // nullif(max(time)::BIGINT - min(time), 0))
             * 2.23694::DOUBLE AS avg_spd,
           limit_mph
    FROM {sessionize_sql("inside", "zone_id, vid, dir", 30)}
    GROUP BY zone_id, vid, xway, dir, limit_mph, run
    HAVING bool_or(seg = first_seg) AND bool_or(seg = last_seg) AND avg_spd > limit_mph"""
)


def incremental_avg_speed_fines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: int = SECOND_LOAD_FROM,
) -> DataFrame:
    """Build the fines table in three incremental loads and return its change log.

    Loads 1 and 2 contain the on-time reports received before and at or after `second_load_from`,
    respectively. Load 3 backfills reports delayed by more than 30 s. Loads already committed to
    `output_dir` are skipped.
    """
    reports = read_complete_reports(spark, data_dir)
    load_no_expr = (
        f"if({DELAY} > {REPORT_INTERVAL_S}, 3, if(received < {second_load_from}, 1, 2))"
    )
    ledger = FineLedger(spark, resolve_output_dir(spark, output_dir))
    for load_no in (1, 2, 3):
        ledger.apply(load_no, reports.filter(f"{load_no_expr} = {load_no}"))
    return ledger.changes()


_FINES_AFTER_EACH_LOAD = " UNION ALL ".join(
    "("
    + with_report_ctes(
        f"SELECT {load_no} AS load_no, * FROM fined",
        reports=f"""{COMPLETE_REPORTS} AND {load_no} >= CASE
            WHEN received::BIGINT - time > 30 THEN 3 WHEN received < 2188800 THEN 1 ELSE 2 END""",
    )
    + ")"
    for load_no in (1, 2, 3)
)

FINE_CHANGES_SQL = f"""
    WITH standing AS ({_FINES_AFTER_EACH_LOAD})
    SELECT load_no,
           CASE WHEN was.time2 IS NULL THEN 'insert' WHEN now.time2 IS NULL THEN 'delete'
                ELSE 'update' END AS action,
           time1, coalesce(now.time2, was.time2) AS time2, vid, xway, dir,
           coalesce(now.avg_spd, was.avg_spd) AS avg_spd
    FROM standing now
    FULL JOIN (SELECT * REPLACE (load_no + 1 AS load_no) FROM standing WHERE load_no < 3) was
    USING (load_no, vid, xway, dir, time1)
    WHERE now.time2 IS DISTINCT FROM was.time2 OR now.avg_spd IS DISTINCT FROM was.avg_spd"""


def double_fined_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossings with both a radar fine and an average-speed fine."""
    return zones.find_double_fined_crossings(read_complete_reports(spark, data_dir))


DOUBLE_FINED_CROSSINGS_SQL = with_report_ctes(
    """
    SELECT time1, time2, vid, xway, dir, avg_spd, count(*) AS radar_fines,
           min(time) AS first_radar_time, max(spd) AS top_spd
    FROM fined JOIN session_reports USING (vid, xway, dir, run) WHERE spd > 90 GROUP BY ALL"""
)


def doubtful_avg_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find average-speed fines inconsistent with their source reports, so they can be withheld."""
    return zones.find_inconsistent_fines(read_complete_reports(spark, data_dir))


DOUBTFUL_FINES_SQL = with_report_ctes("""
    SELECT time1, time2, vid, xway, dir, avg_spd, max(spd) AS top_spd,
           count(*) FILTER (seg <> floor(pos / 1609)) AS misplaced_reports,
           avg_spd > 200 AS impossible, top_spd <= 60 AS uncorroborated
    FROM fined JOIN session_reports USING (vid, xway, dir, run)
    GROUP BY time1, time2, vid, xway, dir, avg_spd
    HAVING misplaced_reports > 0 OR impossible OR uncorroborated""")


def avg_speed_fine_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source reports for each average-speed fine as an audit trail for appeals."""
    return zones.get_fine_evidence(read_complete_reports(spark, data_dir))


FINE_EVIDENCE_SQL = with_report_ctes(
    """
    SELECT report_id, vid, xway, dir, time1, avg_spd,
           row_number() OVER (PARTITION BY vid, xway, dir, run
                              ORDER BY time, report_id)::INT AS seq_no,
           time, seg, pos, spd
    FROM fined JOIN session_reports USING (vid, xway, dir, run)""",
    reports=f"SELECT DISTINCT * FROM ({COMPLETE_REPORTS})",
)


def zone_hourly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly visit, crossing and fine counts and crossing-time percentiles for the zone."""
    return zones.compute_hourly_zone_metrics(read_complete_reports(spark, data_dir))


HOURLY_PERFORMANCE_SQL = with_report_ctes(
    """
    SELECT * EXCLUDE (durations), durations[(50 * crossings + 99) // 100] AS p50_s,
           durations[(95 * crossings + 99) // 100] AS p95_s
    FROM (SELECT xway, dir, floor(time1 / 3600)::BIGINT AS hour_no, count(*) AS sessions,
                 count(duration) AS crossings, count(*) FILTER (avg_spd > 60) AS fines,
                 list(duration ORDER BY duration NULLS LAST) AS durations
          FROM sessions LEFT JOIN crossings USING (vid, xway, dir, time1) GROUP BY ALL)"""
)


def zone_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent vehicles in the zone."""
    return zones.compute_peak_occupancy(read_complete_reports(spark, data_dir))


PEAK_OCCUPANCY_SQL = with_report_ctes("""
    SELECT xway, dir, sum(entering)::BIGINT AS sessions, max(present) AS peak_vehicles,
           first(moment ORDER BY present DESC, moment)::INT AS peak_time
    FROM (SELECT xway, dir, moment, count(*) AS present, count_if(moment = time1) AS entering
          FROM (SELECT *, unnest(generate_series(time1, time2)) AS moment FROM sessions)
          GROUP BY ALL)
    GROUP BY ALL""")


def zone_deterrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's speed before, inside and after the zone."""
    return zones.compute_speeds_around_zone(read_complete_reports(spark, data_dir))


SPEEDS_AROUND_ZONE_SQL = with_report_ctes("""
    SELECT vid, xway, dir, time1, time2,
           avg(spd) FILTER (NOT inside AND time1::BIGINT - time BETWEEN 1 AND 180) AS spd_before,
           avg(spd) FILTER (inside AND time BETWEEN time1 AND time2) AS spd_inside,
           avg(spd) FILTER (NOT inside AND time::BIGINT - time2 BETWEEN 1 AND 180) AS spd_after
    FROM crossings JOIN (SELECT *, seg BETWEEN 52 AND 56 AS inside FROM reports)
    USING (vid, xway, dir) GROUP BY ALL""")


def approx_crossing_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of true zone crossing speeds."""
    return sketches.estimate_crossing_speed_quantiles(
        read_complete_reports(spark, data_dir)
    )
