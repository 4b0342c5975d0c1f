"""Queries on accident extent, causes, traffic impact and detection quality."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import alerting, incidents
from roadpulse.plans.definitions import accident_alerts_sql, with_report_ctes
from roadpulse.sources.tables import read_complete_reports, read_table


def accident_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize stopped reports into incidents, with the time each vehicle moved again."""
    return incidents.detect_incidents_with_departure(
        read_complete_reports(spark, data_dir)
    )


INCIDENTS_SQL = with_report_ctes("""
    SELECT i.*, r.time AS moved_at
    FROM incidents i ASOF LEFT JOIN (SELECT * FROM reports WHERE spd > 0) r
    ON r.vid = i.vid AND r.xway = i.xway AND r.dir = i.dir AND i.time2 < r.time""")


def multi_vehicle_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents where several vehicles were stopped at one position at overlapping times."""
    return incidents.detect_pile_ups(read_complete_reports(spark, data_dir))


PILE_UPS_SQL = with_report_ctes("""
    WITH openers AS (
      SELECT xway, dir, pos, time1 AS began FROM incidents i WHERE NOT EXISTS (
        SELECT * FROM incidents e
        WHERE (e.xway, e.dir, e.pos) = (i.xway, i.dir, i.pos)
          AND e.time1 < i.time1 AND e.time2 >= i.time1))
    SELECT i.xway, i.dir, i.pos, began, max(time2) AS ended, count(DISTINCT vid) AS vehicles,
           first(vid ORDER BY time1, vid) AS first_vid
    FROM incidents i ASOF JOIN openers o
    ON i.xway = o.xway AND i.dir = o.dir AND i.pos = o.pos AND time1 >= began
    GROUP BY ALL HAVING vehicles >= 2""")


def late_accident_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accident alerts to add or retract after including late-arriving reports."""
    return alerting.find_late_corrections(read_complete_reports(spark, data_dir))


LATE_CORRECTIONS_SQL = with_report_ctes(f"""
    WITH punctual AS (SELECT * FROM stopped WHERE received::BIGINT - time <= 300)
    SELECT * EXCLUDE (complete), count(*) FILTER (NOT complete) AS before_count,
           count(*) FILTER (complete) AS after_count
    FROM (SELECT *, true AS complete FROM alerts
          UNION ALL SELECT *, false FROM {accident_alerts_sql("punctual")})
    GROUP BY ALL HAVING before_count <> after_count""")


def speeding_before_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the vehicle's speed fines in the ten minutes before each accident."""
    return incidents.summarize_prior_speeding(read_complete_reports(spark, data_dir))


SPEEDING_BEFORE_SQL = with_report_ctes("""
    SELECT i.vid, i.xway, i.dir, i.seg, i.pos, time1, count(s.time) AS fines,
           max(s.time) AS last_fine_time, max(s.spd) AS top_spd
    FROM incidents i LEFT JOIN speeding s
    ON s.vid = i.vid AND time1::BIGINT - s.time BETWEEN 1 AND 600 GROUP BY ALL""")


def accident_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean speed of upstream traffic before and after each accident."""
    return incidents.compute_speed_impact(read_complete_reports(spark, data_dir))


SPEED_IMPACT_SQL = with_report_ctes("""
    SELECT i.vid, i.xway, i.dir, i.seg, i.pos, time1,
           count(*) FILTER (time < time1) AS reports_before,
           avg(spd) FILTER (time < time1) AS mean_spd_before,
           count(*) FILTER (time >= time1) AS reports_after,
           avg(spd) FILTER (time >= time1) AS mean_spd_after
    FROM (SELECT *, seg - unnest(range(3)) * if(dir = 0, 1, -1) AS approach FROM incidents) i
    LEFT JOIN reports r ON r.xway = i.xway AND r.dir = i.dir AND r.seg = approach
      AND r.vid <> i.vid AND time::BIGINT - time1 BETWEEN -600 AND 599
    GROUP BY ALL""")


def accident_detection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accident detector against crashes confirmed in the patrol logs."""
    patrol_logs = read_table(spark, data_dir, "patrol_logs")
    return alerting.audit_accident_detection(
        read_complete_reports(spark, data_dir), patrol_logs
    )


DETECTION_AUDIT_SQL = with_report_ctes("""
    SELECT log_id, count(time2) AS alerts, min(time2) AS first_alert_time,
           logged_at::BIGINT - min(time2) AS lead_s
    FROM patrol_logs p LEFT JOIN alerts a ON a.xway = p.xway AND a.dir = p.dir
      AND abs(a.pos::BIGINT - p.pos) <= 300 AND abs(time2::BIGINT - logged_at) <= 900
    WHERE crash GROUP BY log_id, logged_at""")


def accident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each secondary accident back to the root of its incident chain."""
    return incidents.build_incident_chains(read_complete_reports(spark, data_dir))


INCIDENT_CHAINS_SQL = with_report_ctes("""
    WITH RECURSIVE numbered AS (
      SELECT *, row_number() OVER (ORDER BY vid, xway, dir, seg, pos, time1) AS id FROM incidents),
    linked AS (
      SELECT i.id, first(p.id ORDER BY p.time1 DESC, p.vid, p.seg, p.pos) AS parent
      FROM numbered i LEFT JOIN numbered p ON p.xway = i.xway AND p.dir = i.dir
        AND (p.seg::BIGINT - i.seg) * if(i.dir = 0, 1, -1) BETWEEN 0 AND 2
        AND i.time1::BIGINT - p.time1 BETWEEN 1 AND 1800
      GROUP BY i.id),
    chains AS (
      SELECT id, id AS root, 0 AS depth FROM linked WHERE parent IS NULL
      UNION ALL SELECT l.id, root, depth + 1 FROM chains c JOIN linked l ON l.parent = c.id)
    SELECT i.vid, i.xway, i.dir, i.seg, i.pos, i.time1, depth, r.vid AS root_vid,
           r.seg AS root_seg, r.pos AS root_pos, r.time1 AS root_time1
    FROM chains c JOIN numbered i ON i.id = c.id JOIN numbered r ON r.id = c.root""")
