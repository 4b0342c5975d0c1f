"""Queries for the three alert types: individual detectors, the batch job and summaries."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import overview
from roadpulse.detectors import average_speed, radar
from roadpulse.detectors.accidents import accident_alerts
from roadpulse.jobs.alerts import read_alerts, run_alerts
from roadpulse.plans.definitions import PARSED_LINES, with_report_ctes
from roadpulse.plans.outputs import resolve_output_dir
from roadpulse.sources.tables import read_complete_reports, read_table
from roadpulse.sources.text import append_lines
from roadpulse.storage.alert_files import (
    ACCIDENTS,
    AVG_SPEED_FINES,
    SPEED_FINES,
    AlertFile,
)
from roadpulse.storage.scratch import scratch_folder


def speed_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fine every report faster than 90 mph, replacing `speedfines.csv`."""
    return _write_and_read_back(
        radar.speed_fines(read_complete_reports(spark, data_dir)),
        SPEED_FINES,
        output_dir,
    )


SPEED_FINES_SQL = with_report_ctes(
    "SELECT time, vid, xway, seg, dir, spd FROM speeding"
)


def avg_speed_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fine every zone crossing that averages over 60 mph, replacing `avgspeedfines.csv`."""
    fines = average_speed.avg_speed_fines(read_complete_reports(spark, data_dir))
    return _write_and_read_back(fines, AVG_SPEED_FINES, output_dir)


AVG_SPEED_FINES_SQL = with_report_ctes(
    "SELECT time1, time2, vid, xway, dir, avg_spd FROM fined"
)


def accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert from a vehicle's fourth stopped report at one position, replacing `accidents.csv`."""
    return _write_and_read_back(
        accident_alerts(read_complete_reports(spark, data_dir)), ACCIDENTS, output_dir
    )


ACCIDENTS_SQL = with_report_ctes("SELECT * FROM alerts")


def traffic_alerts_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export archived lines to text files and run the alerts job, quarantining malformed lines."""
    output_dir = resolve_output_dir(spark, output_dir)
    with scratch_folder(spark, "report-files") as staging_dir:
        append_lines(read_table(spark, data_dir, "report_lines"), staging_dir.path)
        run_alerts(spark, staging_dir.path, output_dir, strict=False)
    return read_alerts(spark, output_dir)


ALL_ALERTS_SQL = with_report_ctes(
    """
    SELECT kind, time1, time2, vid, xway, seg, dir, pos, spd, avg_spd FROM (
      SELECT 'speed' AS kind, time AS time1, vid, xway, seg, dir, spd FROM speeding
      UNION ALL BY NAME SELECT 'average' AS kind, time1, time2, vid, xway, dir, avg_spd FROM fined
      UNION ALL BY NAME SELECT 'accident' AS kind, * FROM alerts)""",
    reports=PARSED_LINES,
)


def vehicle_alert_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vehicle's alerts from all three detectors."""
    return overview.build_vehicle_profiles(read_complete_reports(spark, data_dir))


VEHICLE_ALERT_PROFILE_SQL = with_report_ctes("""
    SELECT vid, count(*) AS reports, max(spd) AS top_spd, count(*) FILTER (spd > 90) AS speed_fines,
           (SELECT count(*) FROM fined f WHERE f.vid = r.vid) AS avg_speed_fines,
           (SELECT count(*) FROM alerts a WHERE a.vid = r.vid) AS accident_alerts
    FROM reports r GROUP BY vid""")


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts by expressway, direction and hour, with subtotals."""
    return overview.build_alert_rollup(read_complete_reports(spark, data_dir))


ALERT_ROLLUP_SQL = with_report_ctes("""
    SELECT xway, dir, hour_no, count(*) FILTER (kind = 'speed') AS speed_fines,
           count(*) FILTER (kind = 'average') AS avg_speed_fines,
           count(*) FILTER (kind = 'accident') AS accident_alerts
    FROM (SELECT *, floor(time / 3600)::BIGINT AS hour_no FROM (
            SELECT 'speed' AS kind, xway, dir, time FROM speeding
            UNION ALL SELECT 'average', xway, dir, time2 FROM fined
            UNION ALL SELECT 'accident', xway, dir, time2 FROM alerts))
    GROUP BY ROLLUP (xway, dir, hour_no)""")


def alert_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each expressway's top five segments for speeding and for accidents."""
    return overview.find_alert_hotspots(read_complete_reports(spark, data_dir))


ALERT_HOTSPOTS_SQL = with_report_ctes("""
    SELECT kind, xway,
           row_number() OVER (PARTITION BY kind, xway
                              ORDER BY vehicles DESC, alerts DESC, dir, seg)::INT AS rank_no,
           dir, seg, vehicles, alerts
    FROM (SELECT kind, xway, dir, seg, count(DISTINCT vid) AS vehicles, count(*) AS alerts
          FROM (SELECT 'speed' AS kind, xway, dir, seg, vid FROM speeding
                UNION ALL SELECT 'accident', xway, dir, seg, vid FROM alerts)
          GROUP BY ALL)
    QUALIFY rank_no <= 5""")


def _write_and_read_back(
    alerts: DataFrame, output: AlertFile, output_dir: str | None
) -> DataFrame:
    output_dir = resolve_output_dir(alerts.sparkSession, output_dir)
    output.write(alerts, output_dir)
    return output.read(alerts.sparkSession, output_dir)
