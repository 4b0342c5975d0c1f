"""Streaming jobs replayed over the archive, stopping and restarting between input batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadpulse.detectors.accidents import ARRIVAL_ORDER
from roadpulse.jobs.alerts import read_alerts, start_alerts, start_monitored_alerts
from roadpulse.plans.definitions import (
    COMPLETE_REPORTS,
    accident_alerts_sql,
    sessionize_sql,
    with_report_ctes,
)
from roadpulse.rules import HOUR_S
from roadpulse.sources.tables import read_table
from roadpulse.storage.alert_files import ACCIDENTS, AVG_SPEED_FINES, SPEED_FINES
from roadpulse.streaming import accidents, cleaning, fines, monitors
from roadpulse.streaming.replay import replay_lines, replay_reports
from roadpulse.streaming.runs import StreamingJob, StreamRun, streaming_session
from roadpulse.streaming.time_warnings import TIME_WARNINGS


def stream_traffic_alerts_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the streaming alerts job on archived lines replayed as text files in event-time order."""
    lines = read_table(streaming_session(spark), data_dir, "report_lines")
    job = partial(start_alerts, strict=False)
    return read_alerts(spark, replay_lines(lines, job, output_dir).output_dir)


def stream_monitored_alerts_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all three detectors on a single read of the feed and return out-of-order warnings."""
    run = _replay(spark, data_dir, "received", start_monitored_alerts, output_dir)
    return run.read_table(spark, TIME_WARNINGS)


TIME_WARNINGS_SQL = with_report_ctes("""
    SELECT branch, report_id, vid, time, high.t AS high_time, high.id AS high_report_id,
           high.v AS high_vid, high.t::BIGINT - time AS behind_s
    FROM (SELECT *, max({t: time, early: -place, id: report_id, v: vid})
                      OVER (PARTITION BY branch ORDER BY place) AS high
          FROM (SELECT *, row_number() OVER (ORDER BY received, report_id) AS place
                FROM (SELECT 'speed' AS branch, * FROM speeding
                      UNION SELECT 'zone', * FROM zone_reports)))
    WHERE time < high.t""")


def stream_speed_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Issue each radar fine as its report arrives."""
    run = _replay(spark, data_dir, "received", fines.start_speed_radar, output_dir)
    return SPEED_FINES.read(spark, run.output_dir)


def stream_avg_speed_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Issue each average-speed fine when its session closes, on a feed in event-time order."""
    run = _replay(spark, data_dir, "time", fines.start_avg_speed_control, output_dir)
    return AVG_SPEED_FINES.read(spark, run.output_dir)


def stream_avg_speed_late_cutoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Issue average-speed fines on an out-of-order feed, with five minutes of allowed lateness."""
    job = fines.start_avg_speed_control_with_cutoff
    run = _replay(spark, data_dir, "received", job, output_dir)
    return AVG_SPEED_FINES.read(spark, run.output_dir)


PUNCTUAL_AVG_SPEED_FINES_SQL = with_report_ctes(
    "SELECT time1, time2, vid, xway, dir, avg_spd FROM fined",
    reports=f"{COMPLETE_REPORTS} AND received::BIGINT - time BETWEEN 0 AND 300",
)


def stream_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit accident alerts, counting each vehicle's stopped reports in arrival order."""
    counter = accidents.StopCounter(order=ARRIVAL_ORDER)
    job = partial(accidents.start_accident_reporter, counter=counter)
    return ACCIDENTS.read(
        spark, _replay(spark, data_dir, "received", job, output_dir).output_dir
    )


ACCIDENTS_BY_ARRIVAL_SQL = with_report_ctes(
    f"SELECT * FROM {accident_alerts_sql('stopped', order='received, report_id')}"
)


def stream_accidents_expiring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit accident alerts, expiring a stop's state after an hour without a stopped report."""
    counter = accidents.StopCounter(forget_after_s=HOUR_S)
    job = partial(accidents.start_accident_reporter, counter=counter)
    return ACCIDENTS.read(
        spark, _replay(spark, data_dir, "time", job, output_dir).output_dir
    )


EXPIRING_ACCIDENTS_SQL = with_report_ctes(
    f"SELECT * FROM {accident_alerts_sql(sessionize_sql('stopped', 'vid, pos', 3600), 'vid, pos, run')}"
)


def stream_accident_warnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warn moving vehicles of an accident just reported in their segment or the four ahead."""
    run = _replay(
        spark, data_dir, "time", accidents.start_accident_warnings, output_dir
    )
    return run.read_table(spark, accidents.WARNINGS)


ACCIDENT_WARNINGS_SQL = with_report_ctes("""
    SELECT DISTINCT ON (report_id) report_id, r.vid, time, r.xway, r.dir, r.seg,
           a.seg AS accident_seg, time2 AS alert_time
    FROM reports r JOIN (SELECT *, unnest(range(5)) AS distance FROM alerts) a
    ON a.xway = r.xway AND a.dir = r.dir AND r.seg = a.seg - distance * if(a.dir = 0, 1, -1)
      AND a.vid <> r.vid AND time::BIGINT - time2 BETWEEN 1 AND 60
    WHERE spd > 0 ORDER BY distance, time2 DESC""")


def stream_dedupe_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the report stream into the clean reports table."""
    run = _replay(spark, data_dir, "received", cleaning.start_deduplication, output_dir)
    return run.read_table(spark, cleaning.CLEAN_REPORTS)


DISTINCT_REPORTS_SQL = with_report_ctes("""
    SELECT time, vid, spd, xway, lane, dir, seg, pos, min(received) AS first_received
    FROM reports WHERE received::BIGINT - time BETWEEN 0 AND 3600 GROUP BY ALL""")


def stream_vehicle_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each vehicle's last known position and radar fine count."""
    run = _replay(
        spark, data_dir, "received", monitors.start_vehicle_tracking, output_dir
    )
    return monitors.get_vehicle_table(spark, run).read()


VEHICLE_STATE_SQL = with_report_ctes(
    """
    SELECT vid, time, spd, xway, lane, dir, seg, pos, count(*) OVER vehicle AS reports,
           count(*) FILTER (spd > 90) OVER vehicle AS speed_fines
    FROM reports WINDOW vehicle AS (PARTITION BY vid)
    QUALIFY row_number() OVER (PARTITION BY vid ORDER BY time DESC, report_id DESC) = 1"""
)


def stream_zone_speeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate zone traffic over five-minute windows that slide every minute."""
    run = _replay(spark, data_dir, "time", monitors.start_zone_speeds, output_dir)
    return run.read_table(spark, monitors.ZONE_SPEEDS)


ZONE_SPEEDS_SQL = with_report_ctes("""
    SELECT xway, dir, window_start, count(*) AS reports, count(DISTINCT vid) AS vehicles,
           count(*) FILTER (spd > 90) AS speed_fines, avg(spd) AS mean_spd
    FROM (SELECT *, (floor(time / 60)::BIGINT - unnest(range(5))) * 60 AS window_start
          FROM zone_reports)
    GROUP BY ALL""")


def stream_silent_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a vehicle stops reporting without having left the road."""
    run = _replay(spark, data_dir, "time", monitors.start_silence_watch, output_dir)
    return run.read_table(spark, monitors.SILENT_VEHICLES)


SILENT_VEHICLES_SQL = with_report_ctes(
    """
    SELECT vid, time, spd, xway, dir, seg, pos FROM reports
    QUALIFY lane <> 4 AND coalesce(
      lead(time::BIGINT) OVER (PARTITION BY vid ORDER BY time, report_id) - time > 120, true)"""
)


def _replay(
    spark: SparkSession,
    data_dir: str,
    order_by: str,
    job: StreamingJob,
    output_dir: str | None,
) -> StreamRun:
    archived_reports = read_table(
        streaming_session(spark), data_dir, "position_reports"
    )
    return replay_reports(archived_reports, order_by, job, output_dir)
