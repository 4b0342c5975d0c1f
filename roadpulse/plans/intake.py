"""Report ingestion and data quality checks for the source files and feed."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import quality
from roadpulse.jobs.archive import compact_reports, ingest_lines
from roadpulse.plans.definitions import CHECKED_LINES, PARSED_LINES, with_report_ctes
from roadpulse.plans.outputs import resolve_output_dir
from roadpulse.schemas import REPORT_FIELDS
from roadpulse.sources.tables import read_complete_reports, read_table
from roadpulse.sources.text import find_malformed_lines


def ingest_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw lines into a typed table, writing malformed lines to a quarantine table."""
    lines = read_table(spark, data_dir, "report_lines")
    return ingest_lines(lines, resolve_output_dir(spark, output_dir)).select(
        "line_id", *REPORT_FIELDS
    )


INGESTED_REPORTS_SQL = f"SELECT * EXCLUDE (file_name, line_no) FROM ({PARSED_LINES})"


def validate_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file passes strict validation, and its first malformed line if not."""
    return quality.validate_files(read_table(spark, data_dir, "report_lines"))


FILE_VERDICTS_SQL = f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT valid) AS bad_lines,
           min(line_no) FILTER (NOT valid) AS first_bad_line_no, bool_and(valid) AS accepted
    FROM ({CHECKED_LINES}) GROUP BY file_name"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every malformed line with its rejection reason, so the producer can fix it."""
    return find_malformed_lines(read_table(spark, data_dir, "report_lines")).drop(
        "line"
    )


REJECTED_LINES_SQL = f"""
    SELECT line_id, file_name, line_no,
           CASE WHEN line = '' THEN 'blank'
                WHEN len(fields) < 8 THEN 'too_few_fields'
                WHEN regexp_full_match(fields[field_no], '[+-]?[0-9]+') THEN 'out_of_range'
                ELSE 'not_integer' END AS reason,
           CASE WHEN len(fields) >= 8 THEN field_no::INT END AS field_no
    FROM ({CHECKED_LINES}) WHERE NOT valid"""


def out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that are out of event-time order within their file."""
    return quality.find_out_of_order_lines(read_table(spark, data_dir, "report_lines"))


OUT_OF_ORDER_LINES_SQL = f"""
    SELECT *, high_time::BIGINT - time AS behind_s FROM (
      SELECT line_id, file_name, line_no, time,
             max(time) OVER (PARTITION BY file_name ORDER BY line_no
                             RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS high_time
      FROM ({PARSED_LINES}))
    WHERE time < high_time"""


def dedupe_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archive into a table with the latest report per vehicle and second."""
    return compact_reports(
        read_complete_reports(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


LATEST_REPORTS_SQL = with_report_ctes("""
    SELECT vid, time, report_id, spd, xway, lane, dir, seg, pos, copies, conflicting
    FROM (SELECT DISTINCT ON (vid, time) * FROM reports ORDER BY received DESC, report_id DESC)
    JOIN (SELECT vid, time, count(*) AS copies,
                 count(DISTINCT (spd, xway, lane, dir, seg, pos)) > 1 AS conflicting
          FROM reports GROUP BY ALL) USING (vid, time)""")


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid, late and duplicate reports per expressway and arrival hour."""
    return quality.summarize_feed_quality(
        read_table(spark, data_dir, "position_reports")
    )


FEED_QUALITY_SQL = """
    SELECT xway, floor(received / 3600)::BIGINT AS hour_no, count(*) AS reports,
           count(*) - count(DISTINCT report_id) AS repeated,
           count(*) FILTER (list_count([time, vid, spd, xway, lane, dir, seg, pos]) < 8)
             AS incomplete,
           count(*) FILTER (spd < 0 OR spd > 200 OR lane < 0 OR lane > 4 OR dir < 0 OR dir > 1
                            OR seg < 0 OR seg > 99) AS out_of_range,
           count(*) FILTER (seg <> floor(pos / 1609)) AS misplaced,
           count(*) FILTER (received::BIGINT - time > 300) AS late,
           count(*) FILTER (time > received) AS ahead
    FROM position_reports GROUP BY ALL"""


def implausible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position changes that imply a physically implausible speed."""
    return quality.find_implausible_moves(read_complete_reports(spark, data_dir))


IMPLAUSIBLE_MOVES_SQL = with_report_ctes("""
    SELECT report_id, lag(report_id) OVER w AS prev_report_id, vid, xway, time,
           time::BIGINT - lag(time) OVER w AS gap_s, abs(pos::BIGINT - lag(pos) OVER w) AS jump_m
    FROM (SELECT DISTINCT * FROM reports)
    WINDOW w AS (PARTITION BY vid, xway ORDER BY time, report_id)
    QUALIFY jump_m > 90 * gap_s""")


def lateness_allowance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zone reports a stream would drop as late for each candidate watermark delay."""
    return quality.count_late_reports_by_watermark(
        read_complete_reports(spark, data_dir)
    )


LATENESS_BY_ALLOWANCE_SQL = with_report_ctes("""
    WITH lags AS (
      SELECT vid, max(time::BIGINT) OVER (ORDER BY received RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
                  - time AS lag_s
      FROM zone_reports WHERE time <= received)
    SELECT allowance_s, (SELECT count(*) FROM lags) AS reports,
           count(vid) AS late_reports, count(DISTINCT vid) AS late_vehicles
    FROM unnest([0, 1, 5, 30, 300, 3600]) AS allowances (allowance_s)
    LEFT JOIN lags ON lag_s > allowance_s GROUP BY allowance_s""")
