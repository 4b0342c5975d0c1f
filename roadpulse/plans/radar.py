"""Speed enforcement queries: posted limits, repeat offenders, fine notices and audits."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import sketches, speeding
from roadpulse.plans.definitions import with_report_ctes
from roadpulse.sources.tables import read_complete_reports, read_table


def posted_limit_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue a fine for each report above the speed limit in effect at its location and time."""
    limits = read_table(spark, data_dir, "speed_limits")
    return speeding.compute_posted_limit_fines(
        read_complete_reports(spark, data_dir), limits
    )


POSTED_LIMIT_FINES_SQL = with_report_ctes("""
    SELECT time, vid, r.xway, r.seg, r.dir, spd, coalesce(s.limit_mph, 90) AS limit_mph
    FROM reports r ASOF LEFT JOIN (
      SELECT DISTINCT ON (xway, dir, seg, valid_from) * FROM speed_limits ORDER BY limit_id DESC) s
    ON r.xway = s.xway AND r.dir = s.dir AND r.seg = s.seg AND time >= valid_from
    WHERE spd > coalesce(s.limit_mph, 90)""")


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize radar fines into speeding episodes, each counted as one offence."""
    return speeding.build_speeding_episodes(read_complete_reports(spark, data_dir))


SPEEDING_EPISODES_SQL = with_report_ctes("SELECT * FROM episodes")


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vehicles with three or more speeding offences within 24 hours."""
    return speeding.find_repeat_offenders(read_complete_reports(spark, data_dir))


REPEAT_OFFENDERS_SQL = with_report_ctes("""
    SELECT vid, min(time1) FILTER (tally >= 3) AS flagged_at, max(tally) AS peak_tally,
           count(*) AS offences
    FROM (SELECT *, count(*) OVER (PARTITION BY vid ORDER BY time1::BIGINT
                                   RANGE 86399 PRECEDING) AS tally
          FROM episodes)
    GROUP BY vid HAVING max(tally) >= 3""")


def fine_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fine to the vehicle's registered keeper as of the offence time."""
    registrations = read_table(spark, data_dir, "registrations")
    return speeding.build_fine_notices(
        read_complete_reports(spark, data_dir), registrations
    )


FINE_NOTICES_SQL = with_report_ctes("""
    SELECT f.*, keeper_id, nullif(lower(trim(vehicle_class, ' ')), '') AS vehicle_class
    FROM (SELECT 'speed' AS kind, vid, xway, dir, time AS offence_time, spd::DOUBLE AS mph
          FROM speeding
          UNION ALL SELECT 'average', vid, xway, dir, time1, avg_spd FROM fined) f
    ASOF LEFT JOIN (
      SELECT DISTINCT ON (vid, valid_from) * FROM registrations ORDER BY reg_id DESC) r
    ON f.vid = r.vid AND offence_time >= valid_from""")


def keeper_fine_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fines per registered keeper and day, so a fleet gets one consolidated statement."""
    return speeding.build_keeper_statements(fine_notices(spark, data_dir))


KEEPER_STATEMENTS_SQL = f"""
    SELECT keeper_id, floor(offence_time / 86400)::BIGINT AS day_no,
           count(DISTINCT vid) AS vehicles, count(*) FILTER (kind = 'speed') AS speed_fines,
           count(*) FILTER (kind = 'average') AS avg_speed_fines, max(mph) AS top_mph
    FROM ({FINE_NOTICES_SQL}) GROUP BY ALL"""


def speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fines and fined vehicles for each candidate speed limit from 50 to 120 mph."""
    return speeding.count_fines_by_limit(read_complete_reports(spark, data_dir))


FINES_BY_LIMIT_SQL = with_report_ctes("""
    WITH limits AS (SELECT unnest(range(50, 121, 5))::INT AS limit_mph)
    SELECT 'speed' AS kind, limit_mph, count(vid) AS fines, count(DISTINCT vid) AS vehicles
    FROM limits LEFT JOIN reports ON spd > limit_mph GROUP BY limit_mph
    UNION ALL SELECT 'average', limit_mph, count(vid), count(DISTINCT vid)
    FROM limits LEFT JOIN crossings ON avg_spd > limit_mph GROUP BY limit_mph""")


def fine_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 20 radar fines per expressway and day for manual review."""
    return speeding.sample_fines(read_complete_reports(spark, data_dir))


def approx_heavy_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: vehicle IDs with at least 0.2% of all radar fines."""
    return sketches.find_frequent_speeders(read_complete_reports(spark, data_dir))
