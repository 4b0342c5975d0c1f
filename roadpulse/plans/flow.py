"""Traffic flow queries across the road network."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import sketches, traffic
from roadpulse.plans.definitions import COMPLETE_REPORTS, with_report_ctes
from roadpulse.plans.outputs import resolve_output_dir
from roadpulse.sources.tables import read_complete_reports
from roadpulse.storage.scratch import write_table


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's reports into trips with distance and average speed."""
    return traffic.sessionize_trips(read_complete_reports(spark, data_dir))


VEHICLE_TRIPS_SQL = with_report_ctes(
    """
    SELECT *, span_m / nullif(time2::BIGINT - time1, 0) * 2.23694::DOUBLE AS avg_spd FROM trips"""
)


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips between each entry and exit segment."""
    return traffic.compute_origin_destination_flows(
        read_complete_reports(spark, data_dir)
    )


ORIGIN_DESTINATION_FLOWS_SQL = with_report_ctes("""
    SELECT xway, dir, entry_seg, exit_seg, count(*) AS trips, count(DISTINCT vid) AS vehicles,
           avg(time2::BIGINT - time1) AS mean_duration_s
    FROM trips GROUP BY ALL""")


def segment_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, speed, stopped reports and speeding per segment and five-minute window."""
    return traffic.summarize_segment_traffic(read_complete_reports(spark, data_dir))


SEGMENT_TRAFFIC_SQL = with_report_ctes("""
    SELECT xway, dir, seg, floor(time / 300)::BIGINT * 300 AS slot_start, count(*) AS reports,
           count(DISTINCT vid) AS vehicles, count(*) FILTER (spd = 0) AS stopped_reports,
           count(*) FILTER (spd > 90) AS speed_fines, avg(spd) AS mean_spd
    FROM reports GROUP BY ALL""")


def segment_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's exact median, 85th and 95th percentile speed."""
    return traffic.compute_segment_speed_percentiles(
        read_complete_reports(spark, data_dir)
    )


SEGMENT_SPEED_PERCENTILES_SQL = with_report_ctes("""
    SELECT xway, dir, seg, n AS reports, speeds[(50 * n + 99) // 100] AS p50,
           speeds[(85 * n + 99) // 100] AS p85, speeds[(95 * n + 99) // 100] AS p95
    FROM (SELECT xway, dir, seg, count(*) AS n, list(spd ORDER BY spd) AS speeds
          FROM reports WHERE spd > 0 GROUP BY ALL)""")


def harsh_braking_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segments with harsh braking events."""
    return traffic.find_harsh_braking_segments(read_complete_reports(spark, data_dir))


HARSH_BRAKING_SQL = with_report_ctes(
    """
    SELECT xway, dir, seg, count(*) AS moves, count(*) FILTER (lost >= 30) AS harsh_moves,
           count(DISTINCT vid) FILTER (lost >= 30) AS vehicles, max(lost) AS worst_drop
    FROM (SELECT *, lag(spd::BIGINT) OVER w - spd AS lost FROM reports
          WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time, report_id)
          QUALIFY time::BIGINT - lag(time) OVER w BETWEEN 1 AND 30)
    GROUP BY ALL HAVING harsh_moves > 0""",
    reports=f"SELECT DISTINCT * FROM ({COMPLETE_REPORTS})",
)


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic jams as connected components of slow segments across space and time."""
    return traffic.detect_jams(read_complete_reports(spark, data_dir))


JAMS_SQL = with_report_ctes("""
    WITH RECURSIVE slow AS (
      SELECT *, row_number() OVER (ORDER BY xway, dir, slot, seg) AS id FROM (
        SELECT xway, dir, seg, floor(time / 300)::BIGINT * 300 AS slot, count(*) AS n
        FROM reports GROUP BY ALL HAVING avg(spd) < 30)),
    touching AS (
      SELECT a.id, b.id AS other FROM slow a JOIN slow b ON a.xway = b.xway AND a.dir = b.dir
        AND abs(a.seg::BIGINT - b.seg) <= 1 AND abs(a.slot - b.slot) <= 300),
    reached AS (
      SELECT id, id AS origin FROM touching GROUP BY id HAVING min(other) = id
      UNION SELECT other, origin FROM reached JOIN touching USING (id))
    SELECT xway, dir, min(slot) AS first_slot, first(seg ORDER BY slot, seg) AS first_seg,
           max(slot) AS last_slot, min(seg) AS min_seg, max(seg) AS max_seg, count(*) AS cells,
           sum(n)::BIGINT AS reports
    FROM slow JOIN (SELECT id, min(origin) AS jam FROM reached GROUP BY id) USING (id)
    GROUP BY xway, dir, jam""")


def corridor_journey_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate end-to-end travel time for each departure from time-dependent segment speeds."""
    return traffic.estimate_journey_times(read_complete_reports(spark, data_dir))


JOURNEY_TIMES_SQL = with_report_ctes("""
    WITH RECURSIVE speeds AS MATERIALIZED (
      SELECT xway, dir, seg, floor(time / 300)::BIGINT * 300 AS slot,
             greatest(floor(avg(spd)), 5)::INT AS mph
      FROM reports WHERE dir IN (0, 1) AND seg BETWEEN 0 AND 99 GROUP BY xway, dir, seg, slot),
    journeys AS (
      SELECT DISTINCT xway, dir, slot AS depart, 0 AS driven, 0::BIGINT AS journey_s,
             NULL::INT AS slowest_spd
      FROM speeds
      UNION ALL
      SELECT j.xway, j.dir, depart, driven + 1, journey_s + ceil(3600 / coalesce(mph, 60))::BIGINT,
             least(slowest_spd, coalesce(mph, 60))
      FROM journeys j LEFT JOIN speeds s ON s.xway = j.xway AND s.dir = j.dir
        AND seg = if(j.dir = 0, driven, 99 - driven)
        AND slot = floor((depart + journey_s) / 300)::BIGINT * 300
      WHERE driven < 100)
    SELECT * EXCLUDE (driven) FROM journeys WHERE driven = 100""")


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly sketches to `vehicle_sketches` and estimate distinct vehicles and speeders."""
    hourly_sketches = sketches.build_hourly_vehicle_sketches(
        read_complete_reports(spark, data_dir)
    )
    stored_sketches = write_table(
        hourly_sketches, f"{resolve_output_dir(spark, output_dir)}/vehicle_sketches"
    )
    return sketches.estimate_distinct_vehicles(stored_sketches)
