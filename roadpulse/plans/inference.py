"""Inference queries: predictions, anomaly scores and vehicle tracks.

The predictive models train on data before `cutoff` and predict on data from `cutoff` onwards.
"""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.analytics import tracks
from roadpulse.models.crashes import predict_crash_probabilities
from roadpulse.models.crossing_times import predict_crossing_times
from roadpulse.models.driving_styles import cluster_driving_styles
from roadpulse.models.speed_forecast import forecast_speeds
from roadpulse.models.unusual_trips import score_trips
from roadpulse.plans.definitions import sessionize_sql, with_report_ctes
from roadpulse.rules import DAY_S
from roadpulse.sources.tables import read_complete_reports, read_table

DEFAULT_CUTOFF = 25 * DAY_S


def crash_classifier(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the crash probability for each patrol call-out."""
    patrol_logs = read_table(spark, data_dir, "patrol_logs")
    return predict_crash_probabilities(
        patrol_logs, read_complete_reports(spark, data_dir), cutoff
    )


def crossing_time_model(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each vehicle's crossing duration at zone entry."""
    return predict_crossing_times(read_complete_reports(spark, data_dir), cutoff)


def segment_speed_forecast(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each segment's mean speed for the next five minutes."""
    return forecast_speeds(read_complete_reports(spark, data_dir), cutoff)


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles by speed, speed variability and speeding."""
    return cluster_driving_styles(read_complete_reports(spark, data_dir))


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's anomaly score against the baseline for its location and time."""
    return score_trips(read_complete_reports(spark, data_dir))


def shared_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs used by several vehicles concurrently, which makes their fines unreliable."""
    return tracks.find_shared_ids(read_complete_reports(spark, data_dir))


SHARED_IDS_SQL = with_report_ctes(f"""
    WITH conflicts AS (
      SELECT vid, min(r.time) AS time FROM reports r GROUP BY vid, floor(r.time / 30)
      HAVING count(DISTINCT (xway, dir)) > 1
          OR max(pos)::BIGINT - min(pos) > 90 * (max(r.time)::BIGINT - min(r.time)))
    SELECT vid, min(time) AS first_conflict, max(time) AS last_conflict, count(*) AS conflicts
    FROM (SELECT * FROM {sessionize_sql("conflicts", "vid", 120)}
          QUALIFY count(*) OVER (PARTITION BY vid, run) >= 3)
    GROUP BY vid""")


def shared_id_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reports with a shared or cloned ID into one track per vehicle."""
    return tracks.with_tracks(read_complete_reports(spark, data_dir))


def tracked_avg_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average-speed fines, evaluating each track of a shared ID separately."""
    return tracks.compute_tracked_avg_speed_fines(
        read_complete_reports(spark, data_dir)
    )
