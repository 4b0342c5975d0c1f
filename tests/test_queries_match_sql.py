"""Test every query that can be expressed in SQL against its reference SQL statement."""

import pytest

from roadpulse.plans import alerts, flow, inference, intake, live, radar, safety, zone
from roadpulse.streaming.replay import MIN_BATCHES_SETTING
from tests.support import assert_matches_sql, run_sql

SQL_BY_QUERY = {
    alerts.speed_fines: alerts.SPEED_FINES_SQL,
    alerts.avg_speed_fines: alerts.AVG_SPEED_FINES_SQL,
    alerts.accidents: alerts.ACCIDENTS_SQL,
    alerts.traffic_alerts_job: alerts.ALL_ALERTS_SQL,
    alerts.vehicle_alert_profile: alerts.VEHICLE_ALERT_PROFILE_SQL,
    alerts.alert_rollup: alerts.ALERT_ROLLUP_SQL,
    alerts.alert_hotspots: alerts.ALERT_HOTSPOTS_SQL,
    intake.ingest_reports: intake.INGESTED_REPORTS_SQL,
    intake.validate_report_files: intake.FILE_VERDICTS_SQL,
    intake.rejected_lines: intake.REJECTED_LINES_SQL,
    intake.out_of_order_lines: intake.OUT_OF_ORDER_LINES_SQL,
    intake.dedupe_reports: intake.LATEST_REPORTS_SQL,
    intake.feed_quality: intake.FEED_QUALITY_SQL,
    intake.implausible_moves: intake.IMPLAUSIBLE_MOVES_SQL,
    intake.lateness_allowance_audit: intake.LATENESS_BY_ALLOWANCE_SQL,
    radar.posted_limit_fines: radar.POSTED_LIMIT_FINES_SQL,
    radar.speeding_episodes: radar.SPEEDING_EPISODES_SQL,
    radar.repeat_offenders: radar.REPEAT_OFFENDERS_SQL,
    radar.fine_notices: radar.FINE_NOTICES_SQL,
    radar.keeper_fine_statements: radar.KEEPER_STATEMENTS_SQL,
    radar.speed_limit_sweep: radar.FINES_BY_LIMIT_SQL,
    zone.zone_sessions: zone.ZONE_SESSIONS_SQL,
    zone.avg_speed_fines_exact: zone.TRUE_SPEED_FINES_SQL,
    zone.multi_zone_avg_speed_fines: zone.MULTI_ZONE_FINES_SQL,
    zone.incremental_avg_speed_fines: zone.FINE_CHANGES_SQL,
    zone.double_fined_crossings: zone.DOUBLE_FINED_CROSSINGS_SQL,
    zone.doubtful_avg_speed_fines: zone.DOUBTFUL_FINES_SQL,
    zone.avg_speed_fine_evidence: zone.FINE_EVIDENCE_SQL,
    zone.zone_hourly_performance: zone.HOURLY_PERFORMANCE_SQL,
    zone.zone_peak_occupancy: zone.PEAK_OCCUPANCY_SQL,
    zone.zone_deterrence: zone.SPEEDS_AROUND_ZONE_SQL,
    safety.accident_incidents: safety.INCIDENTS_SQL,
    safety.multi_vehicle_accidents: safety.PILE_UPS_SQL,
    safety.late_accident_corrections: safety.LATE_CORRECTIONS_SQL,
    safety.speeding_before_accidents: safety.SPEEDING_BEFORE_SQL,
    safety.accident_speed_impact: safety.SPEED_IMPACT_SQL,
    safety.accident_detection_audit: safety.DETECTION_AUDIT_SQL,
    safety.accident_chains: safety.INCIDENT_CHAINS_SQL,
    flow.vehicle_trips: flow.VEHICLE_TRIPS_SQL,
    flow.origin_destination_flows: flow.ORIGIN_DESTINATION_FLOWS_SQL,
    flow.segment_traffic: flow.SEGMENT_TRAFFIC_SQL,
    flow.segment_speed_percentiles: flow.SEGMENT_SPEED_PERCENTILES_SQL,
    flow.harsh_braking_segments: flow.HARSH_BRAKING_SQL,
    flow.jam_clusters: flow.JAMS_SQL,
    flow.corridor_journey_times: flow.JOURNEY_TIMES_SQL,
    inference.shared_vehicle_ids: inference.SHARED_IDS_SQL,
    live.stream_traffic_alerts_job: alerts.ALL_ALERTS_SQL,
    live.stream_monitored_alerts_job: live.TIME_WARNINGS_SQL,
    live.stream_speed_fines: alerts.SPEED_FINES_SQL,
    live.stream_avg_speed_fines: alerts.AVG_SPEED_FINES_SQL,
    live.stream_avg_speed_late_cutoff: live.PUNCTUAL_AVG_SPEED_FINES_SQL,
    live.stream_accidents: live.ACCIDENTS_BY_ARRIVAL_SQL,
    live.stream_accidents_expiring: live.EXPIRING_ACCIDENTS_SQL,
    live.stream_accident_warnings: live.ACCIDENT_WARNINGS_SQL,
    live.stream_dedupe_reports: live.DISTINCT_REPORTS_SQL,
    live.stream_vehicle_state: live.VEHICLE_STATE_SQL,
    live.stream_zone_speeds: live.ZONE_SPEEDS_SQL,
    live.stream_silent_vehicles: live.SILENT_VEHICLES_SQL,
}

pytestmark = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, SQL_BY_QUERY[query])


@pytest.mark.usefixtures("as_if_huge")
def test_matches_sql_on_edge_cases_with_forced_skew_handling(
    spark, awkward_dir, configure, query
):
    configure(MIN_BATCHES_SETTING, 3)
    configure("spark.sql.session.timeZone", "America/New_York")
    assert run_sql(awkward_dir, SQL_BY_QUERY[query]).num_rows > 0
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])


def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, SQL_BY_QUERY[query])
