"""Small test cases with hand-computed results, covering both sides of each boundary."""

import pytest

from roadpulse.plans import alerts, flow, intake, radar, safety, zone
from tests.support import (
    make_trip_reports,
    report,
    collect_sorted_rows,
    make_stopped_reports,
    write_tables,
)

MPS_TO_MPH = 2.23694
REST_OF_LINE = ",1,1,1,1,1,1,1"


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that queries the given tables and collects the named columns as sorted rows."""

    def run_query(query, columns, reports=(), **tables):
        data_dir = write_tables(tmp_path, position_reports=reports, **tables)
        return collect_sorted_rows(query(spark, data_dir), *columns.split())

    return run_query


def make_standstill_reports(start_time, vid, **fields):
    return make_stopped_reports(
        start_time, start_time + 30, start_time + 60, start_time + 90, vid=vid, **fields
    )


def make_crossing_reports(start_time, distance_m, vid, duration_s=30, **fields):
    return make_trip_reports(
        (start_time, 52, 0),
        (start_time + duration_s, 56, distance_m),
        vid=vid,
        **fields,
    )


def make_speed_reports(*points, vid=1, **fields):
    """Build reports for one vehicle from `(time, spd)` points."""
    return [report(time, vid, spd=spd, **fields) for time, spd in points]


def make_raw_line_rows(**lines_by_file):
    rows = [
        (file_name, *numbered_line)
        for file_name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


class TestSafety:
    def test_accident_incidents(self, answer):
        reports = make_stopped_reports(0, 120, 240, 360) + make_speed_reports(
            (100, 9), (360, 9), (9_000, 9), (9_001, 9)
        )
        reports += [
            report(500, dir=1),
            *make_stopped_reports(0, 30, 60, 181, vid=2),
            *make_stopped_reports(5, 5, 5, 5, vid=3),
        ]
        reports += make_standstill_reports(0, 4) + make_speed_reports(
            (89, 9), (92, 9), (91, 9), vid=4
        )
        assert answer(
            safety.accident_incidents, "vid time1 time2 reports moved_at", reports
        ) == [
            (1, 0, 360, 4, 9_000),
            (3, 5, 5, 4, None),
            (4, 0, 90, 4, 91),
        ]

    def test_multi_vehicle_accidents(self, answer):
        reports = (
            make_standstill_reports(0, 3)
            + make_standstill_reports(0, 2)
            + make_standstill_reports(90, 1)
            + make_standstill_reports(181, 4)
        )
        columns = "began ended vehicles first_vid"
        assert answer(safety.multi_vehicle_accidents, columns, reports) == [
            (0, 180, 3, 2)
        ]

    def test_late_accident_corrections(self, answer):
        reports = (
            make_stopped_reports(0, 30, 90)
            + make_stopped_reports(120, received=420)
            + make_stopped_reports(60, received=361)
        )
        columns = "time1 time2 before_count after_count"
        assert answer(
            safety.late_accident_corrections,
            columns,
            reports + make_standstill_reports(0, 2),
        ) == [
            (0, 90, 0, 1),
            (0, 120, 1, 0),
            (30, 120, 0, 1),
        ]

    def test_speeding_before_accidents(self, answer):
        reports = (
            make_standstill_reports(1000, 1)
            + make_standstill_reports(1000, 2)
            + make_speed_reports((400, 120), xway=5)
        )
        reports += make_speed_reports((399, 130), (500, 90), (999, 91), (1000, 140))
        columns = "vid fines last_fine_time top_spd"
        expected = [(1, 2, 999, 120), (2, 0, None, None)]
        assert answer(safety.speeding_before_accidents, columns, reports) == expected

    def test_accident_speed_impact(self, answer):
        reports = (
            make_standstill_reports(1000, 1)
            + make_speed_reports((900, 99))
            + make_trip_reports((500, 7, 0), (500, 11, 0), vid=2)
        )
        reports += make_speed_reports((399, 99), (400, 60), (1000, 0), vid=3, seg=8)
        reports += make_speed_reports((999, 40), (1599, 30), (1600, 99), vid=4)
        reports += make_standstill_reports(1000, 5, dir=1) + make_trip_reports(
            (500, 12, 0), (1100, 9, 0), vid=6, dir=1
        )
        columns = "vid reports_before mean_spd_before reports_after mean_spd_after"
        expected = [(1, 2, 50, 2, 15), (5, 1, 50, 0, None)]
        assert answer(safety.accident_speed_impact, columns, reports) == expected

    def test_accident_detection_audit(self, answer):
        patrol_calls = [
            (990, 0, 1300),
            (991, 0, 700),
            (100, 0, 1301),
            (100, None, 1000),
            (50, 0, 1000),
        ]
        logs = [
            (log_id, time, None, 0, direction, pos, True, None)
            for log_id, (time, direction, pos) in enumerate(patrol_calls)
        ]
        logs += [
            (8, 100, 1, 0, 0, 1000, False, None),
            (9, 100, 1, 0, 0, 1000, None, None),
        ]
        reports = make_stopped_reports(0, 30, 60, 90, 120, pos=1000)
        assert answer(
            safety.accident_detection_audit, "", reports, patrol_logs=logs
        ) == [
            (0, 2, 90, 900),
            (1, 1, 120, 871),
            (2, 0, None, None),
            (3, 0, None, None),
            (4, 2, 90, -40),
        ]

    def test_accident_chains(self, answer):
        reports = make_standstill_reports(0, 1, seg=14) + make_standstill_reports(
            1800, 2, seg=12
        )
        reports += make_standstill_reports(1801, 3) + make_standstill_reports(3602, 4)
        for start_time, vid, seg in [(0, 7, 10), (0, 6, 10), (1, 8, 12), (2, 9, 9)]:
            reports += make_standstill_reports(start_time, vid, seg=seg, dir=1)
        assert answer(safety.accident_chains, "vid depth root_vid", reports) == [
            *[(1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 0, 4)],
            *[(6, 0, 6), (7, 0, 7), (8, 1, 6), (9, 0, 9)],
        ]


class TestFlow:
    def test_vehicle_trips(self, answer):
        reports = make_trip_reports((0, 10, 0), spd=91) + make_trip_reports(
            (120, 11, 2400), spd=0
        )
        reports += make_trip_reports((120, 12, 1200), (241, 13, 9), spd=90)
        assert answer(flow.vehicle_trips, "", reports) == [
            (1, 0, 0, 0, 120, 10, 12, 3, 1, 1, 2400, 20 * MPS_TO_MPH),
            (1, 0, 0, 241, 241, 13, 13, 1, 0, 0, 0, None),
        ]

    def test_origin_destination_flows(self, answer):
        reports = make_trip_reports(
            (0, 10, 0), (30, 12, 0), (1000, 10, 0), (1090, 12, 0)
        )
        reports += (
            make_trip_reports((0, 10, 0), (120, 12, 0), vid=2) + [report(0, vid=3)] * 2
        )
        expected = [(0, 0, 10, 10, 1, 1, 0), (0, 0, 10, 12, 3, 2, 80)]
        assert answer(flow.origin_destination_flows, "", reports) == expected

    def test_segment_traffic(self, answer):
        reports = make_speed_reports(
            (-1, 10), (0, 0), (299, 91), (300, 90)
        ) + make_speed_reports((150, 89), vid=2)
        assert answer(flow.segment_traffic, "", reports) == [
            (0, 0, 10, -300, 1, 1, 0, 0, 10),
            (0, 0, 10, 0, 3, 2, 1, 1, 60),
            (0, 0, 10, 300, 1, 1, 0, 0, 90),
        ]

    def test_segment_speed_percentiles(self, answer):
        reports = [report(0, spd=spd) for spd in range(21)] + make_speed_reports(
            (0, 5), (0, 9), (0, 7), seg=11
        )
        expected = [(0, 0, 10, 20, 10, 17, 19), (0, 0, 11, 3, 7, 9, 9)]
        assert answer(flow.segment_speed_percentiles, "", reports) == expected

    def test_harsh_braking_segments(self, answer):
        reports = make_speed_reports((0, 80), seg=9) + make_speed_reports(
            (30, 50), (60, 21)
        )
        reports += (
            make_speed_reports((0, 90), (31, 10), vid=2)
            + make_speed_reports((299, 99), (300, 1), vid=3) * 2
        )
        reports += make_speed_reports((0, 50), (30, 50), vid=4, seg=20)
        assert answer(flow.harsh_braking_segments, "", reports) == [
            (0, 0, 10, 3, 2, 2, 98)
        ]

    def test_jam_clusters(self, answer):
        cells = [(0, 10), (299, 10), (300, 11), (600, 10), (600, 9), (300, 13)]
        reports = [report(time, seg=seg, spd=29) for time, seg in cells]
        assert answer(
            flow.jam_clusters, "", [*reports, report(300, seg=12, spd=30)]
        ) == [
            (0, 0, 0, 10, 600, 9, 11, 4, 5),
            (0, 0, 300, 13, 300, 13, 13, 1, 1),
        ]

    def test_corridor_journey_times(self, answer):
        reports = make_speed_reports((0, 12), (0, 13), seg=0) + make_speed_reports(
            (0, 1), (300, 70), seg=1
        )
        reports += (
            make_stopped_reports(0, seg=99, dir=1)
            + make_stopped_reports(900, seg=100)
            + make_stopped_reports(900, dir=2)
        )
        assert answer(
            flow.corridor_journey_times, "dir depart journey_s slowest_spd", reports
        ) == [
            (0, 0, 300 + 52 + 98 * 60, 12),
            (0, 300, 60 + 52 + 98 * 60, 60),
            (1, 0, 720 + 99 * 60, 5),
        ]


class TestRadar:
    def test_posted_limit_fines(self, answer):
        speed_limits = [
            (1, 0, 0, 10, 100, 30),
            (2, 0, 0, 10, 100, 50),
            (3, 0, 0, 10, 200, None),
        ]
        reports = make_speed_reports(
            (99, 91), (99, 60), (100, 50), (100, 51), (200, 90), (200, 91)
        )
        fines = answer(
            radar.posted_limit_fines,
            "time spd limit_mph",
            reports,
            speed_limits=speed_limits,
        )
        assert fines == [(99, 91, 90), (100, 51, 50), (200, 91, 90)]

    def test_speeding_episodes(self, answer):
        reports = make_speed_reports((0, 91), seg=12) + make_speed_reports(
            (60, 50), (120, 99), (200, 90), (241, 95)
        )
        expected = [
            (1, 0, 0, 0, 120, 10, 12, 99, 2),
            (1, 0, 0, 241, 241, 10, 10, 95, 1),
        ]
        assert answer(radar.speeding_episodes, "", reports) == expected

    def test_repeat_offenders(self, answer):
        times_by_vid = {
            1: (0, 1000, 86_399, 500_000),
            2: (0, 1000, 86_400),
            4: (0, 120, 240),
        }
        reports = [
            report(time, vid, spd=91)
            for vid in times_by_vid
            for time in times_by_vid[vid]
        ]
        reports += [report(5, vid=3, spd=91, xway=xway) for xway in range(3)]
        assert answer(radar.repeat_offenders, "", reports) == [
            (1, 86_399, 3, 4),
            (3, 5, 3, 3),
        ]

    def test_fine_notices(self, answer):
        registrations = [(1, 1, 100, 7, "bus"), *[(2, 1, 100, 8, " Van ")] * 2]
        registrations += [(3, 1, 200, None, ""), (4, 1, 201, 9, "car")]
        reports = make_speed_reports((99, 95), (100, 96)) + make_crossing_reports(
            200, 900, 1
        )
        columns = "kind offence_time mph keeper_id vehicle_class"
        assert answer(
            radar.fine_notices, columns, reports, registrations=registrations
        ) == [
            ("average", 200, 30 * MPS_TO_MPH, None, None),
            ("speed", 99, 95, None, None),
            ("speed", 100, 96, 8, "van"),
        ]

    def test_keeper_fine_statements(self, answer):
        registrations = [(1, 1, 0, 7, "car"), (2, 2, 0, 7, "car")]
        reports = (
            make_speed_reports((86_399, 91))
            + make_crossing_reports(0, 1500, 2)
            + make_speed_reports((86_400, 95), vid=2)
        )
        reports += make_speed_reports((0, 99), vid=3)
        assert answer(
            radar.keeper_fine_statements, "", reports, registrations=registrations
        ) == [
            (None, 0, 1, 1, 0, 99),
            (7, 0, 2, 1, 1, 50 * MPS_TO_MPH),
            (7, 1, 1, 1, 0, 95),
        ]

    def test_speed_limit_sweep(self, answer):
        reports = (
            make_speed_reports((0, 55), (0, 56))
            + make_speed_reports((0, 51), vid=2)
            + make_crossing_reports(0, 750, 3)
        )
        expected = [("average", 50, 1, 1), ("average", 55, 1, 1)]
        expected += [("speed", 50, 3, 2), ("speed", 55, 1, 1)]
        expected += [
            (kind, limit, 0, 0)
            for kind in ("average", "speed")
            for limit in range(60, 121, 5)
        ]
        assert answer(radar.speed_limit_sweep, "", reports) == sorted(expected)


class TestZone:
    def test_avg_speed_fines_exact(self, answer):
        reports = (
            make_crossing_reports(0, 804, 1)
            + make_crossing_reports(0, 805, 2)
            + make_crossing_reports(0, 810, 3)
        )
        expected = [(2, 805 / 30 * MPS_TO_MPH, True), (3, 27 * MPS_TO_MPH, False)]
        assert (
            answer(zone.avg_speed_fines_exact, "vid avg_spd missed", reports)
            == expected
        )

    def test_multi_zone_avg_speed_fines(self, answer):
        zones = [(1, 0, 52, 56, 60), (2, 0, 52, 54, 70), (3, 0, 54, 56, 70)]
        zones += [(4, 0, 56, 52, 1), (5, 1, 52, 56, 1), (6, 0, 52, 56, None)]
        reports = make_trip_reports((0, 52, 0), (30, 54, 1200), (60, 56, 1800))
        columns = "zone_id avg_spd"
        fines = answer(
            zone.multi_zone_avg_speed_fines, columns, reports, control_zones=zones
        )
        assert fines == [(1, 30 * MPS_TO_MPH), (2, 40 * MPS_TO_MPH)]

    def test_double_fined_crossings(self, answer):
        reports = make_trip_reports((0, 52, 0), spd=90) + make_trip_reports(
            (10, 54, 0), spd=95
        )
        reports += make_trip_reports((30, 56, 900), spd=91) + make_trip_reports(
            (40, 57, 999), spd=130
        )
        reports += make_crossing_reports(0, 900, 2) + make_crossing_reports(
            0, 100, 3, spd=99
        )
        columns = "vid radar_fines first_radar_time top_spd"
        assert answer(zone.double_fined_crossings, columns, reports) == [(1, 2, 10, 95)]

    def test_doubtful_avg_speed_fines(self, answer):
        constant_speed_points = [
            (30 * n, (85_000 + 900 * n) // 1609, 85_000 + 900 * n) for n in range(7)
        ]
        reports = make_trip_reports(
            (0, 52, 85_000), (30, 56, 90_400), spd=99
        ) + make_crossing_reports(0, 900, 4, spd=70)
        reports += make_trip_reports(
            *constant_speed_points, vid=2, spd=60
        ) + make_trip_reports(*constant_speed_points, vid=3, spd=61)
        columns = "vid misplaced_reports impossible uncorroborated"
        expected = [(1, 0, True, False), (2, 0, False, True), (4, 2, False, False)]
        assert answer(zone.doubtful_avg_speed_fines, columns, reports) == expected

    def test_avg_speed_fine_evidence(self, answer):
        reports = (
            make_trip_reports((30, 56, 900), (0, 52, 0), (30, 55, 800), (61, 56, 950))
            * 2
        )
        reports += make_crossing_reports(0, 100, 2)
        expected = [(1, 0, 52), (2, 30, 56), (3, 30, 55)]
        assert (
            answer(zone.avg_speed_fine_evidence, "seq_no time seg", reports) == expected
        )

    def test_hourly_performance(self, answer):
        reports = (
            make_crossing_reports(3599, 900, 1, 10)
            + make_crossing_reports(0, 100, 2, 20)
            + make_crossing_reports(0, 100, 3, 30)
        )
        reports += [report(5, vid=4, seg=52), report(3600, vid=5, seg=56)]
        expected = [(0, 0, 0, 4, 3, 1, 20, 30), (0, 0, 1, 1, 0, 0, None, None)]
        assert answer(zone.zone_hourly_performance, "", reports) == expected

    def test_peak_occupancy(self, answer):
        reports = make_crossing_reports(0, 1, 1) + make_crossing_reports(30, 1, 2)
        reports += [
            report(60, vid=3, seg=54),
            report(61, vid=4, seg=54),
            report(30, vid=5, seg=57),
        ]
        assert answer(zone.zone_peak_occupancy, "", reports) == [(0, 0, 4, 2, 30)]

    def test_deterrence(self, answer):
        reports = (
            make_crossing_reports(200, 1, 1)
            + make_crossing_reports(200, 1, 2)
            + make_speed_reports((100, 1), seg=54)
        )
        reports += make_speed_reports((19, 1), (20, 80), (199, 90), (200, 1))
        reports += make_speed_reports((230, 1), (231, 60), (410, 70), (411, 1))
        columns = "spd_before spd_inside spd_after"
        assert answer(zone.zone_deterrence, columns, reports) == [
            (None, 50, None),
            (85, 50, 65),
        ]


class TestOverviews:
    def test_vehicle_alert_profile(self, answer):
        reports = (
            make_stopped_reports(0, 1, 2, 3, 4)
            + make_stopped_reports(5, 6, 7, pos=1)
            + make_crossing_reports(100, 900, 1, spd=91)
        )
        reports += make_speed_reports((0, 90), vid=2)
        expected = [(1, 10, 91, 2, 1, 2), (2, 1, 90, 0, 0, 0)]
        assert answer(alerts.vehicle_alert_profile, "", reports) == expected

    def test_alert_rollup(self, answer):
        reports = (
            make_speed_reports((3599, 91))
            + make_crossing_reports(3590, 900, 2)
            + make_standstill_reports(0, 3, dir=1)
        )
        assert answer(alerts.alert_rollup, "", reports) == [
            *[(None, None, None, 1, 1, 1), (0, None, None, 1, 1, 1)],
            *[(0, 0, None, 1, 1, 0), (0, 0, 0, 1, 0, 0), (0, 0, 1, 0, 1, 0)],
            *[(0, 1, None, 0, 0, 1), (0, 1, 0, 0, 0, 1)],
        ]

    def test_alert_hotspots(self, answer):
        vehicle_locations = [(1, 0, 9), (2, 0, 9), *[(1, 0, 8)] * 3, (1, 1, 1)]
        vehicle_locations += [(1, 0, 7), (1, 0, 6), (1, 0, 5)]
        reports = [
            report(0, vid, dir=direction, seg=seg, spd=91)
            for vid, direction, seg in vehicle_locations
        ]
        ranking = answer(
            alerts.alert_hotspots,
            "kind rank_no seg",
            reports + make_standstill_reports(0, 3),
        )
        speed_hotspots = [
            ("speed", *ranked_segment)
            for ranked_segment in enumerate([9, 8, 5, 6, 7], 1)
        ]
        assert ranking == [("accident", 1, 10), *speed_hotspots]


class TestIntake:
    # The malformed lines in these tests are synthetic.
    def test_validate_report_files(self, answer):
        lines = make_raw_line_rows(
            a=[f"+01{REST_OF_LINE},x", "", f" 1{REST_OF_LINE}"],
            A=[f"2147483647{REST_OF_LINE}"],
            b=[f"2147483648{REST_OF_LINE}"],
        )
        expected = [
            ("A", 1, 0, None, True),
            ("a", 3, 2, 2, False),
            ("b", 1, 1, 1, False),
        ]
        assert answer(intake.validate_report_files, "", report_lines=lines) == expected

    def test_out_of_order_lines(self, answer):
        times = ["10", "10", "99.0", "4", "9"]
        lines = make_raw_line_rows(
            a=[time + REST_OF_LINE for time in times], b=[f"1{REST_OF_LINE}"]
        )
        columns = "line_no time high_time behind_s"
        expected = [(4, 4, 10, 6), (5, 9, 10, 1)]
        assert (
            answer(intake.out_of_order_lines, columns, report_lines=lines) == expected
        )

    def test_feed_quality(self, answer):
        reports = [report(0, received=300, spd=200)] * 2 + [
            report(0, received=301, spd=201)
        ]
        reports += [
            report(5, received=4, pos=0),
            report(0, lane=None),
            report(3600, xway=None),
        ]
        expected = [(None, 1, 1, 0, 1, 0, 0, 0, 0), (0, 0, 5, 1, 1, 1, 1, 1, 1)]
        assert answer(intake.feed_quality, "", reports) == expected

    def test_implausible_moves(self, answer):
        reports = (
            make_trip_reports((0, 0, 0), (10, 0, 900))
            + make_trip_reports((20, 0, 1801), dir=1) * 2
        )
        reports += make_trip_reports(
            (20, 0, 1802), (9_000, 0, 900_000)
        ) + make_trip_reports((21, 0, 99_999), xway=1)
        expected = [(20, 0, 1), (20, 10, 901), (9_000, 8_980, 898_198)]
        assert (
            answer(intake.implausible_moves, "time gap_s jump_m", reports) == expected
        )

    def test_lateness_allowance_audit(self, answer):
        arrivals = [
            (1000, 1, 1000),
            (0, 2, 1000),
            (999, 3, 1001),
            (970, 3, 1002),
            (699, 4, 5000),
        ]
        reports = [
            report(time, vid, seg=54, received=received)
            for time, vid, received in arrivals
        ]
        reports += [report(9_999, seg=54, received=999), report(4000, seg=51)]
        assert answer(intake.lateness_allowance_audit, "", reports) == [
            *[(0, 5, 3, 2), (1, 5, 2, 2), (5, 5, 2, 2)],
            *[(30, 5, 1, 1), (300, 5, 1, 1), (3600, 5, 0, 0)],
        ]
