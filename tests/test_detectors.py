"""Tests for the speed, average speed and accident detectors using hand-computed results."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadpulse import Zone, accident_alerts, avg_speed_fines, speed_fines, zone_sessions
from roadpulse.detectors.accidents import ARRIVAL_ORDER
from tests.support import (
    INT_MAX,
    INT_MIN,
    make_trip_reports,
    create_df,
    report,
    collect_sorted_rows,
    make_stopped_reports,
)

MPS_TO_MPH = 2.23694


class TestSpeedRadar:
    def test_fines_every_report_above_the_limit(self, spark):
        speeding = report(0, vid=2, spd=91, xway=3, dir=1, seg=20)
        reports = create_df(
            spark,
            [report(0, spd=90), speeding, speeding, report(60, vid=4, spd=255, lane=4)],
        )
        assert collect_sorted_rows(speed_fines(reports)) == [
            (0, 2, 3, 20, 1, 91),
            (0, 2, 3, 20, 1, 91),
            (60, 4, 0, 10, 0, 255),
        ]

    def test_supports_custom_speed_limit(self, spark):
        reports = create_df(spark, [report(0, spd=70), report(30, spd=71)])
        assert collect_sorted_rows(speed_fines(reports, limit_mph=70), "spd") == [(71,)]


class TestAverageSpeed:
    CASES = {
        "a gap of 30 s stays": (
            [(0, 52, 1000), (30, 54, 1900), (60, 56, 2800)],
            [(0, 60, 30)],
        ),
        "a gap of 31 s splits": ([(0, 52, 1000), (30, 54, 2200), (61, 56, 3400)], []),
        "ends in either order": (
            [(0, 56, 3400), (30, 54, 2200), (60, 52, 1000)],
            [(0, 60, 40)],
        ),
        "one end is not enough": ([(0, 52, 1000), (30, 55, 3000)], []),
        "26.98 m/s is cut to 26": ([(0, 52, 1000), (30, 54, 1800), (60, 56, 2619)], []),
        "27 m/s is fined": (
            [(0, 52, 1000), (30, 54, 1800), (60, 56, 2620)],
            [(0, 60, 27)],
        ),
        "reports outside are ignored": (
            [(0, 51, 0), (30, 52, 1000), (60, 56, 2000), (90, 57, 9000)],
            [(30, 60, 33)],
        ),
        "reports outside bridge no gap": (
            [(0, 52, 1000), (30, 57, 2200), (60, 56, 3400)],
            [],
        ),
        "two crossings are two fines": (
            [(0, 52, 1000), (30, 56, 1840), (600, 52, 1000), (630, 56, 1870)],
            [(0, 30, 28), (600, 630, 29)],
        ),
        "the outermost positions count": (
            [(0, 52, 1500), (30, 52, 1000), (60, 56, 3800), (90, 56, 3000)],
            [(0, 90, 31)],
        ),
        "no time passes": ([(0, 52, 1000), (0, 56, 3000)], []),
        "nothing overflows": (
            [(INT_MAX - 1, 52, INT_MIN), (INT_MAX, 56, INT_MAX)],
            [(INT_MAX - 1, INT_MAX, 2**32 - 1)],
        ),
    }

    @pytest.mark.parametrize("case", CASES)
    def test_returns_expected_fines(self, spark, case):
        points, expected = self.CASES[case]
        fines = avg_speed_fines(
            create_df(spark, make_trip_reports(*points, vid=7, xway=2, dir=1))
        )
        assert collect_sorted_rows(fines) == [
            (t1, t2, 7, 2, 1, speed * MPS_TO_MPH) for t1, t2, speed in expected
        ]

    def test_sessionizes_by_vehicle_road_and_direction(self, spark):
        overrides = [{}, {"vid": 2}, {"xway": 1}, {"dir": 1}, {"lane": 2}]
        reports = create_df(
            spark,
            [report(time, seg=54, **fields) for time, fields in enumerate(overrides)],
        )
        assert collect_sorted_rows(zone_sessions(reports), "time1", "time2") == [
            (0, 4),
            (1, 1),
            (2, 2),
            (3, 3),
        ]

    def test_fines_borderline_speed_when_truncation_is_disabled(self, spark):
        reports = create_df(spark, make_trip_reports((0, 52, 1000), (30, 56, 1809)))
        assert collect_sorted_rows(
            avg_speed_fines(reports, truncate=False), "avg_spd"
        ) == [(809 / 30 * MPS_TO_MPH,)]

    def test_supports_custom_zone(self, spark):
        reports = create_df(spark, make_trip_reports((0, 3, 0), (100, 4, 2000)))
        fines = avg_speed_fines(
            reports, Zone(first_seg=3, last_seg=4, limit_mph=44.5, gap_s=100)
        )
        assert collect_sorted_rows(fines, "avg_spd") == [(20 * MPS_TO_MPH,)]

    @pytest.mark.parametrize("settings", [{"first_seg": 56}, {"gap_s": 0}])
    def test_rejects_invalid_zone(self, settings):
        with pytest.raises(ValueError, match="zone"):
            Zone(**settings)


class TestAccidents:
    @pytest.mark.usefixtures("either_size")
    def test_returns_expected_alerts(self, spark):
        too_few = make_stopped_reports(0, 30, 60, vid=1)
        changing_lane = make_stopped_reports(0, 30, vid=2) + make_stopped_reports(
            60, 90, vid=2, lane=2
        )
        long_stop = make_stopped_reports(0, 30, 60, 90, 120, 150, vid=3)
        two_positions = make_stopped_reports(0, 30, vid=4) + make_stopped_reports(
            60, 90, vid=4, pos=1
        )
        interrupted = make_stopped_reports(0, 30, 3600, 3630, vid=5) + [
            report(60, vid=5)
        ]
        ends_on_another_road = make_stopped_reports(
            0, 30, 60, vid=6
        ) + make_stopped_reports(90, vid=6, xway=2, seg=9, dir=1)
        duplicates = make_stopped_reports(0, vid=7) * 5
        slow_moving = [report(time, vid=8, spd=1) for time in range(4)]
        reports = too_few + changing_lane + long_stop + two_positions + interrupted
        reports += ends_on_another_road + duplicates + slow_moving
        assert collect_sorted_rows(
            accident_alerts(create_df(spark, reports)).drop("pos")
        ) == [
            (0, 0, 7, 0, 10, 0),
            (0, 0, 7, 0, 10, 0),
            (0, 90, 2, 0, 10, 0),
            (0, 90, 3, 0, 10, 0),
            (0, 90, 6, 2, 9, 1),
            (0, 3630, 5, 0, 10, 0),
            (30, 120, 3, 0, 10, 0),
            (60, 150, 3, 0, 10, 0),
        ]

    @given(times=st.lists(st.integers(0, 20), max_size=30), needed=st.integers(2, 6))
    def test_alerts_on_nth_and_subsequent_stopped_reports(self, spark, times, needed):
        alerts = accident_alerts(create_df(spark, make_stopped_reports(*times)), needed)
        sorted_times = sorted(times)
        assert collect_sorted_rows(alerts, "time1", "time2") == list(
            zip(sorted_times, sorted_times[needed - 1 :])
        )

    def test_supports_counting_in_arrival_order(self, spark):
        times = (100, 0, 130, 160, 30)
        reports = create_df(
            spark, [report(t, spd=0, received=200 + i) for i, t in enumerate(times)]
        )
        alerts = accident_alerts(reports, order=ARRIVAL_ORDER)
        assert collect_sorted_rows(alerts, "time1", "time2") == [(0, 160), (0, 160)]

    def test_resets_count_when_gap_exceeds_max_pause(self, spark):
        reports = create_df(
            spark, make_stopped_reports(0, 100, 200, 300, 401, 402, 403, 404)
        )
        alerts = accident_alerts(reports, max_pause_s=100)
        assert collect_sorted_rows(alerts, "time1", "time2") == [(0, 300), (401, 404)]

    def test_rejects_report_threshold_below_two(self, spark):
        with pytest.raises(ValueError, match="at least two"):
            accident_alerts(create_df(spark, []), reports_needed=1)
