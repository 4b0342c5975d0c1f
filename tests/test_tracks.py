"""Tests for splitting shared IDs into tracks, using known vehicles merged under one ID."""

import random

import pytest

from roadpulse import avg_speed_fines
from roadpulse.analytics.tracks import (
    find_shared_ids,
    compute_tracked_avg_speed_fines,
    with_tracks,
)
from roadpulse.analytics.traffic import sessionize_trips
from roadpulse.plans import inference
from roadpulse.plans.definitions import with_report_ctes
from roadpulse.sources.tables import read_complete_reports
from tests.support import (
    INT_MAX,
    INT_MIN,
    assert_matches_sql,
    create_df,
    report,
    collect_sorted_rows,
)


def make_constant_speed_reports(start_time, start_pos, mph, num_reports=20, **fields):
    """Build reports at 30-second intervals for a vehicle moving at constant speed."""
    positions = (start_pos + round(n * 30 * mph / 2.23694) for n in range(num_reports))
    return [
        report(start_time + 30 * n, spd=mph, pos=pos, seg=pos // 1609, **fields)
        for n, pos in enumerate(positions)
    ]


def test_flags_id_as_shared_only_for_sustained_position_conflicts(spark):
    on_same_road = make_constant_speed_reports(
        0, 0, 60, vid=1
    ) + make_constant_speed_reports(7, 50_000, 60, vid=1)
    on_two_roads = make_constant_speed_reports(
        0, 0, 60, vid=2
    ) + make_constant_speed_reports(0, 0, 60, vid=2, xway=1)
    one_bad_position = make_constant_speed_reports(0, 0, 60, vid=3) + [
        report(61, vid=3, pos=150_000)
    ]
    changing_road = make_constant_speed_reports(
        0, 0, 60, vid=4
    ) + make_constant_speed_reports(580, 0, 60, vid=4, xway=1)
    reports_df = create_df(
        spark, on_same_road + on_two_roads + one_bad_position + changing_road * 2
    )
    assert collect_sorted_rows(find_shared_ids(reports_df), "vid") == [(1,), (2,)]


def test_tracking_handles_overtaking_missing_reports_and_resends(spark):
    slow_reports = make_constant_speed_reports(0, 4_000, 40, lane=1)
    fast_reports = make_constant_speed_reports(0, 0, 80, lane=2)
    resent_report = {**fast_reports[3], "report_id": 10**9, "spd": 83}
    tracked_df = with_tracks(
        create_df(
            spark,
            slow_reports[:5]
            + slow_reports[6:]
            + fast_reports
            + fast_reports[:2]
            + [resent_report],
        )
    )
    assert collect_sorted_rows(
        tracked_df.groupBy("lane", "track_id", "shared").count()
    ) == [
        (1, slow_reports[0]["report_id"], True, 19),
        (2, fast_reports[0]["report_id"], True, 21),
    ]


@pytest.mark.usefixtures("either_size")
def test_tracking_deduplicates_reports(spark):
    times = (INT_MIN, -1921, -1, 0, 1889, 1919, 1920, INT_MAX, None)
    distinct_reports = [
        report(time, vid) for vid in (None, *range(20)) for time in times
    ]
    rng = random.Random(0)
    duplicated_reports = [
        row for row in distinct_reports for _ in range(rng.choice((1, 1, 2, 3, 4, 5)))
    ]
    rng.shuffle(duplicated_reports)
    tracked_df = with_tracks(create_df(spark, duplicated_reports))
    assert collect_sorted_rows(
        tracked_df.drop("shared", "track_id")
    ) == collect_sorted_rows(create_df(spark, distinct_reports))


def test_fines_speeding_vehicle_with_shared_id(spark):
    speeding_reports = make_constant_speed_reports(5, 80_000, 80, vid=0)
    reports_df = create_df(
        spark,
        make_constant_speed_reports(0, 83_700, 30, vid=0)
        + speeding_reports
        + make_constant_speed_reports(0, 80_000, 80, vid=7),
    )
    assert collect_sorted_rows(avg_speed_fines(reports_df), "vid") == [(7,)]
    assert collect_sorted_rows(
        compute_tracked_avg_speed_fines(reports_df), "vid", "shared", "track_id"
    ) == [
        (0, True, speeding_reports[0]["report_id"]),
        (7, False, 0),
    ]


def test_recovers_the_trips_of_vehicles_merged_under_one_id(spark, sample_dir):
    ground_truth_df = read_complete_reports(spark, sample_dir).where("vid <> 0")
    merged_df = ground_truth_df.selectExpr(
        "* EXCEPT (vid)", "vid AS true_vid", "0L AS vid"
    )
    tracked_pdf = with_tracks(merged_df).toArrow().to_pandas()
    report_counts = tracked_pdf.groupby(["track_id", "true_vid"]).size()
    assert report_counts.groupby("track_id").max().sum() >= 0.99 * len(tracked_pdf)
    assert (
        tracked_pdf.track_id.nunique()
        <= 1.2 * sessionize_trips(ground_truth_df).count()
    )


def test_fines_for_merged_vehicles_closely_match_ground_truth(spark, sample_dir):
    ground_truth_df = read_complete_reports(spark, sample_dir).where("vid <> 0")
    merged_df = ground_truth_df.selectExpr("* EXCEPT (vid)", "0L AS vid")
    crossing_columns = ("xway", "dir", "time1", "time2", "avg_spd")
    expected = set(
        collect_sorted_rows(avg_speed_fines(ground_truth_df), *crossing_columns)
    )
    actual = set(
        collect_sorted_rows(
            compute_tracked_avg_speed_fines(merged_df), *crossing_columns
        )
    )
    assert len(expected & actual) >= 0.9 * len(expected | actual)


def test_assigns_one_track_to_each_distinct_edge_case_report(spark, awkward_dir):
    tracked_df = inference.shared_id_tracks(spark, awkward_dir)
    distinct_sql = with_report_ctes("SELECT DISTINCT * FROM reports")
    assert_matches_sql(tracked_df.drop("shared", "track_id"), awkward_dir, distinct_sql)
    grouped_positions = (
        tracked_df.where("shared")
        .toArrow()
        .to_pandas()
        .groupby(["track_id", "time"])
        .pos
    )
    assert grouped_positions.nunique().max() == 1
