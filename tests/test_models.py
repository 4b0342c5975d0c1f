"""Model tests covering accuracy on held-out data, data leakage and degenerate inputs."""

from itertools import cycle

import numpy as np
import pytest

from roadpulse.models.crashes import predict_crash_probabilities
from roadpulse.models.crossing_times import predict_crossing_times
from roadpulse.models.driving_styles import cluster_driving_styles
from roadpulse.models.speed_forecast import forecast_speeds
from roadpulse.models.unusual_trips import BEHAVIOURS, score_trips
from roadpulse.plans import inference
from roadpulse.plans.definitions import with_report_ctes
from roadpulse.schemas import TABLE_SCHEMAS
from roadpulse.sources.tables import read_complete_reports, read_table
from tests.support import (
    assert_matches_sql,
    make_trip_reports,
    create_df,
    report,
    collect_sorted_rows,
    run_sql,
    make_stopped_reports,
)

CUTOFF = inference.DEFAULT_CUTOFF
CELLS_SQL = """SELECT xway, dir, seg, floor(time / 300)::BIGINT * 300 AS slot_start,
                  avg(spd) AS actual_spd
           FROM reports GROUP BY ALL"""


def to_pandas(df):
    return df.toArrow().to_pandas()


def scalar(data_dir, query):
    return run_sql(data_dir, with_report_ctes(query))[0][0].as_py()


@pytest.mark.parametrize(
    "query",
    [
        inference.crash_classifier,
        inference.crossing_time_model,
        inference.segment_speed_forecast,
        inference.driving_style_clusters,
        inference.unusual_trip_scores,
        inference.tracked_avg_speed_fines,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


class TestCrashes:
    def test_meets_auc_threshold_on_held_out_logs(self, spark, sample_dir):
        labels = run_sql(
            sample_dir, "SELECT log_id, crash FROM patrol_logs WHERE crash NOT NULL"
        )
        predictions = to_pandas(inference.crash_classifier(spark, sample_dir)).merge(
            labels.to_pandas()
        )
        positive_scores, negative_scores = (
            predictions.crash_prob[predictions.crash == label].to_numpy()
            for label in (True, False)
        )
        auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        assert auc >= 0.8

    def test_scores_every_held_out_log_without_label_leakage(self, spark, awkward_dir):
        logs = read_table(spark, awkward_dir, "patrol_logs")
        flipped_logs = logs.selectExpr(
            "* EXCEPT (crash)", f"crash <> (logged_at >= {CUTOFF}) AS crash"
        )
        scores = dict(
            collect_sorted_rows(inference.crash_classifier(spark, awkward_dir))
        )
        flipped_label_scores = predict_crash_probabilities(
            flipped_logs, read_complete_reports(spark, awkward_dir), CUTOFF
        )
        expected_ids = collect_sorted_rows(
            logs.where(f"vid IS NOT NULL AND logged_at >= {CUTOFF}"), "log_id"
        )
        assert [(log_id,) for log_id in scores] == expected_ids
        assert all(0 <= probability <= 1 for probability in scores.values())
        assert dict(collect_sorted_rows(flipped_label_scores)) == pytest.approx(scores)

    def test_ignores_reports_after_patrol_log_time(self, spark):
        incidents = [
            (1, 100, True),
            (2, 100, False),
            (3, 5000, None),
            (4, 5000, None),
            (5, 5000, None),
        ]
        logs = [
            (vid, logged_at, vid, 0, 0, 16_500, crash, None)
            for vid, logged_at, crash in incidents
        ]
        stopped_reports = [
            report(time, vid, spd=0) for time, vid in [(100, 1), (5000, 3), (5001, 4)]
        ]
        patrol_logs = create_df(spark, logs, TABLE_SCHEMAS["patrol_logs"])
        scores = dict(
            collect_sorted_rows(
                predict_crash_probabilities(
                    patrol_logs, create_df(spark, stopped_reports), 1000
                )
            )
        )
        assert scores[3] > 0.5 > scores[4] == scores[5]

    def test_falls_back_to_base_rate_for_single_class_training_data(self, spark):
        logs = [
            (1, 0, 1, 0, None, None, True, None),
            (2, 99, 1, 0, None, None, False, None),
        ]
        patrol_logs = create_df(spark, logs, TABLE_SCHEMAS["patrol_logs"])
        assert collect_sorted_rows(
            predict_crash_probabilities(patrol_logs, create_df(spark, []), 50)
        ) == [(2, 2 / 3)]


class TestCrossingTimes:
    def test_beats_median_baseline_on_held_out_crossings(self, spark, sample_dir):
        result = to_pandas(inference.crossing_time_model(spark, sample_dir))
        training_sql = f"crossings WHERE time2 < {CUTOFF}"
        median = scalar(sample_dir, f"SELECT median(duration) FROM {training_sql}")
        model_error, baseline_error = (
            np.abs(np.log(prediction / result.actual_s)).mean()
            for prediction in (result.predicted_s, median)
        )
        assert model_error <= 0.9 * baseline_error

    def test_predicts_every_held_out_crossing_in_edge_case_data(
        self, spark, awkward_dir
    ):
        result = inference.crossing_time_model(spark, awkward_dir)
        query = "SELECT vid, xway, dir, time1, duration AS actual_s FROM crossings"
        expected_sql = with_report_ctes(f"{query} WHERE time1 >= {CUTOFF}")
        assert_matches_sql(result.drop("predicted_s"), awkward_dir, expected_sql)
        assert all(
            0 < seconds < np.inf
            for (seconds,) in collect_sorted_rows(result, "predicted_s")
        )

    def test_ignores_reports_after_entry_and_requires_completed_training_crossing(
        self, spark
    ):
        training_trip = make_trip_reports((0, 52, 0), (30, 56, 900))
        fast_trip = make_trip_reports((1000, 52, 0), (1010, 56, 900), vid=2)
        slow_trip = make_trip_reports((1000, 52, 0), vid=3) + make_trip_reports(
            (1001, 53, 5), (1031, 56, 9), vid=3, spd=1
        )
        reports = create_df(spark, training_trip + fast_trip + slow_trip)
        predictions = collect_sorted_rows(
            predict_crossing_times(reports, cutoff=31), "predicted_s"
        )
        assert predictions == [(pytest.approx(30),)] * 2
        assert (
            collect_sorted_rows(
                predict_crossing_times(reports, cutoff=30), "predicted_s"
            )
            == [(None,)] * 2
        )


class TestSpeedForecast:
    def test_beats_mean_baseline_on_held_out_slots(self, spark, sample_dir):
        result = to_pandas(inference.segment_speed_forecast(spark, sample_dir))
        training_sql = f"({CELLS_SQL}) WHERE slot_start < {CUTOFF}"
        mean = scalar(sample_dir, f"SELECT avg(actual_spd) FROM {training_sql}")
        model_rmse, baseline_rmse = (
            np.sqrt(((prediction - result.actual_spd) ** 2).mean())
            for prediction in (result.predicted_spd, mean)
        )
        assert model_rmse <= 0.9 * baseline_rmse

    def test_forecasts_every_held_out_cell_in_edge_case_data(self, spark, awkward_dir):
        result = inference.segment_speed_forecast(spark, awkward_dir)
        expected_sql = with_report_ctes(
            f"FROM ({CELLS_SQL}) WHERE slot_start >= {CUTOFF}"
        )
        assert_matches_sql(result.drop("predicted_spd"), awkward_dir, expected_sql)
        assert np.isfinite(to_pandas(result).predicted_spd).all()

    def test_no_leakage_from_current_or_future_slots(self, spark, sample_dir):
        slot_start = CUTOFF + 8 * 3600
        reports = read_complete_reports(spark, sample_dir)
        masked_reports = reports.selectExpr(
            "* EXCEPT (spd)", f"if(time < {slot_start}, spd, 1) AS spd"
        )
        original_forecast, masked_forecast = (
            collect_sorted_rows(
                forecast_speeds(df, CUTOFF)
                .where(f"slot_start = {slot_start}")
                .drop("actual_spd")
            )
            for df in (reports, masked_reports)
        )
        assert len(original_forecast) > 10
        np.testing.assert_allclose(masked_forecast, original_forecast)

    def test_handles_one_or_zero_training_cells(self, spark):
        reports = create_df(spark, [report(0, spd=40), report(300, spd=70)])
        assert collect_sorted_rows(forecast_speeds(reports, 300), "predicted_spd") == [
            (pytest.approx(40),)
        ]
        assert collect_sorted_rows(forecast_speeds(reports, 0), "predicted_spd") == [
            (None,),
            (None,),
        ]


class TestDrivingStyles:
    TRAITS = ["mean_spd", "sd_spd", "speeding_share"]

    def check_clusters(self, result):
        vehicles = to_pandas(result).sort_values(["mean_spd", "vid"])
        varying_features = (
            vehicles[self.TRAITS].loc[:, vehicles[self.TRAITS].nunique() > 1].to_numpy()
        )
        points = varying_features / varying_features.std(axis=0)
        labels = vehicles.cluster_no.to_numpy()
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array(
            [points[labels == cluster_no].mean(axis=0) for cluster_no in range(4)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        speed_quartile_inertia = sum(
            ((group - group.mean(axis=0)) ** 2).sum()
            for group in np.array_split(points, 4)
        )
        assert (
            squared_distances[np.arange(len(points)), labels].sum()
            <= speed_quartile_inertia + 1e-9
        )

    def test_clusters_sample_data_with_expected_features(self, spark, sample_dir):
        result = inference.driving_style_clusters(spark, sample_dir)
        self.check_clusters(result)
        features_sql = """SELECT vid, avg(spd), stddev_pop(spd), avg((spd > 90)::INT) FROM reports
                    WHERE spd > 0 GROUP BY vid HAVING count(*) >= 10"""
        expected = run_sql(
            sample_dir, f"{with_report_ctes(features_sql)} ORDER BY vid"
        ).to_pandas()
        np.testing.assert_allclose(
            collect_sorted_rows(result.drop("cluster_no")), expected.to_numpy()
        )

    @pytest.mark.usefixtures("as_if_huge")
    def test_reseeds_empty_clusters_when_initial_centroids_coincide(self, spark):
        speeds = [20] * 150 + list(range(30, 81))
        rows = [report(0, vid, spd=spd) for vid, spd in enumerate(speeds)] * 10
        self.check_clusters(cluster_driving_styles(create_df(spark, rows)))

    def test_handles_fewer_vehicles_than_clusters(self, spark):
        rows = [report(0, vid=1), report(0, vid=2)] * 10 + [report(0, vid=3)] * 9
        assert collect_sorted_rows(
            cluster_driving_styles(create_df(spark, rows)), "vid", "cluster_no"
        ) == [(1, 0), (2, 0)]


class TestUnusualTrips:
    def test_ranks_dangerous_driving_under_limit_above_ordinary_speeding(self, spark):
        def make_trip(vid, start_time, speeds, lanes=(1,), xway=0):
            return [
                report(
                    start_time + 30 * i,
                    vid,
                    spd=spd,
                    lane=lane,
                    seg=i,
                    xway=xway,
                    pos=800 * i,
                )
                for i, spd, lane in zip(
                    range(10), cycle(speeds), cycle(lanes), strict=False
                )
            ]

        normal_trips = [
            make_trip(100 + i, 9_000 * (i % 2), [(60, 10)[i % 2]]) for i in range(60)
        ]
        anomalous_trips = [make_trip(1, 0, [60], (1, 3)), make_trip(2, 0, [80, 50])]
        anomalous_trips += [make_trip(3, 9_000, [60]), make_trip(4, 0, [20])]
        rule_flagged_trips = [
            make_trip(5, 0, [130, 95]),
            make_trip_reports((0, 52, 0), (30, 56, 900), vid=6),
        ]
        rule_flagged_trips += [make_stopped_reports(0, 30, 60, 90, vid=7)]
        shared_id_trips = [
            make_trip(0, 0, [60], (1,)),
            make_trip(0, 0, [60], (3,), xway=1),
            make_trip(0, 10, [60], (3,)),
        ]
        reports = create_df(
            spark,
            [
                row
                for trip in normal_trips
                + anomalous_trips
                + rule_flagged_trips
                + shared_id_trips
                for row in trip
            ],
        )
        scores = to_pandas(score_trips(reports)).set_index("vid").sort_index()
        assert scores.pattern.dropna().to_dict() == dict(enumerate(BEHAVIOURS, 1))
        assert scores.score[[1, 2, 3, 4]].min() > 3
        assert list(scores.index[scores.caught]) == [5, 6, 7]
        assert list(scores.reports[scores.shared]) == [10, 10, 10]

    def test_trips_labelled_dangerous_in_dashcam_reviews_score_higher(
        self, spark, sample_dir
    ):
        dashcam_reports = read_table(spark, sample_dir, "dashcam_reports").dropna()
        trips = score_trips(
            read_complete_reports(spark, sample_dir).union(dashcam_reports)
        ).where("NOT shared")
        reviews = read_table(spark, sample_dir, "trip_reviews").dropna()
        reviewed_trips = to_pandas(
            trips.join(reviews, "vid").where("seen_at BETWEEN time1 AND time2")
        )
        unfined_dangerous_scores = reviewed_trips.score[
            reviewed_trips.dangerous & (reviewed_trips.speed_fines == 0)
        ].to_numpy()
        for safe_mask in (
            ~reviewed_trips.dangerous,
            ~reviewed_trips.dangerous & (reviewed_trips.speed_fines > 0),
        ):
            pairwise_signs = np.sign(
                unfined_dangerous_scores[:, None]
                - reviewed_trips.score[safe_mask].to_numpy()
            )
            assert (pairwise_signs.mean() + 1) / 2 > 0.7

    def test_scores_every_trip_in_edge_case_data(self, spark, awkward_dir):
        result = inference.unusual_trip_scores(spark, awkward_dir)
        columns = ["vid", "xway", "dir", "time1", "time2", "reports", "speed_fines"]
        shared_ids_sql = f"SELECT vid FROM ({inference.SHARED_IDS_SQL})"
        expected_sql = with_report_ctes(
            f"SELECT {', '.join(columns)} FROM trips WHERE vid NOT IN ({shared_ids_sql})"
        )
        assert_matches_sql(
            result.where("NOT shared").select(*columns), awkward_dir, expected_sql
        )
        assert np.isfinite(to_pandas(result).score).all()
