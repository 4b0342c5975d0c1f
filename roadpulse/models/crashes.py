"""Crash classification for call-outs, trained on patrol log outcomes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from roadpulse.functions.measures import count_rows, max_of, min_of
from roadpulse.functions.road import IS_STOPPED, bucket, difference
from roadpulse.models.features import with_features
from roadpulse.operators.periods import aggregate_periods
from roadpulse.rules import EXIT_LANE, REPORT_INTERVAL_S
from roadpulse.storage.scratch import materialize

_LOOK_BACK_S = 900

# Logged positions are approximate, so search the log's position bucket and both adjacent buckets.
_SEARCH_RADIUS_M = 250

_FEATURES = {
    "seen_stopped": "stops IS NOT NULL",
    "stop_length": "ln(1 + stops)",
    "in_travel_lane": "lane_stops / stops",
    "still_standing": f"{difference('logged_at', 'last_stop.time')} <= {2 * REPORT_INTERVAL_S}",
    "several_vehicles": "lowest_vid < highest_vid",
    "others_stop_length": "ln(1 + greatest(stops_at_place - stops, 0))",
}


def predict_crash_probabilities(
    patrol_logs: DataFrame, reports: DataFrame, cutoff: int
) -> DataFrame:
    """Predict `crash_prob` for each log at or after `cutoff` that has a vehicle ID.

    Trains a logistic regression on earlier logs. Features describe the vehicle's stops and other
    vehicles stopped at the same position, using only reports up to the call-out time. Falls back to
    the smoothed crash rate unless the training data contains both classes.
    """
    logs = patrol_logs.filter("vid IS NOT NULL").selectExpr(
        *("log_id", "logged_at", "vid", "xway", "pos"),
        f"if(logged_at < {cutoff}, double(crash), NULL) AS label",
        f"logged_at - {_LOOK_BACK_S - 1}L AS start",
    )
    stopped_reports = reports.filter(IS_STOPPED)
    enriched_df = materialize(
        _with_colocated_stops(
            _with_vehicle_stop_stats(logs, stopped_reports), stopped_reports
        ),
        "call-outs",
    )
    features_df = with_features(enriched_df, _FEATURES.values())
    scoring_df = features_df.filter(f"logged_at >= {cutoff}")

    label_count, crash_count = enriched_df.selectExpr(
        "count(label)", "count_if(label = 1)"
    ).first()
    if crash_count in (0, label_count):
        return scoring_df.selectExpr(
            "log_id", f"{crash_count + 1}D / {label_count + 2}D AS crash_prob"
        )
    model = LogisticRegression(regParam=0.02, tol=1e-4).fit(
        features_df.filter("label IS NOT NULL")
    )
    return model.transform(scoring_df).select(
        "log_id", vector_to_array("probability")[1].alias("crash_prob")
    )


def _with_vehicle_stop_stats(logs: DataFrame, stopped_reports: DataFrame) -> DataFrame:
    """Aggregate the vehicle's stopped reports near each log's `pos`, or at any position if null."""
    pos_bucket = bucket("pos", _SEARCH_RADIUS_M)
    bucketed_logs = logs.selectExpr(
        "*",
        "pos IS NULL AS anywhere",
        f"explode(if(pos IS NULL, array(0L), sequence({pos_bucket} - 1, {pos_bucket} + 1))) AS stretch",
    )
    bucketed_stops = stopped_reports.selectExpr(
        "*", f"stack(2, false, {pos_bucket}, true, 0L) AS (anywhere, stretch)"
    )
    stop_stats = aggregate_periods(
        bucketed_logs,
        bucketed_stops,
        keys=["vid", "xway", "anywhere", "stretch"],
        length_s=_LOOK_BACK_S,
        measures={
            "stops": count_rows(),
            "lane_stops": count_rows(f"lane > 0 AND lane < {EXIT_LANE}"),
            "last_stop": max_of("struct(time, xway, dir, pos)"),
        },
        per=["log_id", "logged_at", "label", "start"],
    )
    return materialize(stop_stats, "own-stops")


def _with_colocated_stops(logs: DataFrame, stopped_reports: DataFrame) -> DataFrame:
    """Add stop statistics for all vehicles at the exact position of each log's last stop."""
    return aggregate_periods(
        logs.select("*", "last_stop.xway", "last_stop.dir", "last_stop.pos"),
        stopped_reports,
        keys=["xway", "dir", "pos"],
        length_s=_LOOK_BACK_S,
        measures={
            "stops_at_place": count_rows(),
            "lowest_vid": min_of("vid"),
            "highest_vid": max_of("vid"),
        },
        per=logs.columns,
    )
