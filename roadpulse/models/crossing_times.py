"""Predict a vehicle's zone crossing time at the moment of entry."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from roadpulse.detectors.average_speed import DURATION, get_crossings, zone_sessions
from roadpulse.functions.measures import count_rows, min_of, sum_of
from roadpulse.functions.road import in_zone
from roadpulse.models.features import with_features
from roadpulse.operators.periods import aggregate_periods
from roadpulse.rules import DAY_S, DEFAULT_ZONE, MAX_SPEED_MPH, SLOT_S, Zone
from roadpulse.schemas import CARRIAGEWAY_KEYS, VEHICLE_CARRIAGEWAY_KEYS
from roadpulse.storage.scratch import materialize

_SLOW_MPH = 30
_ENTRY_SPEED = f"if(entry_spd BETWEEN 0 AND {MAX_SPEED_MPH}, entry_spd, 60)"

_FEATURES = {
    "entry_pace": f"ln(60 / greatest({_ENTRY_SPEED}, 10))",
    "slow_entry_pace": f"ln(45 / least(greatest({_ENTRY_SPEED}, 10), 45))",
    "fast_entry_pace": f"ln(60 / greatest({_ENTRY_SPEED}, 60))",
    "recent_pace": "ln(60 / greatest(recent_spd_sum / recent_reports, 10)) * sign(recent_reports)",
    "recent_slow_share": "recent_slow / (recent_reports + 2)",
}

# Iteratively reweighted least squares (IRLS): inverse-error weights approximate an L1 loss.
_REFITS = 3
_MIN_ERROR = 0.05


def predict_crossing_times(
    reports: DataFrame, cutoff: int, zone: Zone = DEFAULT_ZONE
) -> DataFrame:
    """Return `actual_s` and `predicted_s` for each crossing that starts at or after `cutoff`.

    Trains on crossings that ended before `cutoff`; predictions are null if there are none.
    Regresses log duration on the vehicle's entry speed and the zone's traffic in the preceding five
    minutes. The model estimates the median for robustness to outliers such as breakdowns and
    day-long sessions caused by shared vehicle IDs.
    """
    crossings = materialize(_build_entry_features(reports, zone), "crossings")
    features_df = with_features(crossings, _FEATURES.values())
    train_df = features_df.filter(f"time2 < {cutoff}").selectExpr(
        "features", "ln(actual_s) AS label"
    )
    scoring_df = features_df.filter(f"time1 >= {cutoff}")
    output_cols = [*VEHICLE_CARRIAGEWAY_KEYS, "time1", "actual_s"]
    if train_df.isEmpty():
        return scoring_df.selectExpr(*output_cols, "double(NULL) AS predicted_s")

    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    model = regression.fit(train_df.selectExpr("*", "1D AS weight"))
    for _ in range(_REFITS):
        weight_expr = f"1 / greatest(abs(label - prediction), {_MIN_ERROR}D) AS weight"
        model = regression.fit(
            model.transform(train_df).selectExpr("features", "label", weight_expr)
        )
    return model.transform(scoring_df).selectExpr(
        *output_cols, f"least(greatest(exp(prediction), 1D), {DAY_S}D) AS predicted_s"
    )


def _build_entry_features(reports: DataFrame, zone: Zone) -> DataFrame:
    sessions = zone_sessions(reports, zone, entry=min_of("struct(time, spd)"))
    entries = materialize(
        get_crossings(sessions).selectExpr(
            *(*VEHICLE_CARRIAGEWAY_KEYS, "time1", "time2"),
            f"{DURATION} AS actual_s",
            "entry.spd AS entry_spd",
            f"time1 - {SLOT_S}L AS start",
        ),
        "entries",
    )
    traffic_measures = {
        "recent_reports": count_rows(),
        "recent_spd_sum": sum_of("spd"),
        "recent_slow": count_rows(f"spd < {_SLOW_MPH}"),
    }
    zone_reports = reports.filter(
        f"{in_zone(zone)} AND spd BETWEEN 1 AND {MAX_SPEED_MPH}"
    )
    return aggregate_periods(
        entries,
        zone_reports,
        CARRIAGEWAY_KEYS,
        SLOT_S,
        traffic_measures,
        per=entries.columns,
    )
