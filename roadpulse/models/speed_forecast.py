"""Forecast each segment's mean speed over the next five minutes."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from roadpulse.functions.measures import alias_expressions
from roadpulse.functions.road import bucket_start, upstream_segment
from roadpulse.models.features import with_features
from roadpulse.rules import HOUR_S, SLOT_S
from roadpulse.schemas import CARRIAGEWAY_KEYS, SEGMENT_KEYS
from roadpulse.storage.scratch import materialize

# Speed features are centred on this value, so missing history (filled with 0) is neutral.
_TYPICAL_MPH = 60

# Offsets, in the direction of travel, of segments whose last five minutes are used as features.
# Congestion propagates back from downstream segments, and arriving vehicles come from upstream.
_NEIGHBOUR_SEGMENT_OFFSETS = {
    "ahead": (1, 2),
    "just_behind": (-2, -1),
    "far_behind": (-5, -3),
}

# Lookback windows, in seconds, for averaging a segment's own speed history.
_LOOKBACK_WINDOWS = {"last_slot": SLOT_S, "last_hour": HOUR_S, "all_time": "UNBOUNDED"}


def forecast_speeds(reports: DataFrame, cutoff: int) -> DataFrame:
    """Return `actual_spd` and `predicted_spd` per segment and five-minute slot from `cutoff` on.

    Trains on slots before `cutoff`; predictions are null if there are none. The model is a linear
    regression on lagged speeds of the segment and its neighbours, never on the target slot.
    """
    segment_slots = materialize(_cells_with_history(reports), "cells")
    features_df = with_features(
        segment_slots,
        [*_NEIGHBOUR_SEGMENT_OFFSETS, *_LOOKBACK_WINDOWS, "least(last_slot, 0)"],
    )
    train_df = features_df.filter(f"slot_start < {cutoff}")
    scoring_df = features_df.filter(f"slot_start >= {cutoff}")
    output_cols = [*SEGMENT_KEYS, "slot_start", "actual_spd"]
    if train_df.isEmpty():
        return scoring_df.selectExpr(*output_cols, "double(NULL) AS predicted_spd")
    regression = LinearRegression(
        solver="normal",
        regParam=1e-3,
        labelCol="actual_spd",
        predictionCol="predicted_spd",
    )
    return (
        regression.fit(train_df)
        .transform(scoring_df)
        .select(*output_cols, "predicted_spd")
    )


def _cells_with_history(reports: DataFrame) -> DataFrame:
    """Aggregate reports to one row per segment and slot, and add lagged speed features.

    Aggregating first limits each window partition to 288 rows per day.
    """
    segment_slots = reports.groupBy(
        *SEGMENT_KEYS, *alias_expressions(slot_start=bucket_start("time", SLOT_S))
    ).agg(*alias_expressions(mph="avg(spd)"))
    # Emit each row once for its own slot (null offset) and once for each neighbour's next slot.
    offsets = [
        n
        for low, high in _NEIGHBOUR_SEGMENT_OFFSETS.values()
        for n in range(low, high + 1)
    ]
    exploded_df = segment_slots.selectExpr(
        "*", f"explode(array(NULL, {', '.join(map(str, offsets))})) AS offset"
    ).selectExpr(
        *CARRIAGEWAY_KEYS,
        f"{upstream_segment('nvl(offset, 0)')} AS seg",
        f"slot_start + if(offset IS NULL, 0, {SLOT_S}) AS slot_start",
        "offset",
        "mph",
    )
    neighbour_aggs = {
        name: f"avg(mph - {_TYPICAL_MPH}) FILTER (WHERE offset BETWEEN {low} AND {high})"
        for name, (low, high) in _NEIGHBOUR_SEGMENT_OFFSETS.items()
    }

    def trailing_mean_sql(lookback_s: int | str) -> str:
        window = (
            f"PARTITION BY {', '.join(SEGMENT_KEYS)} ORDER BY slot_start"
            f" RANGE BETWEEN {lookback_s} PRECEDING AND 1 PRECEDING"
        )
        return f"sum(actual_spd - {_TYPICAL_MPH}) OVER ({window}) / (count(*) OVER ({window}) + 1)"

    return (
        exploded_df.groupBy(*SEGMENT_KEYS, "slot_start")
        .agg(
            *alias_expressions(
                actual_spd="max(mph) FILTER (WHERE offset IS NULL)", **neighbour_aggs
            )
        )
        .filter("actual_spd IS NOT NULL")
        .selectExpr(
            "*",
            *(
                f"{trailing_mean_sql(lookback_s)} AS {name}"
                for name, lookback_s in _LOOKBACK_WINDOWS.items()
            ),
        )
    )
