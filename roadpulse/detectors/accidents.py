"""Batch accident detection."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from roadpulse.functions.road import IS_STOPPED, difference
from roadpulse.operators.ordered import with_lags
from roadpulse.rules import ACCIDENT_REPORTS
from roadpulse.storage.scratch import materialize

# Stopped reports are counted per vehicle and position, regardless of road, direction or lane.
STOP_KEY = ("vid", "pos")

# The columns after `time` are tie-breakers that make alerts independent of input order.
TIME_ORDER = ("time", "xway", "seg", "dir")
ARRIVAL_ORDER = ("received", "report_id")


def accident_alerts(
    reports: DataFrame,
    reports_needed: int = ACCIDENT_REPORTS,
    *,
    order: Sequence[str] = TIME_ORDER,
    max_pause_s: int | None = None,
    separately: Sequence[str] = (),
) -> DataFrame:
    """Emit an alert per stopped report once a vehicle has `reports_needed` of them at a position.

    `time1` and `time2` are the min and max time over the last `reports_needed` reports (four by
    default), including the triggering report, which supplies the location. Duplicates count, and
    moving between stops does not reset the count. For streams, see `roadpulse.streaming.accidents`.

    Rows are counted per stop key before sorting to detect skew. To avoid a second scan of the
    input, stopped reports are materialized to a scratch table unless `reports` is cached.

    Args:
        reports: Complete position reports.
        reports_needed: Number of stopped reports that triggers an alert. Must be at least 2.
        order: Columns to sort by within each stop key.
        max_pause_s: If set, a longer gap between consecutive stopped reports resets the count.
        separately: Additional partition columns, also included in the result.
    """
    if reports.isStreaming:
        raise ValueError(
            "use roadpulse.streaming.accidents.start_accident_reporter on a stream"
        )
    if reports_needed < 2:
        raise ValueError("an accident needs at least two stopped reports")
    columns = dict.fromkeys([*separately, *STOP_KEY, *TIME_ORDER, *order])
    stopped_reports = reports.filter(IS_STOPPED).select(*columns)
    if not reports.is_cached:
        stopped_reports = materialize(stopped_reports, "stopped")

    lags = {
        f"time_back_{offset}": ("time", offset) for offset in range(1, reports_needed)
    }
    time_cols = ["time", *lags]
    conditions = [f"{time_cols[-1]} IS NOT NULL"]
    if max_pause_s is not None:
        conditions += [
            f"{difference(*pair)} <= {max_pause_s}" for pair in pairwise(time_cols)
        ]
    return (
        with_lags(stopped_reports, [*separately, *STOP_KEY], order, lags)
        .filter(" AND ".join(conditions))
        .selectExpr(
            f"least({', '.join(time_cols)}) AS time1",
            f"greatest({', '.join(time_cols)}) AS time2",
            *("vid", "xway", "seg", "dir", "pos"),
            *separately,
        )
    )
