"""Streaming accident detection and warnings for approaching traffic.

Keyed state stores the last few stopped reports for each stop (vehicle and position) and emits them
when that stop is reported again. The batch detector then runs on each micro-batch with this history
prepended. A stop with a very large number of reports is therefore split like any other skewed key,
and only a few of its rows reach the single task that holds its state.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse.analytics.alerting import WARNING_S, accident_warnings
from roadpulse.detectors.accidents import STOP_KEY, TIME_ORDER, accident_alerts
from roadpulse.functions.road import IS_STOPPED
from roadpulse.operators.event_time import watermark_ms, with_watermark
from roadpulse.rules import ACCIDENT_REPORTS
from roadpulse.sources.feeds import filter_complete_reports
from roadpulse.storage.alert_files import ACCIDENTS
from roadpulse.storage.scratch import write_table
from roadpulse.streaming.runs import StreamRun

WARNINGS = "warnings"

STATE_ENTRIES = 256

# Each state entry is a packed array of these records, sorted by stop key and then by report order.
REPORT_STATE_DTYPE = np.dtype([("vid", "<i8"), ("pos", "<i4"), ("time", "<i4")])


@dataclass(frozen=True)
class StopCounter:
    """A stateful counter of stopped reports across micro-batches.

    Attributes:
        order: Sort columns for reports within a micro-batch. Reports from earlier micro-batches
            always sort first.
        reports_needed: Number of stopped reports that triggers an accident alert.
        forget_after_s: State TTL in seconds for a time-ordered feed. A longer gap resets a stop's
            count and evicts its state. By default, state never expires and no report is dropped
            as late.
        state_entries: Number of hash buckets for stops, each stored as one state entry. A
            micro-batch rewrites every entry it touches, at up to 48 bytes per stop, so allow about
            one entry per 10,000 stops. Must not change for the lifetime of a checkpoint.
    """

    order: Sequence[str] = TIME_ORDER
    reports_needed: int = ACCIDENT_REPORTS
    forget_after_s: int | None = None
    state_entries: int = STATE_ENTRIES

    def with_remembered_stops(self, reports: DataFrame) -> DataFrame:
        """Union new reports (`turn` = 0) with the stored history of their stops (`turn` < 0)."""
        # State stores only times for each stop, so ties on time need no tie-breaker.
        sort_columns = [*takewhile(lambda column: column != "time", self.order), "time"]
        history = _StopHistory(
            sort_columns, self.reports_needed - 1, self.forget_after_s
        )
        bucket = f"pmod(xxhash64({', '.join(STOP_KEY)}), {self.state_entries})"
        stops = reports.where(IS_STOPPED).selectExpr(
            *STOP_KEY, *sort_columns, f"{bucket} AS entry"
        )
        latest_df = stops.mapInPandas(history.keep_latest, stops.schema)
        timeout = GroupStateTimeout.NoTimeout
        if self.forget_after_s is not None:
            latest_df = with_watermark(latest_df)
            timeout = GroupStateTimeout.EventTimeTimeout
        previous_reports = latest_df.groupBy("entry").applyInPandasWithState(
            history.swap,
            outputStructType="vid BIGINT, pos INT, time INT, spd INT, turn INT",
            stateStructType="reports BINARY",
            outputMode="append",
            timeoutConf=timeout,
        )
        new_reports = reports.selectExpr("*", "0 AS turn")
        return new_reports.unionByName(previous_reports, allowMissingColumns=True)

    def alerts(self, batch_df: DataFrame) -> DataFrame:
        """Cache a micro-batch from `with_remembered_stops` and return its accident alerts.

        The stored history alone has too few reports to trigger an alert.
        """
        return accident_alerts(
            batch_df.persist(),
            self.reports_needed,
            order=["turn", *self.order],
            max_pause_s=self.forget_after_s,
        )


@dataclass(frozen=True)
class _StopHistory:
    """Executor-side functions that maintain the last `size` report times for each stop."""

    sequence: list[str]
    size: int
    forget_after_s: int | None

    def keep_latest(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep the last `size` reports per stop in each pandas batch to reduce shuffle volume."""
        for batch in batches:
            yield batch.sort_values(self.sequence).groupby(list(STOP_KEY)).tail(
                self.size
            )

    def swap(
        self, _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update state for stops with new reports and emit their previously stored reports."""
        stored = np.frombuffer(
            state.get[0] if state.exists else b"", REPORT_STATE_DTYPE
        )
        reports = np.concatenate([stored, self._in_sequence(batches)])
        order = np.lexsort([reports[name] for name in STOP_KEY])
        reports, is_stored, row_idx = (
            reports[order],
            order < len(stored),
            np.arange(len(order)),
        )
        stop_keys = reports[list(STOP_KEY)]
        group_ends = np.flatnonzero(np.append(stop_keys[1:] != stop_keys[:-1], True))
        last_row_idx = group_ends[group_ends.searchsorted(row_idx)]

        is_recent = last_row_idx - row_idx < self.size
        self._store(reports[is_recent], reports["time"][last_row_idx[is_recent]], state)
        should_emit = is_stored & ~is_stored[last_row_idx]
        if should_emit.any():
            columns = {
                name: reports[name][should_emit] for name in REPORT_STATE_DTYPE.names
            }
            yield pd.DataFrame(
                {**columns, "spd": 0, "turn": (row_idx - last_row_idx)[should_emit]}
            )

    def _in_sequence(self, batches: Iterator[pd.DataFrame]) -> np.ndarray:
        pdf = pd.concat(batches)
        order = np.lexsort(
            [pdf[name].to_numpy(np.int64) for name in reversed(self.sequence)]
        )
        columns = [pdf[name].to_numpy()[order] for name in REPORT_STATE_DTYPE.names]
        return np.rec.fromarrays(columns, REPORT_STATE_DTYPE)

    def _store(
        self, reports: np.ndarray, last_times: np.ndarray, state: GroupState
    ) -> None:
        """Save unexpired stops to state and set a timeout for the earliest expiry."""
        next_expiry = None
        if self.forget_after_s is not None:
            expiries = watermark_ms(last_times.astype(np.int64) + self.forget_after_s)
            is_active = expiries >= state.getCurrentWatermarkMs()
            reports = reports[is_active]
            next_expiry = expiries[is_active].min(initial=2**62)
        if not len(reports):
            state.remove()
            return
        state.update((reports.tobytes(),))
        if next_expiry is not None:
            state.setTimeoutTimestamp(int(next_expiry))


DEFAULT_COUNTER = StopCounter()


def start_accident_reporter(
    feed: DataFrame, run: StreamRun, counter: StopCounter = DEFAULT_COUNTER
) -> list[StreamingQuery]:
    """Append each accident alert to `accidents.csv` with the micro-batch that causes it."""
    stops = counter.with_remembered_stops(
        filter_complete_reports(feed).where(IS_STOPPED)
    )
    return [
        run.append_batches(
            stops, ACCIDENTS.name, lambda df, _: counter.alerts(df), "csv"
        )
    ]


def start_accident_warnings(
    feed: DataFrame, run: StreamRun, counter: StopCounter = DEFAULT_COUNTER
) -> list[StreamingQuery]:
    """Start a query that appends reports from vehicles approaching a recent accident to `warnings`.

    The feed must be in time order. Alerts from the last minute are passed to the next micro-batch
    through two small tables in the checkpoint directory. Writes alternate between the tables, so a
    replayed micro-batch can still read the previous batch's alerts.
    """

    def get_alerts_path(batch_id: int) -> str:
        return f"{run.checkpoint_dir}/fresh_alerts/{batch_id % 2}"

    def build_warnings(df: DataFrame, batch_id: int) -> DataFrame:
        alerts = counter.alerts(df)
        if batch_id > 0:
            prev = df.sparkSession.read.schema(alerts.schema).parquet(
                get_alerts_path(batch_id - 1)
            )
            cutoff_time = prev.selectExpr(f"max(time2) - {WARNING_S}L").scalar()
            alerts = alerts.unionByName(prev.where(prev.time2 >= cutoff_time))
        return accident_warnings(df, write_table(alerts, get_alerts_path(batch_id)))

    # Prune columns explicitly: Spark does not prune micro-batches, and this one is cached and read
    # several times.
    required_columns = dict.fromkeys(
        ["report_id", "spd", *STOP_KEY, *TIME_ORDER, *counter.order]
    )
    reports = counter.with_remembered_stops(
        filter_complete_reports(feed).select(*required_columns)
    )
    return [run.append_batches(reports, WARNINGS, build_warnings)]
