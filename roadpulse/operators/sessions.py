"""Sessionization of keyed rows by inactivity gap."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.measures import (
    Measures,
    aggregate_measures,
    merge_partial_measures,
    max_of,
    min_of,
    alias_expressions,
)
from roadpulse.functions.road import bucket
from roadpulse.operators.event_time import EVENT_TIME, with_watermark

# Makes streaming queries merge sessions within each partition before the shuffle.
MERGE_IN_TASKS_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

_SPAN = {"time1": min_of("time"), "time2": max_of("time")}


def sessionize(
    df: DataFrame, keys: Sequence[str], gap_s: int, measures: Measures
) -> DataFrame:
    """Return one row per session: `keys`, first and last `time` (`time1`, `time2`) and `measures`.

    Rows exactly `gap_s` apart share a session. A stream emits each session once the watermark has
    passed its end; a stream without a watermark is assumed to be in time order.

    In batch mode, rows in the same bucket of `gap_s + 1` seconds always share a session, so they are
    pre-aggregated before the shuffle. The merge cost per key then depends on the time range rather
    than the row count: under 3,000 buckets per day for a 30 s gap.
    """
    session_measures = {**_SPAN, **measures}
    if df.isStreaming:
        if df.sparkSession.conf.get(MERGE_IN_TASKS_SETTING, None) is None:
            message = "read the stream through streaming_session, or a shared id goes to one task"
            warnings.warn(message, stacklevel=2)
        watermarked = df if EVENT_TIME in df.columns else with_watermark(df)
        session_window = F.session_window(EVENT_TIME, f"{gap_s} seconds")
        return (
            watermarked.groupBy(*keys, session_window)
            .agg(*aggregate_measures(session_measures))
            .drop("session_window")
        )
    time_bucket = alias_expressions(stretch=bucket("time", gap_s + 1))
    partial_sessions = df.groupBy(*keys, *time_bucket).agg(
        *aggregate_measures(session_measures)
    )
    return merge_sessions(partial_sessions, keys, gap_s, measures)


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap_s: int, measures: Measures
) -> DataFrame:
    """Merge partial sessions that overlap or are at most `gap_s` apart.

    Merging the sessions of several datasets is equivalent to sessionizing their union.
    """
    gap_duration = F.expr(
        f"make_interval(0, 0, 0, 0, 0, 0, bigint(time2) - time1 + {gap_s})"
    )
    return (
        partial_sessions.groupBy(
            *keys, F.session_window(F.expr("timestamp_seconds(time1)"), gap_duration)
        )
        .agg(*merge_partial_measures({**_SPAN, **measures}))
        .drop("session_window")
    )
