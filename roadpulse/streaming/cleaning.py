"""Streaming deduplication and quarantine of position reports from an arrival-ordered feed."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from roadpulse.functions.road import IS_COMPLETE, bucket
from roadpulse.operators.event_time import EVENT_TIME, watermark_ms
from roadpulse.rules import HOUR_S
from roadpulse.schemas import REPORT_FIELDS
from roadpulse.sources.feeds import drop_end_markers
from roadpulse.streaming.clock import arrived_within, with_feed_watermark
from roadpulse.streaming.runs import StreamRun

CLEAN_REPORTS = "reports"
QUARANTINE = "quarantine"

# Number of state entries that each event-time bucket is sharded across.
STATE_SHARDS = 32
_PERIOD_S = 900

_CLEAN_COLUMNS = (*REPORT_FIELDS, "first_received")
_MAX_UNMERGED_ROWS = 200_000

# Stateful functions have a high cost per output row, so output is serialized in batches, like state.
_PACKED_SCHEMA = "reports BINARY"
_PACK_ROWS = 2_000


def start_deduplication(
    feed: DataFrame,
    run: StreamRun,
    max_delay_s: int = HOUR_S,
    state_shards: int = STATE_SHARDS,
) -> list[StreamingQuery]:
    """Append each distinct report to the `reports` table as soon as it first arrives.

    Rows with nulls, and reports that are over `max_delay_s` late or timestamped after their
    arrival, go to the `quarantine` table with a `reason`.

    State store cost scales with the number of entries, so each 15-minute bucket of reports is
    serialized into `state_shards` entries. An entry expires once a duplicate of any of its reports
    would be rejected as late. Choose enough shards to keep entries under a million reports and all
    cores busy. The shard count must not change for the lifetime of a checkpoint.
    """
    is_on_time = arrived_within(max_delay_s)
    valid_df = with_feed_watermark(feed, is_on_time, max_delay_s).selectExpr(
        EVENT_TIME, *REPORT_FIELDS, "received AS first_received"
    )
    shard_expr = f"pmod(xxhash64({', '.join(REPORT_FIELDS)}), {state_shards})"
    deduplicated_df = (
        valid_df.selectExpr(
            "*", f"{bucket('time', _PERIOD_S)} * {state_shards} + {shard_expr} AS entry"
        )
        .groupBy("entry")
        .applyInPandasWithState(
            _deduplicate_with_state,
            _PACKED_SCHEMA,
            _PACKED_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    output_schema = valid_df.drop(EVENT_TIME).schema
    quarantine_df = (
        drop_end_markers(feed)
        .where(f"NOT ({IS_COMPLETE} AND {is_on_time})")
        .selectExpr(
            "*",
            f"""CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete'
                     WHEN time > received THEN 'ahead'
                     ELSE 'late' END AS reason""",
        )
    )
    return [
        run.append_batches(
            deduplicated_df,
            CLEAN_REPORTS,
            lambda df, _: _deserialize_rows(df, output_schema),
        ),
        run.append(quarantine_df, QUARANTINE),
    ]


def _deduplicate_with_state(
    _entry: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the earliest arrival of each report not yet in the group's state, and update the state."""
    if state.hasTimedOut:
        state.remove()
        return
    tables = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
    for chunk in chunks:
        # Compact whenever the row count doubles so that duplicates do not accumulate in memory.
        if tables and sum(map(len, tables)) > 2 * len(tables[0]) + _MAX_UNMERGED_ROWS:
            tables = [_deduplicate_keep_earliest(tables)]
        tables.append(
            pa.table({name: chunk[name].to_numpy() for name in _CLEAN_COLUMNS})
        )
    reports = _deduplicate_keep_earliest(tables)
    new_reports = reports.drop_null()
    if len(new_reports):
        state.update((_serialize_reports(reports.select(REPORT_FIELDS)),))
        offsets = range(0, len(new_reports), _PACK_ROWS)
        yield pd.DataFrame(
            {
                "reports": [
                    _serialize_reports(new_reports.slice(i, _PACK_ROWS))
                    for i in offsets
                ]
            }
        )
    max_event_time_ms = watermark_ms(pc.max(reports["time"]).as_py())
    state.setTimeoutTimestamp(max(max_event_time_ms, state.getCurrentWatermarkMs()))


def _deduplicate_keep_earliest(tables: list[pa.Table]) -> pa.Table:
    """Keep each report's earliest `first_received`, or null if it is in a table without that column."""
    min_received_agg = (
        "first_received",
        "min",
        pc.ScalarAggregateOptions(skip_nulls=False),
    )
    return (
        pa.concat_tables(tables, promote_options="default")
        .group_by(list(REPORT_FIELDS), use_threads=False)
        .aggregate([min_received_agg])
        .rename_columns({"first_received_min": "first_received"})
    )


def _serialize_reports(reports: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, reports.schema, options=options) as writer:
        writer.write_table(reports)
    return sink.getvalue().to_pybytes()


def _deserialize_rows(packed: DataFrame, schema: StructType) -> DataFrame:
    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["reports"]:
                yield from pa.ipc.open_stream(payload.as_py())

    return packed.mapInArrow(deserialize_batches, schema)
