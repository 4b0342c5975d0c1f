"""Streaming traffic monitors: vehicle positions, zone speeds and vehicles that stop reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.measures import max_of, alias_expressions
from roadpulse.functions.road import in_zone, is_speeding
from roadpulse.operators.event_time import EVENT_TIME, to_stream_seconds
from roadpulse.operators.sessions import sessionize
from roadpulse.rules import DEFAULT_ZONE, EXIT_LANE, MAX_SILENCE_S, SLOT_S, Zone
from roadpulse.schemas import CARRIAGEWAY_KEYS
from roadpulse.sources.feeds import filter_complete_reports
from roadpulse.storage.keyed_table import KeyedTable
from roadpulse.streaming.clock import with_feed_watermark
from roadpulse.streaming.runs import StreamRun

VEHICLES = "vehicles"
ZONE_SPEEDS = "zone_speeds"
SILENT_VEHICLES = "silent_vehicles"

# Taking the max of this struct selects a vehicle's latest report.
_REPORT_BY_TIME = "struct(time, report_id, spd, xway, lane, dir, seg, pos)"


def get_vehicle_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the table maintained by `start_vehicle_tracking`, with one row per vehicle."""
    schema = (
        "vid BIGINT, time INT, spd INT, xway INT, lane INT, dir INT, seg INT, pos INT,"
        " reports BIGINT, speed_fines BIGINT"
    )
    return KeyedTable(spark, run.path(VEHICLES), schema, keys=["vid"])


def start_vehicle_tracking(feed: DataFrame, run: StreamRun) -> list[StreamingQuery]:
    """Track each vehicle's latest report and running counts. Reports may arrive in any order.

    Each micro-batch upserts the vehicles it contains, using the batch ID as the table version.
    """
    table = get_vehicle_table(feed.sparkSession, run)
    totals_df = (
        filter_complete_reports(feed)
        .groupBy("vid")
        .agg(
            *alias_expressions(
                latest=f"max({_REPORT_BY_TIME})",
                reports="count(*)",
                speed_fines=f"count_if({is_speeding()})",
            )
        )
        .selectExpr("vid", "latest.*", "reports", "speed_fines", "'upsert' AS action")
        .drop("report_id")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            # Already merged before a crash, but Spark's state advances only if the batch is run.
            batch_df.write.save(format="noop", mode="append")
        else:
            table.merge(batch_id, batch_df)

    return [run.for_each_batch(totals_df, VEHICLES, upsert_batch, mode="update")]


def start_zone_speeds(
    feed: DataFrame,
    run: StreamRun,
    zone: Zone = DEFAULT_ZONE,
    window_s: int = SLOT_S,
    every_s: int = 60,
) -> list[StreamingQuery]:
    """Append zone traffic metrics per carriageway and sliding window from a feed in event-time order.

    Streaming does not support `count(DISTINCT ...)`, so windows are aggregated per vehicle first.
    """
    window = F.window(EVENT_TIME, f"{window_s} seconds", f"{every_s} seconds")
    speeds_df = (
        with_feed_watermark(feed, in_zone(zone))
        .groupBy(window, *CARRIAGEWAY_KEYS, "vid")
        .agg(
            *alias_expressions(
                n="count(*)", fines=f"count_if({is_speeding()})", spd_sum="sum(spd)"
            )
        )
        .groupBy("window", *CARRIAGEWAY_KEYS)
        .agg(
            *alias_expressions(
                reports="sum(n)",
                vehicles="count(*)",
                speed_fines="sum(fines)",
                mean_spd="sum(spd_sum) / sum(n)",
            )
        )
        .selectExpr(
            *CARRIAGEWAY_KEYS,
            f"{to_stream_seconds('window.start')} AS window_start",
            *("reports", "vehicles", "speed_fines", "mean_spd"),
        )
    )
    return [run.append(speeds_df, ZONE_SPEEDS)]


def start_silence_watch(
    feed: DataFrame, run: StreamRun, silence_s: int = MAX_SILENCE_S
) -> list[StreamingQuery]:
    """Append the last report of each vehicle that stops reporting without having taken an exit.

    The feed must be in event-time order. The alert is emitted once other vehicles' reports advance
    the watermark more than `silence_s` seconds past that report, or when the feed ends.
    """
    sessions_df = sessionize(
        with_feed_watermark(feed), ["vid"], silence_s, {"last": max_of(_REPORT_BY_TIME)}
    )
    alerts_df = (
        sessions_df.select("vid", "last.*")
        .filter(f"lane <> {EXIT_LANE}")
        .drop("report_id", "lane")
    )
    return [run.append(alerts_df, SILENT_VEHICLES)]
