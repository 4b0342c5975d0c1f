"""Streaming jobs for speed radar and average-speed fines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadpulse.detectors.average_speed import avg_speed_fines
from roadpulse.detectors.radar import speed_fines
from roadpulse.functions.road import in_zone
from roadpulse.rules import DEFAULT_ZONE, MAX_DELAY_S, SPEED_LIMIT_MPH, Zone
from roadpulse.sources.feeds import filter_complete_reports
from roadpulse.storage.alert_files import AVG_SPEED_FINES, SPEED_FINES
from roadpulse.streaming.clock import arrived_within, with_feed_watermark
from roadpulse.streaming.runs import StreamRun

NOT_ADMITTED = "not_admitted"


def start_speed_radar(
    feed: DataFrame, run: StreamRun, limit_mph: int = SPEED_LIMIT_MPH
) -> list[StreamingQuery]:
    """Append each radar fine to `speedfines.csv` as its report arrives, however late."""
    fines_df = speed_fines(filter_complete_reports(feed), limit_mph)
    return [run.append(fines_df, SPEED_FINES.name, "csv")]


def start_avg_speed_control(
    feed: DataFrame, run: StreamRun, zone: Zone = DEFAULT_ZONE, disorder_s: int = 0
) -> list[StreamingQuery]:
    """Append each average-speed fine to `avgspeedfines.csv` once its session has closed.

    The zone's reports should come in time order, give or take `disorder_s`. They alone advance the
    clock, so the last sessions of a quiet zone close with its next report or the end of the feed.
    """
    fines_df = avg_speed_fines(
        with_feed_watermark(feed, in_zone(zone), disorder_s), zone
    )
    return [run.append(fines_df, AVG_SPEED_FINES.name, "csv")]


def start_avg_speed_control_with_cutoff(
    feed: DataFrame,
    run: StreamRun,
    zone: Zone = DEFAULT_ZONE,
    max_delay_s: int = MAX_DELAY_S,
) -> list[StreamingQuery]:
    """Start average-speed control on an arrival-ordered feed, with a cutoff for late reports.

    A report is accepted based on its own delay, regardless of micro-batch boundaries. Zone reports
    that are too late, or timestamped after their arrival, go to the `not_admitted` table.
    """
    is_on_time = arrived_within(max_delay_s)
    fines_df = avg_speed_fines(
        with_feed_watermark(feed, f"{in_zone(zone)} AND {is_on_time}", max_delay_s),
        zone,
    )
    rejected_df = filter_complete_reports(feed).filter(
        f"{in_zone(zone)} AND NOT {is_on_time}"
    )
    return [
        run.append(fines_df, AVG_SPEED_FINES.name, "csv"),
        run.append(rejected_df, NOT_ADMITTED),
    ]
