"""Event-time watermarking and lateness filters for report feeds."""

from pyspark.sql import DataFrame

from roadpulse.functions.measures import alias_expressions
from roadpulse.functions.road import DELAY, IS_COMPLETE
from roadpulse.operators.event_time import with_watermark
from roadpulse.sources.feeds import END_OF_FEED, drop_end_markers

# Event time of the end marker, decades after any signed 32-bit timestamp.
_END_OF_FEED_TIME_S = 2**32


def with_feed_watermark(
    feed: DataFrame, predicate: str = "true", disorder_s: int = 0
) -> DataFrame:
    """Return the complete reports matching `predicate`, with a watermark that ignores other reports.

    Reports may be up to `disorder_s` out of order. The end marker closes all sessions and windows.
    """
    filtered_df = feed.filter(f"({IS_COMPLETE} AND {predicate}) OR {END_OF_FEED}")
    watermarked_df = with_watermark(
        filtered_df, f"if({END_OF_FEED}, {_END_OF_FEED_TIME_S}, time)", disorder_s
    )
    # Besides reporting the maximum event time in the query progress, `observe` stops Spark from
    # pushing downstream filters below the watermark, where they would discard the end marker.
    return drop_end_markers(
        watermarked_df.observe("clock", *alias_expressions(highest_time="max(time)"))
    )


def arrived_within(max_delay_s: int) -> str:
    """Return a SQL predicate for reports received 0 to `max_delay_s` seconds after their event time.

    On an arrival-ordered feed, matching reports are at most `max_delay_s` out of order.
    """
    return f"({DELAY} BETWEEN 0 AND {max_delay_s})"
