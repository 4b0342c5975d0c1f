"""Watermarks for streams whose event times are integer seconds from an arbitrary epoch."""

from pyspark.sql import DataFrame

from roadpulse.rules import DAY_S

EVENT_TIME = "event_time"

# Spark always treats timestamps at or before the Unix epoch as late. This offset moves all 32-bit
# times past the epoch, and is a whole number of days so that windows stay aligned.
_EPOCH_OFFSET_S = 25_000 * DAY_S


def with_watermark(
    df: DataFrame, time_expr: str = "time", disorder_s: int = 0
) -> DataFrame:
    """Add a watermarked `event_time` column derived from the SQL expression `time_expr`.

    A row is on time if it is at most `disorder_s` behind the maximum time seen so far; older rows
    may be dropped by the downstream stateful operator. The watermark delay includes one extra
    second, because more rows may still arrive for the latest second.
    """
    timestamped = df.selectExpr(
        "*", f"timestamp_seconds({time_expr} + {_EPOCH_OFFSET_S}) AS {EVENT_TIME}"
    )
    return timestamped.withWatermark(EVENT_TIME, f"{disorder_s + 1} seconds")


def to_stream_seconds(timestamp: str) -> str:
    """Return SQL that converts an event timestamp back to stream time in seconds."""
    return f"(unix_seconds({timestamp}) - {_EPOCH_OFFSET_S})"


def watermark_ms(time_s: int) -> int:
    """Convert stream time in seconds to a watermark value in milliseconds."""
    return (time_s + _EPOCH_OFFSET_S) * 1000
