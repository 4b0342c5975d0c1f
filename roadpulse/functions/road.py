"""SQL expressions for time, position and speed. Differences use 64-bit arithmetic."""

from roadpulse.rules import (
    MPH_PER_METRE_PER_SECOND,
    SEGMENT_LENGTH_M,
    SPEED_LIMIT_MPH,
    Zone,
)
from roadpulse.schemas import REPORT_FIELDS

IS_COMPLETE = "(" + " AND ".join(f"{name} IS NOT NULL" for name in REPORT_FIELDS) + ")"
IS_STOPPED = "(spd = 0)"
IS_MOVING = "(spd > 0)"
IS_SEGMENT_MISMATCH = f"(seg <> floor(pos / {SEGMENT_LENGTH_M}))"

# Seconds between a report's event time and its arrival time.
DELAY = "(bigint(received) - time)"

# 1 for traffic that moves toward higher segments and positions, -1 for all other traffic.
DIRECTION_SIGN = "if(dir = 0, 1L, -1L)"


def is_speeding(limit_mph: int = SPEED_LIMIT_MPH) -> str:
    """Return a SQL predicate that matches reports above the speed limit."""
    return f"(spd > {limit_mph})"


def in_zone(zone: Zone) -> str:
    """Return a SQL predicate that matches reports inside the zone."""
    return f"(seg BETWEEN {zone.first_seg} AND {zone.last_seg})"


def upstream_segment(distance: str) -> str:
    """Return SQL for the segment `distance` segments upstream of `seg`; null on 32-bit overflow."""
    return f"try_cast(seg - {DIRECTION_SIGN} * {distance} AS INT)"


def difference(left: str, right: str) -> str:
    """Return SQL for `left - right`, widened to BIGINT so 32-bit operands cannot overflow."""
    return f"(bigint({left}) - {right})"


def bucket(value: str, width: int) -> str:
    """Return SQL for the bucket index of `value`, with buckets of `width` seconds or metres."""
    return f"floor(({value}) / {width})"


def bucket_start(value: str, width: int) -> str:
    """Return SQL that rounds `value` down to a multiple of `width`."""
    return f"({bucket(value, width)} * {width})"


def average_mph(distance_m: str, duration_s: str, *, truncate: bool) -> str:
    """Return SQL for the average speed in mph; null if the duration is zero.

    With `truncate`, the speed is truncated to whole metres per second before conversion.
    """
    division_op = "div" if truncate else "/"
    return f"(({distance_m} {division_op} nullif({duration_s}, 0)) * {MPH_PER_METRE_PER_SECOND}D)"
