"""Thresholds, units and time intervals used by the alert rules."""

from dataclasses import dataclass

# Enforcement rules: the radar speed limit, the m/s to mph conversion factor, and the number of
# stopped reports at one position that triggers an accident alert.
SPEED_LIMIT_MPH = 90
MPH_PER_METRE_PER_SECOND = 2.23694
ACCIDENT_REPORTS = 4

# Layout of an expressway.
SEGMENTS = 100
SEGMENT_LENGTH_M = 1609
EXIT_LANE = 4

# Vehicles report every 30 s. A gap of over 120 s ends a trip, standstill or speeding session.
REPORT_INTERVAL_S = 30
MAX_SILENCE_S = 120

# Maximum plausible vehicle speed: 200 mph, or about 90 m/s.
MAX_SPEED_MPH = 200
MAX_METRES_PER_SECOND = 90

# Reports delayed by more than five minutes are considered late.
MAX_DELAY_S = 300

# Reporting periods.
SLOT_S = 300
HOUR_S = 3600
DAY_S = 86400


@dataclass(frozen=True)
class Zone:
    """A segment range under average-speed control, on every expressway and in both directions.

    Attributes:
        first_seg: Lowest segment of the zone, inclusive.
        last_seg: Highest segment of the zone, inclusive.
        limit_mph: Maximum average speed allowed without a fine.
        gap_s: Maximum gap in seconds between consecutive reports in the same session.
    """

    first_seg: int = 52
    last_seg: int = 56
    limit_mph: float = 60
    gap_s: int = 30

    def __post_init__(self) -> None:
        if self.first_seg >= self.last_seg:
            raise ValueError("a zone's first segment must be below its last")
        if self.gap_s < 1:
            raise ValueError("a zone's gap must be at least one second")


DEFAULT_ZONE = Zone()


@dataclass(frozen=True)
class AlertRules:
    """Configuration for jobs that run all three detectors."""

    speed_limit_mph: int = SPEED_LIMIT_MPH
    zone: Zone = DEFAULT_ZONE
    accident_reports: int = ACCIDENT_REPORTS


DEFAULT_RULES = AlertRules()
