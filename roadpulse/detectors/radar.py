"""Speed radar: detect speeding in individual position reports."""

from pyspark.sql import DataFrame

from roadpulse.functions.road import is_speeding
from roadpulse.rules import SPEED_LIMIT_MPH


def speed_fines(reports: DataFrame, limit_mph: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Return one fine per report above the speed limit. Accepts batch or streaming input."""
    return reports.filter(is_speeding(limit_mph)).select(
        "time", "vid", "xway", "seg", "dir", "spd"
    )
