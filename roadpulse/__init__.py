"""Speed enforcement, accident detection and traffic analytics on PySpark."""

import sys

from pyspark import cloudpickle

from roadpulse.detectors.accidents import accident_alerts
from roadpulse.detectors.average_speed import avg_speed_fines, zone_sessions
from roadpulse.detectors.radar import speed_fines
from roadpulse.jobs.alerts import read_alerts, run_alerts, run_live_alerts
from roadpulse.rules import AlertRules, Zone
from roadpulse.sources.text import parse_reports, read_reports
from roadpulse.storage.scratch import scratch_scope

__all__ = [
    "AlertRules",
    "Zone",
    "accident_alerts",
    "avg_speed_fines",
    "parse_reports",
    "read_alerts",
    "read_reports",
    "run_alerts",
    "run_live_alerts",
    "scratch_scope",
    "speed_fines",
    "zone_sessions",
]

# Serialize the pandas functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
