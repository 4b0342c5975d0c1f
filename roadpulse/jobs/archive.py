"""Ingestion and compaction jobs for the report archive."""

from pyspark.sql import DataFrame

from roadpulse.analytics.quality import get_latest_reports
from roadpulse.sources.text import find_malformed_lines, parse_reports
from roadpulse.storage.scratch import write_table

REPORTS = "reports"
QUARANTINE = "quarantine"
COMPACTED_REPORTS = "compacted_reports"


def ingest_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse valid lines into the typed `reports` table and return the written table.

    Malformed lines are written unchanged to `quarantine` with a rejection reason. Both tables
    retain the other columns of `lines`, such as the file name, and are overwritten on each run.
    """
    write_table(find_malformed_lines(lines), f"{output_dir}/{QUARANTINE}")
    return write_table(parse_reports(lines, strict=False), f"{output_dir}/{REPORTS}")


def compact_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate reports by vehicle and second, then overwrite and return `compacted_reports`."""
    return write_table(get_latest_reports(reports), f"{output_dir}/{COMPACTED_REPORTS}")
