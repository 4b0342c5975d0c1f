"""Speeding analytics: offences, repeat offenders and fine notices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadpulse.detectors.average_speed import (
    avg_speed_fines,
    get_crossings,
    zone_sessions,
)
from roadpulse.detectors.radar import speed_fines
from roadpulse.functions.measures import count_rows, max_of, min_of, alias_expressions
from roadpulse.functions.road import bucket, is_speeding
from roadpulse.operators.joins import join_as_of
from roadpulse.operators.periods import count_overlapping_spans
from roadpulse.operators.sessions import sessionize
from roadpulse.operators.summaries import count_above_thresholds
from roadpulse.rules import DAY_S, MAX_SILENCE_S, SPEED_LIMIT_MPH
from roadpulse.schemas import SEGMENT_KEYS, VEHICLE_CARRIAGEWAY_KEYS
from roadpulse.storage.scratch import materialize

CANDIDATE_LIMITS_MPH = range(50, 121, 5)


def compute_posted_limit_fines(
    reports: DataFrame, speed_limits: DataFrame, default_mph: int = SPEED_LIMIT_MPH
) -> DataFrame:
    """Return a fine for each report exceeding the posted limit for its segment and time.

    `default_mph` applies where no limit has been posted yet or the last one was lifted.
    """
    speeds = reports.select("time", "vid", "xway", "seg", "dir", "spd")
    return (
        join_as_of(speeds, speed_limits, SEGMENT_KEYS, at="time", tie_break="limit_id")
        .selectExpr(*speeds.columns, f"nvl(limit_mph, {default_mph}) AS limit_mph")
        .filter("spd > limit_mph")
    )


def build_speeding_episodes(reports: DataFrame) -> DataFrame:
    """Sessionize radar fines by vehicle and carriageway so each episode is charged once."""
    measures = {
        "min_seg": min_of("seg"),
        "max_seg": max_of("seg"),
        "top_spd": max_of("spd"),
        "fines": count_rows(),
    }
    return sessionize(
        speed_fines(reports), VEHICLE_CARRIAGEWAY_KEYS, MAX_SILENCE_S, measures
    )


def find_repeat_offenders(
    reports: DataFrame, min_offences: int = 3, within_s: int = DAY_S
) -> DataFrame:
    """Find vehicles starting `min_offences` or more speeding episodes within `within_s` seconds."""
    offence_spans = build_speeding_episodes(reports).selectExpr(
        "vid", "time1 AS span_start", f"bigint(time1) + {within_s - 1} AS span_end"
    )
    return (
        count_overlapping_spans(offence_spans, ["vid"])
        .groupBy("vid")
        .agg(
            *alias_expressions(
                flagged_at=f"int(min(time) FILTER (WHERE open >= {min_offences}))",
                peak_tally="max(open)",
                offences="sum(starting)",
            )
        )
        .filter("flagged_at IS NOT NULL")
    )


def build_fine_notices(reports: DataFrame, registrations: DataFrame) -> DataFrame:
    """Join each radar and average-speed fine to the registered keeper as of the offence start."""
    radar_fines = speed_fines(reports).selectExpr(
        "'speed' AS kind",
        *VEHICLE_CARRIAGEWAY_KEYS,
        "time AS offence_time",
        "double(spd) AS mph",
    )
    zone_fines = avg_speed_fines(reports).selectExpr(
        "'average' AS kind",
        *VEHICLE_CARRIAGEWAY_KEYS,
        "time1 AS offence_time",
        "avg_spd AS mph",
    )
    keepers = registrations.selectExpr(
        *("reg_id", "vid", "valid_from", "keeper_id"),
        "nullif(lower(trim(vehicle_class)), '') AS vehicle_class",
    )
    fines = materialize(radar_fines.unionByName(zone_fines), "fines")
    return join_as_of(fines, keepers, ["vid"], at="offence_time", tie_break="reg_id")


def build_keeper_statements(notices: DataFrame) -> DataFrame:
    """Aggregate `build_fine_notices` output by keeper and day; unknown keepers group under null."""
    return notices.groupBy(
        "keeper_id", *alias_expressions(day_no=bucket("offence_time", DAY_S))
    ).agg(
        *alias_expressions(
            vehicles="count(DISTINCT vid)",
            speed_fines="count_if(kind = 'speed')",
            avg_speed_fines="count_if(kind = 'average')",
            top_mph="max(mph)",
        )
    )


def count_fines_by_limit(
    reports: DataFrame, limits_mph: Sequence[int] = CANDIDATE_LIMITS_MPH
) -> DataFrame:
    """Count radar and average-speed fines, and vehicles fined, for each candidate speed limit."""

    def count_violations(kind: str, df: DataFrame, speed_col: str) -> DataFrame:
        above_min_limit = df.filter(f"{speed_col} > {min(limits_mph)}")
        return count_above_thresholds(
            above_min_limit, "vid", speed_col, limits_mph
        ).selectExpr(
            f"'{kind}' AS kind",
            "threshold AS limit_mph",
            "rows_above AS fines",
            "keys_above AS vehicles",
        )

    zone_counts = count_violations(
        "average", get_crossings(zone_sessions(reports)), "avg_spd"
    )
    return count_violations("speed", reports, "spd").unionByName(zone_counts)


def sample_fines(reports: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform sample of `size` distinct radar fines per expressway and day.

    Sampling is deterministic: it selects the fines with the lowest seeded hash of `report_id`.
    """
    fines = materialize(
        reports.filter(is_speeding())
        .selectExpr(
            "xway",
            f"{bucket('time', DAY_S)} AS day_no",
            "report_id",
            "vid",
            "time",
            "spd",
        )
        .distinct(),
        "fines",
    )
    population_sizes = fines.groupBy("xway", "day_no").agg(
        *alias_expressions(population="count(*)")
    )
    # Spark also pushes the row_number limit down to each task before the shuffle.
    sample_window = (
        f"PARTITION BY xway, day_no ORDER BY xxhash64({seed}L, report_id), report_id"
    )
    return (
        fines.selectExpr("*", f"row_number() OVER ({sample_window}) AS draw_no")
        .filter(f"draw_no <= {size}")
        .join(population_sizes, ["xway", "day_no"])
        .select(
            "xway", "day_no", "draw_no", "population", "report_id", "vid", "time", "spd"
        )
    )
