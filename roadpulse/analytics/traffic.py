"""Road-wide traffic analytics: trips, flows, speeds and congestion."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from roadpulse.functions.measures import (
    count_rows,
    max_of,
    min_of,
    alias_expressions,
    sum_of,
)
from roadpulse.functions.road import (
    IS_MOVING,
    IS_STOPPED,
    average_mph,
    bucket,
    bucket_start,
    difference,
    is_speeding,
)
from roadpulse.operators.ordered import with_predecessor
from roadpulse.operators.regions import summarize_regions
from roadpulse.operators.sessions import sessionize
from roadpulse.operators.summaries import compute_exact_percentiles
from roadpulse.rules import (
    DAY_S,
    HOUR_S,
    MAX_SILENCE_S,
    REPORT_INTERVAL_S,
    SEGMENTS,
    SLOT_S,
)
from roadpulse.schemas import CARRIAGEWAY_KEYS, SEGMENT_KEYS, VEHICLE_CARRIAGEWAY_KEYS

# Journey estimates default to free-flow speed where data is missing and clamp to a minimum speed.
_FREE_FLOW_MPH = 60
_CRAWL_MPH = 5

_SLOTS_PER_DAY = DAY_S // SLOT_S
_MAX_JOURNEY_SLOTS = SEGMENTS * (HOUR_S // _CRAWL_MPH) // SLOT_S


def sessionize_trips(reports: DataFrame) -> DataFrame:
    """Sessionize reports into trips per vehicle and carriageway, splitting on gaps over 2 min."""
    measures = {
        "entry": min_of("struct(time, report_id, seg)"),
        "exit": max_of("struct(time, report_id, seg)"),
        "reports": count_rows(),
        "stopped_reports": count_rows(IS_STOPPED),
        "speed_fines": count_rows(is_speeding()),
        "min_pos": min_of("pos"),
        "max_pos": max_of("pos"),
    }
    distance = difference("max_pos", "min_pos")
    return sessionize(
        reports, VEHICLE_CARRIAGEWAY_KEYS, MAX_SILENCE_S, measures
    ).selectExpr(
        *(*VEHICLE_CARRIAGEWAY_KEYS, "time1", "time2"),
        "entry.seg AS entry_seg",
        "exit.seg AS exit_seg",
        *("reports", "stopped_reports", "speed_fines"),
        f"{distance} AS span_m",
        f"{average_mph(distance, difference('time2', 'time1'), truncate=False)} AS avg_spd",
    )


def compute_origin_destination_flows(reports: DataFrame) -> DataFrame:
    """Compute trip count, distinct vehicles and mean duration per entry/exit segment pair."""
    return (
        sessionize_trips(reports)
        .groupBy(*CARRIAGEWAY_KEYS, "entry_seg", "exit_seg")
        .agg(
            *alias_expressions(
                trips="count(*)",
                vehicles="count(DISTINCT vid)",
                mean_duration_s=f"avg({difference('time2', 'time1')})",
            )
        )
    )


def summarize_segment_traffic(reports: DataFrame) -> DataFrame:
    """Aggregate volume, stops, speeding and mean speed per segment and five-minute slot."""
    return reports.groupBy(
        *SEGMENT_KEYS, *alias_expressions(slot_start=bucket_start("time", SLOT_S))
    ).agg(
        *alias_expressions(
            reports="count(*)",
            vehicles="count(DISTINCT vid)",
            stopped_reports=f"count_if({IS_STOPPED})",
            speed_fines=f"count_if({is_speeding()})",
            mean_spd="avg(spd)",
        )
    )


def compute_segment_speed_percentiles(reports: DataFrame) -> DataFrame:
    """Compute the exact p50, p85 and p95 speeds of moving traffic per segment."""
    percentiles = {"p50": 50, "p85": 85, "p95": 95}
    moving_reports = reports.where(IS_MOVING)
    return compute_exact_percentiles(
        moving_reports, SEGMENT_KEYS, "spd", percentiles, {"reports": count_rows()}
    )


def find_harsh_braking_segments(reports: DataFrame, drop_mph: int = 30) -> DataFrame:
    """Find segments where vehicles slowed by at least `drop_mph` between consecutive reports.

    No deduplication is needed: duplicates sort together and are filtered out by their zero time
    delta.
    """
    speeds = reports.select("report_id", "vid", *SEGMENT_KEYS, "time", "spd")
    return (
        with_predecessor(speeds, VEHICLE_CARRIAGEWAY_KEYS, "report_id", SLOT_S)
        .where(
            f"{difference('time', 'previous.time')} BETWEEN 1 AND {REPORT_INTERVAL_S}"
        )
        .selectExpr(
            *SEGMENT_KEYS, "vid", f"{difference('previous.spd', 'spd')} AS lost"
        )
        .groupBy(*SEGMENT_KEYS)
        .agg(
            *alias_expressions(
                moves="count(*)",
                harsh_moves=f"count_if(lost >= {drop_mph})",
                vehicles=f"count(DISTINCT if(lost >= {drop_mph}, vid, NULL))",
                worst_drop="max(lost)",
            )
        )
        .where("harsh_moves > 0")
    )


def detect_jams(reports: DataFrame, threshold_mph: int = 30) -> DataFrame:
    """Detect traffic jams as connected components of slow (segment, five-minute slot) cells."""
    slow_cells = (
        reports.groupBy(
            *CARRIAGEWAY_KEYS,
            *alias_expressions(x=bucket("time", SLOT_S), y="bigint(seg)"),
        )
        .agg(
            *alias_expressions(
                cell_id="min(report_id)", n="count(*)", spd_sum="sum(spd)"
            )
        )
        .where(f"spd_sum < {threshold_mph} * n")
    )
    measures = {
        "onset": min_of("struct(x, y)"),
        "last_x": max_of("x"),
        "min_seg": min_of("int(y)"),
        "max_seg": max_of("int(y)"),
        "cells": count_rows(),
        "reports": sum_of("n"),
    }
    return summarize_regions(slow_cells, CARRIAGEWAY_KEYS, measures).selectExpr(
        *CARRIAGEWAY_KEYS,
        f"onset.x * {SLOT_S} AS first_slot",
        "int(onset.y) AS first_seg",
        f"last_x * {SLOT_S} AS last_slot",
        *("min_seg", "max_seg", "cells", "reports"),
    )


def estimate_journey_times(reports: DataFrame) -> DataFrame:
    """Estimate end-to-end travel time per carriageway and five-minute departure slot with traffic.

    Each segment uses the speed measured at the time it is reached, so the computation is
    sequential. Each task simulates one day's departures using that day's speeds plus a lookahead
    for the longest possible journey: at most 52,800 values, regardless of traffic volume.
    """
    day_range = (
        f"sequence({bucket(f'slot - {_MAX_JOURNEY_SLOTS}', _SLOTS_PER_DAY)},"
        f" {bucket('slot', _SLOTS_PER_DAY)})"
    )
    return (
        reports.where(f"dir IN (0, 1) AND seg BETWEEN 0 AND {SEGMENTS - 1}")
        .groupBy(*SEGMENT_KEYS, *alias_expressions(slot=bucket("time", SLOT_S)))
        .agg(*alias_expressions(mph=f"greatest(floor(avg(spd)), {_CRAWL_MPH})"))
        .selectExpr("*", f"explode({day_range}) AS day_no")
        .groupBy(*CARRIAGEWAY_KEYS, "day_no")
        .applyInPandas(
            _simulate_journeys,
            "xway INT, dir INT, depart BIGINT, journey_s BIGINT, slowest_spd INT",
        )
    )


def _simulate_journeys(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    xway, direction, day_no = key
    slots = cells["slot"].to_numpy() - day_no * _SLOTS_PER_DAY
    speeds = np.full((_SLOTS_PER_DAY + _MAX_JOURNEY_SLOTS, SEGMENTS), _FREE_FLOW_MPH)
    speeds[slots, cells["seg"]] = cells["mph"]

    departure_times = np.unique(slots[slots < _SLOTS_PER_DAY]) * SLOT_S
    current_times = departure_times.copy()
    min_speeds = np.full_like(departure_times, speeds.max())
    for seg in range(SEGMENTS) if direction == 0 else reversed(range(SEGMENTS)):
        mph = speeds[current_times // SLOT_S, seg]
        current_times += (HOUR_S + mph - 1) // mph
        min_speeds = np.minimum(min_speeds, mph)
    return pd.DataFrame(
        {
            "xway": xway,
            "dir": direction,
            "depart": day_no * DAY_S + departure_times,
            "journey_s": current_times - departure_times,
            "slowest_spd": min_speeds,
        }
    )
