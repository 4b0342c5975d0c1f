"""Small synthetic tables covering boundary values, ties, duplicates, nulls and numeric extremes."""

import random

from roadpulse.schemas import REPORT_FIELDS
from tests.support import (
    INT_MAX,
    INT_MIN,
    to_csv_line,
    make_trip_reports,
    report,
    make_stopped_reports,
)

# Start times near zero, the models' cutoff, the start of the second load and both int32 limits.
_EPOCHS = (-400, 2_159_600, 2_188_500, INT_MIN, INT_MAX - 6_000)
_STEPS_S = (30,) * 24 + (0, 1, 29, 31, 60, 61, 120, 121)
_DELAYS_S = (0,) * 20 + (-1, 1, 30, 31, 300, 301, 3600, 3601)
_VIDS = (0, 0, 0, 1, 2, 3, 4, 5, -7, 2**63 - 1, -(2**63))

# Synthetic lines that are deliberately malformed or unusual.
_EDGE_CASE_LINES = (
    "",
    " ",
    ",,,,,,,",
    ",,,,,,",
    "time,vid,spd,xway,lane,dir,seg,pos",
    "1,2,95,0,1,0,10",
    "1,2,95,0,1,0,10,5 ",
    "1,2,95,0,1,0,10,5\u2028",
    "1,2,95,0,1,0,10,5\u0085,9",
    '1,2,"95",0,1,0,10,5',
    "1,2,95.0,0,1,0,10,5",
    "1,2,９５,0,1,0,10,5",
    "1,2,+,0,1,0,10,5",
    "1,2,95,0,1,0,10,2147483648",
    "1,-2147483649,x,0,1,0,10,5",
    f"1,2,{'9' * 60},0,1,0,10,5",
    f"1,2,{'0' * 60}95,0,1,0,10,5",
    "+1,-0,+95,0,1,0,10,-2147483648,",
    f"2147483647,2,95,0,1,0,10,5,{'é, ' * 5_000}",
)


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    reports = _generate_reports(rng)
    complete_reports = [row for row in reports if None not in row.values()]
    return {
        "position_reports": reports,
        "report_lines": _generate_raw_lines(rng, reports),
        "registrations": _generate_registrations(rng, complete_reports),
        "patrol_logs": _generate_patrol_logs(
            rng, [row for row in complete_reports if row["spd"] == 0]
        ),
        "speed_limits": _generate_speed_limits(rng, complete_reports),
        "control_zones": [
            (1, 0, 52, 56, 60),
            (2, 0, 52, 56, 60),
            (3, 1, 51, 54, 0),
            (4, 0, 56, 52, 60),
            (5, 0, 53, 53, 60),
            (6, 1, None, 56, 60),
            (7, 1, 52, 56, None),
            (8, 5, INT_MIN, INT_MAX, -1),
        ],
    }


def _clamp_to_int32(value):
    return max(INT_MIN, min(INT_MAX, value))


def _generate_reports(rng):
    rows = [
        row
        for epoch in _EPOCHS
        for _ in range(24)
        for row in _generate_trip(rng, epoch)
    ]
    rows += make_trip_reports((10, 52, INT_MIN), (11, 56, INT_MAX), vid=8, spd=INT_MAX)
    rows += make_trip_reports((12, 56, 0), vid=8, spd=INT_MIN)
    rows += make_trip_reports((0, INT_MIN, 0), (30, INT_MAX, 900), vid=9, xway=5)
    rows += make_stopped_reports(0, 3600, 7200, 10_800, 14_401, 14_402, vid=10)
    for seg in (INT_MIN, INT_MAX):
        rows += make_stopped_reports(
            INT_MIN, 0, 1, 2, 3, INT_MAX, vid=11, seg=seg, dir=int(seg > 0)
        )
    rows += [report(time, vid=12, spd=91) for time in (0, 121, 86_400, 86_521, 172_799)]
    report_ids = rng.sample(range(-(2**62), 2**62 - 1), len(rows))
    for row, report_id in zip(rows, report_ids, strict=True):
        row.update(
            report_id=report_id,
            received=_clamp_to_int32(row["time"] + rng.choice(_DELAYS_S)),
        )
    incomplete_rows = [
        {**row, "report_id": row["report_id"] + 1, rng.choice(REPORT_FIELDS): None}
        for row in rng.sample(rows, 60)
    ]
    duplicates = (
        rng.choices(rows + incomplete_rows, k=80)
        + [next(r for r in rows if r["spd"] == 0)] * 400
    )
    return rng.sample(all_rows := rows + incomplete_rows + duplicates, len(all_rows))


def _generate_trip(rng, epoch):
    vid = rng.choice(_VIDS)
    xway = rng.choice((0, 0, 1))
    direction = rng.choice((0, 1, 2))
    direction_sign = 1 if direction == 0 else -1
    time = epoch + 30 * rng.randrange(20)
    pos = 87_600 - direction_sign * 6_000
    cruise_speed = rng.choice((29, 60, 61, 90, 91, 121))
    for _ in range(rng.randrange(1, 16)):
        speeds = [0] * rng.randrange(3, 7) if rng.random() < 0.15 else [cruise_speed]
        for spd in speeds:
            location = {"xway": xway, "dir": direction, "seg": pos // 1609, "pos": pos}
            yield report(
                _clamp_to_int32(time),
                vid,
                spd=spd,
                lane=rng.choice((1, 2, 4, 7)),
                **location,
            )
            time += rng.choice(_STEPS_S)
        pos += direction_sign * 300 * (cruise_speed // 20)


def _generate_raw_lines(rng, reports):
    lines = [to_csv_line(row) for row in reports] + list(_EDGE_CASE_LINES)
    file_names = ("a.csv", "a.csv", "A.csv", "a.csv ", "")
    rows = [
        (i, rng.choice(file_names), rng.randrange(400), line)
        for i, line in enumerate(lines)
    ]
    return [*rows, (-1, "clean.csv", 1, to_csv_line(report(0)))]


def _generate_registrations(rng, reports):
    vehicle_classes = ("car", " Van ", "TRUCK\t", "", "  ", None)
    sampled_keys = [(row["vid"], row["time"]) for row in rng.sample(reports, 30)]
    registrations = [
        (reg_id, vid, time, rng.choice((1, 2, None)), rng.choice(vehicle_classes))
        for reg_id, (vid, time) in enumerate(rng.choices(sampled_keys, k=60))
    ]
    return registrations + registrations[::4]


def _generate_patrol_logs(rng, stopped_reports):
    return [
        (
            log_id,
            _clamp_to_int32(row["time"] + rng.choice((-901, -900, 0, 200, 900, 901))),
            rng.choice((row["vid"],) * 4 + (404, None)),
            row["xway"],
            rng.choice((row["dir"],) * 6 + (None,)),
            rng.choice(
                [row["pos"] + offset for offset in (-301, -300, -13, 0, 300, 301)]
                + [None]
            ),
            rng.choice((True, True, False, None)),
            None,
        )
        for log_id, row in enumerate(rng.sample(stopped_reports, 120))
    ]


def _generate_speed_limits(rng, reports):
    sampled_keys = [
        (r["xway"], r["dir"], r["seg"], r["time"]) for r in rng.sample(reports, 60)
    ]
    return [
        (limit_id, *key, rng.choice((-1, 60, 90, 130, None)))
        for limit_id, key in enumerate(rng.choices(sampled_keys, k=120))
    ]
