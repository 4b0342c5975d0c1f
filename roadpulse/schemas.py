"""Input table schemas and common grouping keys."""

# The eight fields of a position report, in input line order.
REPORT_FIELDS = ("time", "vid", "spd", "xway", "lane", "dir", "seg", "pos")

# Grouping keys for a carriageway (one direction of an expressway) and a segment or vehicle on it.
CARRIAGEWAY_KEYS = ("xway", "dir")
SEGMENT_KEYS = ("xway", "dir", "seg")
VEHICLE_CARRIAGEWAY_KEYS = ("vid", "xway", "dir")

_REPORTS = (
    "report_id BIGINT, time INT, vid BIGINT, spd INT, xway INT, lane INT, dir INT, seg INT,"
    " pos INT, received INT"
)

TABLE_SCHEMAS = {
    "position_reports": _REPORTS,
    "dashcam_reports": _REPORTS,
    "trip_reviews": "review_id BIGINT, vid BIGINT, seen_at INT, dangerous BOOLEAN",
    "report_lines": "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING",
    "registrations": (
        "reg_id BIGINT, vid BIGINT, valid_from INT, keeper_id BIGINT, vehicle_class STRING"
    ),
    "patrol_logs": (
        "log_id BIGINT, logged_at INT, vid BIGINT, xway INT, dir INT, pos INT, crash BOOLEAN,"
        " remark STRING"
    ),
    "speed_limits": "limit_id BIGINT, xway INT, dir INT, seg INT, valid_from INT, limit_mph INT",
    "control_zones": "zone_id BIGINT, xway INT, first_seg INT, last_seg INT, limit_mph INT",
}
