"""Shared CTEs and SQL fragments for the DuckDB reference queries.

The `*_SQL` constant next to a query is its reference implementation, written for clarity rather
than scale. The tests compare the Spark results against these statements.
"""

COMPLETE_REPORTS = "SELECT * FROM position_reports WHERE COLUMNS(*) IS NOT NULL"

# Split each line into fields and find the 1-based index of the first invalid one among the first eight.
CHECKED_LINES = """
    SELECT *, len(fields) >= 8 AND field_no IS NULL AS valid FROM (
      SELECT *, string_split(line, ',') AS fields,
             list_position([regexp_full_match(f, '[+-]?[0-9]+') AND TRY_CAST(f AS INT) IS NOT NULL
                            FOR f IN string_split(line, ',')[1:8]], false) AS field_no
      FROM report_lines)"""

PARSED_LINES = f"""
    SELECT line_id, file_name, line_no, n[1] AS time, n[2] AS vid, n[3] AS spd, n[4] AS xway,
           n[5] AS lane, n[6] AS dir, n[7] AS seg, n[8] AS pos
    FROM (SELECT *, TRY_CAST(fields[1:8] AS INT[]) AS n FROM ({CHECKED_LINES}) WHERE valid)"""


def sessionize_sql(source: str, partition_keys: str, gap_s: int) -> str:
    """Build a subquery that adds a per-key session number, `run`, incremented at gaps over `gap_s`."""
    window = f"(PARTITION BY {partition_keys} ORDER BY time)"
    return f"""(
      SELECT *, sum(opens) OVER {window} AS run FROM (
        SELECT *, CASE WHEN time::BIGINT - lag(time) OVER {window} <= {gap_s} THEN 0 ELSE 1 END
                  AS opens
        FROM {source}))"""


def accident_alerts_sql(
    source: str, partition_keys: str = "vid, pos", order: str = ""
) -> str:
    """Build a subquery that derives accident alerts from the stopped reports in `source`."""
    return f"""(
      SELECT min(time) OVER last_four AS time1, max(time) OVER last_four AS time2,
             vid, xway, seg, dir, pos
      FROM {source}
      WINDOW last_four AS (
        PARTITION BY {partition_keys} ORDER BY {order or "time, xway, seg, dir"} ROWS 3 PRECEDING)
      QUALIFY count(*) OVER last_four = 4)"""


def with_report_ctes(query: str, reports: str = COMPLETE_REPORTS) -> str:
    """Wrap `query` with the shared CTEs, using the `reports` statement as their source."""
    return f"""
    WITH reports AS ({reports}),
    speeding AS (SELECT * FROM reports WHERE spd > 90),
    stopped AS (SELECT * FROM reports WHERE spd = 0),
    zone_reports AS (SELECT * FROM reports WHERE seg BETWEEN 52 AND 56),
    session_reports AS {sessionize_sql("zone_reports", "vid, xway, dir", 30)},
    sessions AS (
      SELECT vid, xway, dir, run, min(time) AS time1, max(time) AS time2,
             min(pos) AS min_pos, max(pos) AS max_pos, count(*) AS reports,
             bool_or(seg = 52) AS saw_52, bool_or(seg = 56) AS saw_56
      FROM session_reports GROUP BY ALL),
    crossings AS (
      SELECT *, time2::BIGINT - time1 AS duration,
             ((max_pos::BIGINT - min_pos) // duration) * 2.23694::DOUBLE AS avg_spd,
             ((max_pos::BIGINT - min_pos) / duration) * 2.23694::DOUBLE AS true_spd
      FROM (SELECT * FROM sessions WHERE saw_52 AND saw_56 AND time1 < time2)),
    fined AS (SELECT * FROM crossings WHERE avg_spd > 60),
    alerts AS {accident_alerts_sql("stopped")},
    episodes AS (
      SELECT vid, xway, dir, min(time) AS time1, max(time) AS time2, min(seg) AS min_seg,
             max(seg) AS max_seg, max(spd) AS top_spd, count(*) AS fines
      FROM {sessionize_sql("speeding", "vid, xway, dir", 120)} GROUP BY vid, xway, dir, run),
    incidents AS (
      SELECT vid, xway, dir, seg, pos, min(time) AS time1, max(time) AS time2, count(*) AS reports
      FROM {sessionize_sql("stopped", "vid, xway, dir, seg, pos", 120)}
      GROUP BY vid, xway, dir, seg, pos, run HAVING count(*) >= 4),
    trips AS (
      SELECT vid, xway, dir, min(time) AS time1, max(time) AS time2,
             first(seg ORDER BY time, report_id) AS entry_seg,
             last(seg ORDER BY time, report_id) AS exit_seg,
             count(*) AS reports, count(*) FILTER (spd = 0) AS stopped_reports,
             count(*) FILTER (spd > 90) AS speed_fines, max(pos)::BIGINT - min(pos) AS span_m
      FROM {sessionize_sql("reports", "vid, xway, dir", 120)} GROUP BY vid, xway, dir, run)
    SELECT * FROM ({query})"""
