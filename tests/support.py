"""Helpers to build small test inputs and compare results."""

import itertools
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from roadpulse.schemas import REPORT_FIELDS, TABLE_SCHEMAS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_ARROW_TYPES = {
    "INT": "int32",
    "BIGINT": "int64",
    "STRING": "string",
    "BOOLEAN": "bool",
}
_report_ids = itertools.count(1)


def report(time, vid=1, **fields):
    """Build a position report with a unique ID, no arrival delay and non-alerting defaults."""
    defaults = {"spd": 50, "xway": 0, "lane": 1, "dir": 0, "seg": 10, "pos": 16_500}
    metadata = {
        "report_id": next(_report_ids),
        "time": time,
        "vid": vid,
        "received": time or 0,
    }
    return {**defaults, **metadata, **fields}


def make_stopped_reports(*times, vid=1, **fields):
    """Build zero-speed reports for one vehicle at a single position."""
    return [report(time, vid, spd=0, **fields) for time in times]


def make_trip_reports(*points, vid=1, **fields):
    """Build reports for one vehicle from `(time, seg, pos)` points."""
    return [report(time, vid, seg=seg, pos=pos, **fields) for time, seg, pos in points]


def to_csv_line(row):
    return ",".join(str(row[name]) for name in REPORT_FIELDS)


def to_csv_text(reports):
    return "".join(f"{to_csv_line(row)}\n" for row in reports)


def to_arrow_table(rows, schema):
    """Convert tuples or dicts to an Arrow table using a Spark DDL schema string."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[spark_type]) for name, spark_type in columns]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema=TABLE_SCHEMAS["position_reports"]):
    return spark.createDataFrame(to_arrow_table(rows, schema))


def write_tables(folder, **tables):
    """Write every table to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(query))


def assert_matches_sql(df, data_dir, query):
    """Assert that `df` has the same column names, types and rows as the DuckDB query result.

    Row order is ignored, duplicate counts must match, and doubles are compared exactly.
    """
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    actual_rows, expected_rows = (
        Counter(zip(*t.to_pydict().values(), strict=True)) for t in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:5]}, missing: {list(expected_rows - actual_rows)[:5]}"
