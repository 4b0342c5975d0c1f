"""Tests for parsing report lines. The malformed lines are synthetic."""

import gzip

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from roadpulse import parse_reports, read_reports
from roadpulse.sources.feeds import LineFolder
from roadpulse.sources.text import find_malformed_lines
from tests.support import INT_MAX, INT_MIN, create_df, collect_sorted_rows

ACCEPTED_LINES = [
    "0,1,95,0,1,0,10,5",
    "-0,1,+95,0,1,0,10,5",
    "0,1,95,0,1,0,10,5,",
    '0,1,95,0,1,0,10,5,99,"any, thing"',
    "0,1,95,0,1,0,10,00000000000000000000000005",
]
REJECTED_LINES = {
    "": ("blank", None),
    " ": ("too_few_fields", None),
    "0,1,95,0,1,0,10": ("too_few_fields", None),
    "0;1;95;0;1;0;10;5": ("too_few_fields", None),
    "0,1,95,0,1,0,10,": ("not_integer", 8),
    "0,1,,0,1,0,10,5": ("not_integer", 3),
    "0,1, 95,0,1,0,10,5": ("not_integer", 3),
    "0,1,95.0,0,1,0,10,5": ("not_integer", 3),
    '0,1,"95",0,1,0,10,5': ("not_integer", 3),
    "0,1,٩٥,0,1,0,10,5": ("not_integer", 3),
    "0,1,95,0,x,0,10,5": ("not_integer", 5),
    "0,1,95,0,1,0,10,5\t": ("not_integer", 8),
    "Time,VID,Spd,XWay,Lane,Dir,Seg,Pos": ("not_integer", 1),
    "0,1,95,0,1,0,10,2147483648": ("out_of_range", 8),
    "0,-2147483649,x,0,1,0,10,5": ("out_of_range", 2),
}


@pytest.fixture
def lines(spark):
    return create_df(
        spark, [(line,) for line in [*ACCEPTED_LINES, *REJECTED_LINES]], "line STRING"
    )


def test_lenient_parsing_keeps_exactly_the_valid_lines(lines):
    parsed_df = parse_reports(lines, strict=False)
    assert collect_sorted_rows(parsed_df) == [(0, 1, 95, 0, 1, 0, 10, 5)] * len(
        ACCEPTED_LINES
    )


def test_reports_first_error_for_each_malformed_line(lines):
    errors_by_line = {
        line: (reason, field)
        for line, reason, field in collect_sorted_rows(find_malformed_lines(lines))
    }
    assert errors_by_line == REJECTED_LINES


@pytest.mark.parametrize("line", REJECTED_LINES)
def test_strict_reading_fails_even_if_the_line_would_be_filtered_out(
    spark, tmp_path, line
):
    (tmp_path / "reports.csv").write_text(f"{ACCEPTED_LINES[0]}\n{line}\n")
    filtered_df = read_reports(spark, str(tmp_path)).filter("seg = 77").select("vid")
    with pytest.raises(
        PySparkException, match="Malformed report line in .*reports.csv"
    ):
        filtered_df.count()


@given(st.lists(st.tuples(*[st.integers(INT_MIN, INT_MAX)] * 8), max_size=40))
def test_format_and_parse_round_trip(spark, reports):
    lines_df = create_df(
        spark, [(",".join(map(str, fields)),) for fields in reports], "line STRING"
    )
    assert collect_sorted_rows(parse_reports(lines_df)) == sorted(reports)


def test_closed_feed_directory_can_be_read_as_a_batch(spark, tmp_path):
    (tmp_path / "reports.csv").write_text(ACCEPTED_LINES[0])
    LineFolder(spark, str(tmp_path)).close()
    assert read_reports(spark, str(tmp_path)).count() == 1


def test_reads_nested_compressed_and_crlf_files(spark, tmp_path):
    (tmp_path / "day1").mkdir()
    (tmp_path / "day1" / "a.csv.gz").write_bytes(gzip.compress(b"1,1,1,1,1,1,1,1\n"))
    (tmp_path / "b.csv").write_bytes(b"2,1,1,1,1,1,1,1\r\n3,1,1,1,1,1,1,1")
    assert collect_sorted_rows(read_reports(spark, str(tmp_path)), "time") == [
        (1,),
        (2,),
        (3,),
    ]
