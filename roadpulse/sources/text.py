"""Report files: headerless text with one `time,vid,spd,xway,lane,dir,seg,pos` per line."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.parsing import is_valid_line, line_error, report_columns

# Closing a feed writes a marker file containing one blank line. Only files that match this exact
# subdirectory and file name pattern count as markers.
END_MARKER = "END_OF_FEED"
IN_END_MARKER = (
    "(_metadata.file_size = 1 AND value = ''"
    f" AND _metadata.file_path RLIKE '/{END_MARKER}/{END_MARKER}-[0-9a-f]{{32}}$')"
)

# Text readers strip this character from the start of a file.
BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory tree or glob into `file_name` and `line` columns."""
    text_df = spark.read.text(path, recursiveFileLookup=True).filter(
        f"NOT {IN_END_MARKER}"
    )
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line")


def append_lines(lines: DataFrame, path: str) -> None:
    """Append the `line` column to a directory of text files so that it round-trips unchanged.

    Each file is prefixed with a byte-order mark (BOM), so a leading BOM in the data is preserved
    on read.
    """
    is_first_row = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    prefixed_lines = lines.selectExpr(
        f"if({is_first_row}, '{BYTE_ORDER_MARK}', '') || line"
    )
    prefixed_lines.write.option("maxRecordsPerFile", 0).mode("append").text(path)


def read_reports(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read and parse the report text files at `path`; see `parse_reports`."""
    return parse_reports(read_lines(spark, path), strict=strict).drop("file_name")


def parse_reports(lines: DataFrame, *, strict: bool = True) -> DataFrame:
    """Replace the `line` column of a batch or streaming DataFrame with the eight parsed fields.

    In strict mode, a malformed line fails the query even if the invalid field is never used.
    Otherwise malformed lines are dropped; use `find_malformed_lines` to inspect them.
    """
    valid_lines = (
        require_valid_lines(lines) if strict else lines.filter(is_valid_line("line"))
    )
    return valid_lines.selectExpr("* EXCEPT (line)", *report_columns("line"))


def require_valid_lines(lines: DataFrame, exempt: str = "false") -> DataFrame:
    """Return `lines` unchanged, failing the query on any malformed line not matching `exempt`."""
    source_expr = "file_name" if "file_name" in lines.columns else "'the input'"
    message = (
        f"""format_string('Malformed report line in %s: "%s"', {source_expr}, line)"""
    )
    return lines.filter(
        f"if({is_valid_line('line')} OR {exempt}, true, raise_error({message}))"
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed rows of `lines`, adding the error's `reason` and `field_no`."""
    return (
        lines.filter(f"NOT {is_valid_line('line')}")
        .selectExpr("*", f"{line_error('line')} AS fault")
        .selectExpr("* EXCEPT (fault)", "fault.*")
    )
