"""SQL expressions for validating and parsing report lines.

A line is valid if its first eight comma-separated fields are 32-bit integers: an optional sign and
ASCII digits. Fields are not trimmed or unquoted, and extra fields are ignored. Spark's CSV reader
cannot be configured to match: it accepts quotes and empty fields, skips blank lines and rejects
extra fields.
"""

from roadpulse.schemas import REPORT_FIELDS

_FIELD_NUMBERS = range(1, len(REPORT_FIELDS) + 1)
_INTEGER_PATTERN = r"[+-]?\d++"
_SHORT_NUMBER_PATTERN = r"\d{1,9}"


def field_value(line: str, name: str) -> str:
    """Return a SQL expression that extracts field `name` from a valid line as an integer."""
    return f"try_cast({_field_text(line, REPORT_FIELDS.index(name) + 1)} AS INT)"


def report_columns(line: str) -> list[str]:
    """Return aliased SQL expressions for the eight fields of a valid line.

    The `coalesce` default never applies to a valid line. It marks the columns as non-nullable, so
    downstream null checks do not reparse the line.
    """
    return [
        f"coalesce({field_value(line, name)}, 0) AS {name}" for name in REPORT_FIELDS
    ]


def is_valid_line(line: str) -> str:
    """Return a SQL predicate that matches valid report lines.

    Nine digits always fit in 32 bits, so a single regex is the fast path for nearly all lines. Only
    lines with signs or longer numbers need casts to check the range.
    """
    in_range = " AND ".join(
        f"{field_value(line, name)} IS NOT NULL" for name in REPORT_FIELDS
    )
    return f"""CASE WHEN {_starts_with_fields(line, _SHORT_NUMBER_PATTERN)} THEN true
                    WHEN {_starts_with_fields(line, _INTEGER_PATTERN)} THEN {in_range}
                    ELSE false END"""


def line_error(line: str) -> str:
    """Return SQL for a line's first error as a `(reason, field_no)` struct, or null if valid."""
    checks = [
        (f"{line} IS NULL OR {line} = ''", "blank", "NULL"),
        (f"NOT {_starts_with_fields(line, '[^,]*+')}", "too_few_fields", "NULL"),
    ]
    for field_no in _FIELD_NUMBERS:
        field_expr = _field_text(line, field_no)
        checks.append(
            (
                rf"{field_expr} NOT RLIKE r'^{_INTEGER_PATTERN}\z'",
                "not_integer",
                field_no,
            )
        )
        checks.append(
            (f"try_cast({field_expr} AS INT) IS NULL", "out_of_range", field_no)
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN named_struct('reason', '{reason}', 'field_no', int({field_no}))"
        for condition, reason, field_no in checks
    )
    return f"CASE {when_clauses} END"


def _field_text(line: str, field_no: int) -> str:
    return f"substring_index(substring_index({line}, ',', {field_no}), ',', -1)"


def _starts_with_fields(line: str, pattern: str) -> str:
    fields_pattern = ",".join([pattern] * len(REPORT_FIELDS))
    return rf"({line} RLIKE r'^{fields_pattern}(?:,|\z)')"
