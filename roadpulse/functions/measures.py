"""Mergeable aggregates, whose partial results are combined with the same aggregate function.

The operators rely on this property to aggregate large groups in stages.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Measure(NamedTuple):
    """The SQL aggregate `function` applied to the expression `value`."""

    function: str
    value: str


Measures = Mapping[str, Measure]


def min_of(value: str) -> Measure:
    return Measure("min", value)


def max_of(value: str) -> Measure:
    return Measure("max", value)


def sum_of(value: str) -> Measure:
    return Measure("sum", value)


def count_rows(condition: str = "true") -> Measure:
    return sum_of(f"if({condition}, 1L, 0L)")


def any_row(condition: str) -> Measure:
    return Measure("bool_or", condition)


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def aggregate_measures(measures: Measures) -> list[Column]:
    """Return aggregate columns that compute the measures from raw rows."""
    return alias_expressions(
        **{name: f"{function}({value})" for name, (function, value) in measures.items()}
    )


def merge_partial_measures(measures: Measures) -> list[Column]:
    """Return aggregate columns that merge partial results stored under each measure's name."""
    return alias_expressions(
        **{name: f"{function}({name})" for name, (function, _) in measures.items()}
    )
