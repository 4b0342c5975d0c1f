"""Assemble Spark ML feature vectors from SQL expressions."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_features(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Add a `features` vector column with one element per SQL expression, filling nulls with 0."""
    features_sql = ", ".join(
        f"nvl(double({expression}), 0D)" for expression in expressions
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))
