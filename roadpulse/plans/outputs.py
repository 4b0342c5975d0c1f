"""Output directory resolution for queries that write their results."""

from pyspark.sql import SparkSession

from roadpulse.storage.scratch import scratch_folder


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new scratch directory for callers that only need the DataFrame."""
    return output_dir or scratch_folder(spark, "output").path
