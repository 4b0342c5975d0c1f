"""Readers for input tables, each stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.road import IS_COMPLETE
from roadpulse.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from `TABLE_SCHEMAS`, without filtering."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_complete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the position reports that have all eight fields, without deduplicating."""
    return read_table(spark, data_dir, "position_reports").filter(IS_COMPLETE)
