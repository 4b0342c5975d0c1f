"""Streaming file sources that read report files as they arrive in a directory.

A *feed* is a streaming DataFrame with a boolean `end_of_feed` column. Spark keeps the final
sessions and windows of a stream open indefinitely, so the caller closes the feed once no more files
are expected. Closing writes a marker file with a single row that has `end_of_feed` set and no
report data.
"""

from abc import ABC, abstractmethod
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from roadpulse.functions.road import IS_COMPLETE
from roadpulse.schemas import TABLE_SCHEMAS
from roadpulse.sources.text import END_MARKER, IN_END_MARKER
from roadpulse.storage.files import Folder

END_OF_FEED = "end_of_feed"

# Spark skips files this much older than the newest file. The limit is high because moved or copied
# files keep their modification time.
_MAX_FILE_AGE = "36500d"
_FILES_AT_CLOSE = f"{END_MARKER}/_files"


class FeedClosedError(RuntimeError):
    """Raised when a file has arrived after the feed was closed."""


class LiveFolder(ABC):
    """A streaming input directory. Files must arrive atomically and are read in mtime order."""

    file_format: str

    def __init__(
        self, spark: SparkSession, path: str, max_files_per_batch: int | None = None
    ):
        self.spark = spark
        self.path = path
        self._max_files_per_batch = max_files_per_batch

    @abstractmethod
    def feed(self) -> DataFrame:
        """Read the directory as a streaming DataFrame with an `end_of_feed` column."""

    @abstractmethod
    def _add_marker(self) -> None:
        """Write a new end-of-feed marker to the directory."""

    def close(self) -> None:
        """Signal that no more files will arrive. Each call writes a new end-of-feed marker.

        The first call writes a manifest of the existing files. Later calls raise `FeedClosedError`
        for any file not in the manifest, because the sessions and windows for its reports have
        already been emitted.
        """
        if self.is_closed():
            self.refuse_late_files()
        else:
            self._files().coalesce(1).write.mode("append").parquet(
                f"{self.path}/{_FILES_AT_CLOSE}"
            )
        self._add_marker()

    def refuse_late_files(self) -> None:
        """Raise `FeedClosedError` if a file arrived after the feed was closed."""
        if self.is_closed():
            known = self.spark.read.schema("path STRING").parquet(
                f"{self.path}/{_FILES_AT_CLOSE}"
            )
            if late_file := self._files().subtract(known).first():
                raise FeedClosedError(
                    f"{late_file.path} arrived after the feed was closed"
                )

    def is_closed(self) -> bool:
        manifest_dir = Folder(self.spark, f"{self.path}/{_FILES_AT_CLOSE}")
        return any(name.startswith("part-") for name in manifest_dir.names())

    def _files(self) -> DataFrame:
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select("path").filter(f"path NOT RLIKE '/{END_MARKER}/[^/]+$'")

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.format(self.file_format)
        reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
        if self._max_files_per_batch is None:
            return reader
        return reader.option("maxFilesPerTrigger", self._max_files_per_batch)


class ReportFolder(LiveFolder):
    """A streaming source of Parquet files with the `position_reports` schema."""

    file_format = "parquet"

    def feed(self) -> DataFrame:
        schema = f"{TABLE_SCHEMAS['position_reports']}, {END_OF_FEED} BOOLEAN"
        return (
            self._reader().schema(schema).load(self.path).fillna({END_OF_FEED: False})
        )

    def _add_marker(self) -> None:
        marker = self.spark.range(1, numPartitions=1).selectExpr(
            f"true AS {END_OF_FEED}"
        )
        marker.write.mode("append").parquet(f"{self.path}/{END_MARKER}")


class LineFolder(LiveFolder):
    """A streaming source of raw report lines, with `file_name` and `line` columns."""

    file_format = "text"

    def feed(self) -> DataFrame:
        text_df = self._reader().load(self.path)
        return text_df.selectExpr(
            "_metadata.file_path AS file_name",
            "value AS line",
            f"{IN_END_MARKER} AS {END_OF_FEED}",
        )

    def _add_marker(self) -> None:
        marker_dir = Folder(self.spark, f"{self.path}/{END_MARKER}")
        marker_dir.write_text(f"{END_MARKER}-{uuid4().hex}", "\n")


def as_unbounded_feed(stream: DataFrame) -> DataFrame:
    """Convert a report or line stream from another source to a feed that never closes."""
    return stream.selectExpr("*", f"false AS {END_OF_FEED}")


def read_output_stream(stream: DataFrame, path: str) -> DataFrame:
    """Read the Parquet output that `stream` appends to `path` as a new stream."""
    reader = stream.sparkSession.readStream.schema(stream.schema)
    return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(path)


def drop_end_markers(feed: DataFrame) -> DataFrame:
    """Remove end-of-feed marker rows and the `end_of_feed` column."""
    return feed.filter(f"NOT {END_OF_FEED}").drop(END_OF_FEED)


def filter_complete_reports(feed: DataFrame) -> DataFrame:
    """Return the reports in `feed` that have all eight fields."""
    return drop_end_markers(feed).filter(IS_COMPLETE)
