"""Start and await streaming queries with exactly-once output across restarts."""

import warnings
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from roadpulse.operators.sessions import MERGE_IN_TASKS_SETTING
from roadpulse.sources.feeds import LiveFolder, read_output_stream
from roadpulse.storage.batch_files import BatchFileSink
from roadpulse.storage.files import Folder
from roadpulse.storage.scratch import scratch_scope, get_scratch_root

_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"

_STREAM_DEFAULTS = {
    # State grows with traffic, so keep it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics costs a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle to reduce skew from shared vehicle IDs.
    MERGE_IN_TASKS_SETTING: "true",
    # Input batches are small compared with tables, but should still be read by all cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Lets a replay write its batches concurrently without sorting the archive.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

# Local disks have their own checksums, and the default file manager spawns a process per rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_POLL_S = 0.5


class LateReportsWarning(UserWarning):
    """A job dropped reports that arrived behind its watermark."""


def streaming_session(
    spark: SparkSession, checkpoint_dir: str | None = None
) -> SparkSession:
    """Create a new session with the settings of `spark`, plus streaming defaults for unset keys.

    Some defaults apply only if `checkpoint_dir`, by default the scratch root, is on a local disk.
    These include one state partition per core. The partition count comes from
    `spark.sql.shuffle.partitions` and is fixed by a query's first checkpoint.
    """
    settings = {**_STREAM_DEFAULTS, **spark.conf.getAll}
    if Folder(spark, checkpoint_dir or get_scratch_root(spark)).is_on_local_disk():
        shuffle_defaults = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
        }
        settings = {**_LOCAL_DISK_DEFAULTS, **shuffle_defaults, **settings}
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        # Application-level settings are already shared and cannot be set on a session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class StreamRun:
    """Output, checkpoint and trigger configuration for a streaming job.

    Attributes:
        output_dir: Root directory, with one subdirectory per output.
        checkpoint_dir: Directory for progress and state. Restarting with the same two directories
            resumes the job.
        interval: Trigger interval, such as "10 seconds". If None, the job processes all available
            data and stops.
    """

    output_dir: str
    checkpoint_dir: str
    interval: str | None = None

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the current contents of the Parquet output `name`."""
        return spark.read.parquet(self.path(name))

    def append(
        self, df: DataFrame, name: str, file_format: str = "parquet"
    ) -> StreamingQuery:
        """Start appending a stream to the output `name`."""
        return self._writer(df, name).format(file_format).start(self.path(name))

    def fan_out(self, df: DataFrame, name: str, job: "LiveJob") -> list[StreamingQuery]:
        """Stage a feed in the output `name`, and start the queries of `job` on the staged data.

        The source is read and parsed only once, regardless of the number of downstream queries.
        """
        staging_query = self.append(df, name)
        if self.interval is None:
            staging_query.awaitTermination()
        return [*job(read_output_stream(df, self.path(name)), self), staging_query]

    def append_batches(
        self,
        df: DataFrame,
        name: str,
        transform: Callable[[DataFrame, int], DataFrame],
        file_format: str = "parquet",
        mode: str = "append",
    ) -> StreamingQuery:
        """Start appending `transform(batch_df, batch_id)` to the output `name`, exactly once."""
        sink = BatchFileSink(df.sparkSession, self.path(name), file_format)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            sink.append(transform(batch_df, batch_id), f"{batch_id:08}-{query_id}")

        return self.for_each_batch(df, name, write_batch, mode)

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], None],
        mode: str,
    ) -> StreamingQuery:
        """Start passing micro-batches to `handler`, which may cache them and use scratch tables.

        Spark disables adaptive query execution (AQE) for stateful streams. `handler` is stateless
        and needs AQE to split skewed joins, so the job's own setting is restored while it runs.
        """
        job_aqe_setting = df.sparkSession.conf.get(_ADAPTIVE_SETTING)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            conf = batch_df.sparkSession.conf
            stream_aqe_setting = conf.get(_ADAPTIVE_SETTING)
            conf.set(_ADAPTIVE_SETTING, job_aqe_setting)
            try:
                with scratch_scope():
                    handler(batch_df, batch_id)
            finally:
                batch_df.unpersist()
                conf.set(_ADAPTIVE_SETTING, stream_aqe_setting)

        return (
            self._writer(df, name).outputMode(mode).foreachBatch(process_batch).start()
        )

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.checkpoint_dir}/{name}"
        )
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


# A streaming job starts its queries on a feed and returns them.
StreamingJob = Callable[[DataFrame, StreamRun], Sequence[StreamingQuery]]


def run_job(
    job: StreamingJob, source: LiveFolder, run: StreamRun, *, close: bool = False
) -> Sequence[StreamingQuery]:
    """Start or resume a job and return its queries once they terminate. `close` ends the feed first.

    After a crash, Spark may treat the end marker as read without having emitted the results it
    finalized, so a closed source gets a new marker on every run. A file that arrives after the feed
    is closed raises `FeedClosedError`, either at startup or once a running job has read it, which
    stops the job. A micro-batch that drops late reports issues a `LateReportsWarning`.
    """
    if close or source.is_closed():
        source.close()
    queries = job(source.feed(), run)
    # Without a trigger interval, a job reads only the files that exist at startup.
    _await_all(queries, source.refuse_late_files if run.interval else lambda: None)
    return queries


def _await_all(
    queries: Sequence[StreamingQuery], on_new_input: Callable[[], None]
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries, last_batch_ids = list(queries), {query.id: -1 for query in queries}
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(_POLL_S)
            ]
            previous_batch_ids = dict(last_batch_ids)
            for query in queries:
                for progress in query.recentProgress:
                    if (
                        progress.numInputRows
                        and progress.batchId > last_batch_ids[query.id]
                    ):
                        last_batch_ids[query.id] = progress.batchId
                        _warn_on_dropped_rows(progress)
            if last_batch_ids != previous_batch_ids:
                on_new_input()
    finally:
        for query in active_queries:
            query.stop()


def _warn_on_dropped_rows(progress: StreamingQueryProgress) -> None:
    if num_dropped := sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        message = (
            f"micro-batch {progress.batchId} of {progress.sink.description} dropped at least"
            f" {num_dropped} reports as late; allow more disorder, or look for a clock set ahead"
        )
        warnings.warn(message, LateReportsWarning, stacklevel=2)
