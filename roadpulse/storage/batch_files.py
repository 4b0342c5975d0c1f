"""An exactly-once sink that writes micro-batches to a flat directory of part files."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roadpulse.storage.files import Folder, NewFolder

_COMPLETE_MARKER = "_complete"


class BatchFileSink:
    """A sink that stages each batch in a hidden directory, then moves its files to the output.

    Replaying a fully staged batch after a crash moves only the remaining files. The output is
    therefore safe to read at any time: visible files are complete and never removed or duplicated.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str) -> None:
        self._spark = spark
        self._format = file_format
        self._output = Folder(spark, path)
        self._drafts = Folder(spark, f"{path}/_drafts")
        self._drafts.create()
        self._latest: NewFolder | None = None

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append `df` idempotently as `batch_id`. Only the latest batch may be replayed."""
        staged = self._complete_draft(batch_id)
        if staged is None:
            if self._latest is not None:
                self._latest.remove()
            staged = NewFolder(
                self._spark, f"{self._drafts.path}/{batch_id}-{uuid4().hex}"
            )
            self._latest = staged
            df.write.save(staged.path, self._format, mode="append")
            staged.write_text(_COMPLETE_MARKER)
        else:
            # Spark updates streaming state only if the batch is executed, so force a no-op write.
            df.write.save(format="noop", mode="append")
        for name in staged.names():
            if name.startswith("part-") and staged.size_of(name):
                self._output.move_in(
                    f"{staged.path}/{name}", name.replace("-", f"-{batch_id}-", 1)
                )

    def _complete_draft(self, batch_id: str) -> Folder | None:
        names = (
            name for name in self._drafts.names() if name.startswith(f"{batch_id}-")
        )
        staging_dirs = (
            Folder(self._spark, f"{self._drafts.path}/{name}") for name in names
        )
        return next(
            (folder for folder in staging_dirs if folder.has(_COMPLETE_MARKER)), None
        )
