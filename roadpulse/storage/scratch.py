"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roadpulse.storage.files import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a directory that is deleted on `scratch_scope` exit, or else on Spark shutdown."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), f"roadpulse-{purpose}")
    scope = _scope.get()
    return folder if scope is None else scope.enter_context(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Long-running applications should wrap each unit of work in a scope. DataFrames built in a scope
    must be consumed before it exits.
    """
    with ExitStack() as stack:
        token = _scope.set(stack)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back to truncate lineage."""
    spark = rows.sparkSession
    return write_table(rows, f"{scratch_folder(spark, purpose).path}/table")


def cache_in_scope(rows: DataFrame) -> DataFrame:
    """Cache `rows` until the enclosing `scratch_scope` exits. This is a no-op outside a scope."""
    if (scope := _scope.get()) is not None:
        scope.callback(rows.persist().unpersist)
    return rows


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark, purpose)
    with scratch_scope():
        return write_table(build(), f"{folder.path}/table")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root directory for scratch tables. It must be configured except in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
    )
