"""Replay archived data through a streaming job to backfill its outputs or try out new settings.

The archive is split into consecutive batches. Each batch is moved into the source directory, and the
job resumes from its checkpoint, processes it and stops. The feed is closed with the last batch.

The job runs in the archive's session, so read it with a session from `streaming_session`.
"""

import math

from pyspark.sql import DataFrame

from roadpulse.functions.parsing import field_value
from roadpulse.sources.feeds import LineFolder, LiveFolder, ReportFolder
from roadpulse.sources.text import BYTE_ORDER_MARK, append_lines
from roadpulse.storage.files import Folder
from roadpulse.storage.scratch import scratch_folder
from roadpulse.streaming.runs import StreamingJob, StreamRun, run_job

MIN_BATCHES_SETTING = "spark.roadpulse.replay.minDeliveries"
_DEFAULT_MIN_BATCHES = 2

# Larger archives are split into more batches, which bounds the state that one micro-batch builds up.
_BATCH_ROWS_PER_CORE = 1_000_000

# Each batch is written as at least one file per core, unless the files would be smaller than this.
_MIN_FILE_ROWS = 25_000


def replay_reports(
    reports: DataFrame, order_by: str, job: StreamingJob, output_dir: str | None = None
) -> StreamRun:
    """Replay `reports` through `job` ascending by the `order_by` column, keeping ties in one batch."""
    return _replay(reports, order_by, ReportFolder, job, output_dir)


def replay_lines(
    lines_df: DataFrame, job: StreamingJob, output_dir: str | None = None
) -> StreamRun:
    """Replay the `line` column through `job` as time-ordered text files, keeping ties in one batch."""
    return _replay(
        lines_df.select("line"),
        field_value("line", "time"),
        LineFolder,
        job,
        output_dir,
    )


def _replay(
    archive_df: DataFrame,
    order_by: str,
    source_cls: type[LiveFolder],
    job: StreamingJob,
    output_dir: str | None,
) -> StreamRun:
    spark = archive_df.sparkSession
    if output_dir is not None and Folder(spark, output_dir).names():
        raise FileExistsError(
            f"a replay starts afresh and needs {output_dir} to be empty"
        )
    work_dir = scratch_folder(spark, "replay").path
    run = StreamRun(output_dir or f"{work_dir}/output", f"{work_dir}/checkpoint")

    with scratch_folder(spark, "deliveries") as staging:
        batch_dirs = _write_replay_batches(
            archive_df, order_by, f"{staging.path}/waiting", source_cls.file_format
        )
        input_folder = Folder(spark, f"{staging.path}/inbox")
        input_folder.create()
        source = source_cls(spark, input_folder.path)
        for batch_index, batch_dir in enumerate(batch_dirs):
            if batch_index > 0:
                run_job(job, source, run)
            input_folder.move_in(batch_dir, f"delivery-{batch_index}")
        run_job(job, source, run, close=True)
    return run


def _write_replay_batches(
    archive_df: DataFrame, order_by: str, path: str, file_format: str
) -> list[str]:
    """Write similarly sized batches, range-partitioned by `order_by`, and return their paths in order.

    Range boundaries are approximate quantiles, so no rows are shuffled. Nulls go into the first batch.
    """
    spark = archive_df.sparkSession
    row_count = archive_df.count()
    if not row_count:
        return []
    num_cores = spark.sparkContext.defaultParallelism
    num_batches = max(
        int(spark.conf.get(MIN_BATCHES_SETTING, str(_DEFAULT_MIN_BATCHES))),
        math.ceil(row_count / (_BATCH_ROWS_PER_CORE * num_cores)),
    )
    percentiles = (
        f"array({', '.join(f'{i / num_batches}D' for i in range(num_batches))})"
    )
    # A line starting with a BOM has no event time, and would lose the BOM if it came first in a file.
    has_bom = (
        f"startswith(line, '{BYTE_ORDER_MARK}') IS TRUE"
        if file_format == "text"
        else "false"
    )
    quantiles, any_bom_lines = archive_df.selectExpr(
        f"percentile_approx(nvl({order_by}, 0), {percentiles}, {100 * num_batches})",
        f"bool_or({has_bom})",
    ).first()
    lower_bounds = sorted(set(quantiles))
    when_clauses = [
        f"WHEN {order_by} >= {bound} THEN {i}" for i, bound in enumerate(lower_bounds)
    ]
    (
        archive_df.filter(f"NOT ({has_bom})")
        .selectExpr(
            "*", f"CASE {' '.join(reversed(when_clauses))} ELSE 0 END AS delivery"
        )
        .write.option(
            "maxRecordsPerFile",
            max(row_count // (num_batches * num_cores), _MIN_FILE_ROWS),
        )
        .option("parquet.enable.dictionary", False)
        .save(path, file_format, partitionBy="delivery")
    )
    if any_bom_lines:
        append_lines(archive_df.filter(has_bom), f"{path}/delivery=0")
    written_names = set(Folder(spark, path).names())
    partition_names = (f"delivery={i}" for i in range(len(lower_bounds)))
    return [f"{path}/{name}" for name in partition_names if name in written_names]
