"""Batch and streaming jobs that produce speed fines, average-speed fines and accident alerts."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse.detectors.accidents import ARRIVAL_ORDER, accident_alerts
from roadpulse.detectors.average_speed import avg_speed_fines
from roadpulse.detectors.radar import speed_fines
from roadpulse.functions.parsing import is_valid_line, report_columns
from roadpulse.functions.road import IS_COMPLETE, IS_STOPPED, in_zone, is_speeding
from roadpulse.rules import DEFAULT_RULES, MAX_DELAY_S, AlertRules
from roadpulse.schemas import REPORT_FIELDS
from roadpulse.sources.feeds import END_OF_FEED, LineFolder, as_unbounded_feed
from roadpulse.sources.text import find_malformed_lines, read_lines, require_valid_lines
from roadpulse.storage.alert_files import (
    ACCIDENTS,
    AVG_SPEED_FINES,
    SPEED_FINES,
    AlertFile,
)
from roadpulse.storage.files import Folder
from roadpulse.storage.scratch import write_table
from roadpulse.streaming.accidents import (
    STATE_ENTRIES,
    StopCounter,
    start_accident_reporter,
)
from roadpulse.streaming.fines import start_avg_speed_control, start_speed_radar
from roadpulse.streaming.runs import StreamRun, run_job, streaming_session
from roadpulse.streaming.time_warnings import start_time_warnings

QUARANTINE = "quarantine"
FILTERED_REPORTS = "needed_reports"


def run_alerts(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    rules: AlertRules = DEFAULT_RULES,
    strict: bool = True,
    single_file: bool = False,
) -> None:
    """Scan the report files once and overwrite the three CSV outputs in `output_dir`.

    Args:
        spark: The Spark session.
        input_path: A text file, directory of text files or glob.
        output_dir: Destination for `speedfines.csv`, `avgspeedfines.csv` and `accidents.csv`.
        rules: Detector configuration.
        strict: If true, fail on a malformed line before modifying any output. Otherwise, write
            malformed lines to the `quarantine` Parquet table, which a strict rerun truncates.
        single_file: Write each output as one file instead of a directory of part files.
    """
    # Cache only the rows the outputs need; partitions lost with an executor are recomputed.
    reports = _parse_and_filter_lines(
        as_unbounded_feed(read_lines(spark, input_path)), rules, strict
    ).persist()

    def write_alerts(output: AlertFile, alerts: DataFrame) -> None:
        output.write(alerts, output_dir, single_file=single_file)

    def write_quarantine() -> None:
        write_table(_get_rejected_lines(reports), f"{output_dir}/{QUARANTINE}")

    write_actions = [
        lambda: write_alerts(SPEED_FINES, speed_fines(reports, rules.speed_limit_mph)),
        lambda: write_alerts(AVG_SPEED_FINES, avg_speed_fines(reports, rules.zone)),
        lambda: write_alerts(
            ACCIDENTS, accident_alerts(reports, rules.accident_reports)
        ),
    ]
    if not strict or Folder(spark, output_dir).has(QUARANTINE):
        write_actions.append(write_quarantine)
    try:
        reports.count()
        _run_concurrently(spark, write_actions)
    finally:
        reports.unpersist()


def run_live_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    rules: AlertRules = DEFAULT_RULES,
    strict: bool = True,
    disorder_s: int = 0,
    state_entries: int = STATE_ENTRIES,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
    close: bool = False,
) -> None:
    """Append to the three CSV outputs as report files arrive in `input_dir`.

    Without a trigger `interval`, the job processes the available files and returns. Rerunning with
    the same directories resumes from the checkpoint. `close` marks the input as complete, which
    flushes open sessions. See `start_alerts` for the other options.
    """
    job = partial(
        start_alerts,
        rules=rules,
        strict=strict,
        disorder_s=disorder_s,
        state_entries=state_entries,
    )
    run_job(
        job,
        LineFolder(
            streaming_session(spark, checkpoint_dir), input_dir, max_files_per_batch
        ),
        StreamRun(output_dir, checkpoint_dir, interval),
        close=close,
    )


def start_alerts(
    lines: DataFrame,
    run: StreamRun,
    *,
    rules: AlertRules = DEFAULT_RULES,
    strict: bool = True,
    disorder_s: int = 0,
    state_entries: int = STATE_ENTRIES,
) -> list[StreamingQuery]:
    """Start the three detectors on a stream of lines at most `disorder_s` seconds out of order.

    Lines are parsed once into the `needed_reports` staging table, which the detectors consume. A
    malformed line fails the job if `strict`, and is otherwise appended to `quarantine`. For
    `state_entries`, see `StopCounter`.
    """
    counter = StopCounter(
        reports_needed=rules.accident_reports, state_entries=state_entries
    )

    def start_consumers(feed: DataFrame, run: StreamRun) -> list[StreamingQuery]:
        queries = _start_detectors(
            feed.drop("rejected"), run, rules, disorder_s, counter
        )
        return (
            queries
            if strict
            else [*queries, run.append(_get_rejected_lines(feed), QUARANTINE)]
        )

    return run.fan_out(
        _parse_and_filter_lines(lines, rules, strict), FILTERED_REPORTS, start_consumers
    )


def start_monitored_alerts(
    reports: DataFrame,
    run: StreamRun,
    *,
    rules: AlertRules = DEFAULT_RULES,
    disorder_s: int = MAX_DELAY_S,
    state_entries: int = STATE_ENTRIES,
) -> list[StreamingQuery]:
    """Start the three detectors and time warnings from a single read of an arrival-ordered feed.

    The radar and accident detectors process every report. The average-speed detector may drop late
    reports more than `disorder_s` behind the zone's max event time; `time_warnings` lists them all.
    """
    counter = StopCounter(
        ARRIVAL_ORDER, rules.accident_reports, state_entries=state_entries
    )

    def start_consumers(feed: DataFrame, run: StreamRun) -> list[StreamingQuery]:
        detector_queries = _start_detectors(feed, run, rules, disorder_s, counter)
        return [*detector_queries, *start_time_warnings(feed, run, rules)]

    filtered_reports = reports.filter(
        f"({IS_COMPLETE} AND {_is_detector_input(rules)}) OR {END_OF_FEED}"
    )
    return run.fan_out(filtered_reports, FILTERED_REPORTS, start_consumers)


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and union the three alert outputs, with `kind` as the discriminator column."""
    speed_df = SPEED_FINES.read(spark, output_dir).selectExpr(
        "'speed' AS kind", "time AS time1", "*"
    )
    avg_speed_df = AVG_SPEED_FINES.read(spark, output_dir).selectExpr(
        "'average' AS kind", "*"
    )
    accident_df = ACCIDENTS.read(spark, output_dir).selectExpr(
        "'accident' AS kind", "*"
    )
    return (
        speed_df.unionByName(avg_speed_df, allowMissingColumns=True)
        .unionByName(accident_df, allowMissingColumns=True)
        .selectExpr(
            *("kind", "time1", "time2", "int(vid) AS vid"),
            *("xway", "seg", "dir", "pos", "spd", "avg_spd"),
        )
    )


def _start_detectors(
    feed: DataFrame,
    run: StreamRun,
    rules: AlertRules,
    disorder_s: int,
    counter: StopCounter,
) -> list[StreamingQuery]:
    return [
        *start_speed_radar(feed, run, rules.speed_limit_mph),
        *start_avg_speed_control(feed, run, rules.zone, disorder_s),
        *start_accident_reporter(feed, run, counter),
    ]


def _is_detector_input(rules: AlertRules) -> str:
    return f"({is_speeding(rules.speed_limit_mph)} OR {in_zone(rules.zone)} OR {IS_STOPPED})"


def _parse_and_filter_lines(
    lines: DataFrame, rules: AlertRules, strict: bool
) -> DataFrame:
    """Parse lines, keeping the reports that a detector needs and any end-of-feed markers.

    Unless `strict`, each malformed line yields a row with null report fields and a `rejected`
    struct containing its file name and raw text.
    """
    is_accepted = "true" if strict else f"{END_OF_FEED} OR {is_valid_line('line')}"
    rejected_expr = f"if({is_accepted}, NULL, struct(file_name, line)) AS rejected"
    field_exprs = (
        f"if(rejected IS NULL, {name}, NULL) AS {name}" for name in REPORT_FIELDS
    )
    return (
        (require_valid_lines(lines, exempt=END_OF_FEED) if strict else lines)
        .selectExpr(END_OF_FEED, rejected_expr, *report_columns("line"))
        .filter(f"{_is_detector_input(rules)} OR rejected IS NOT NULL OR {END_OF_FEED}")
        .selectExpr(END_OF_FEED, "rejected", *field_exprs)
    )


def _get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    return find_malformed_lines(
        parsed_lines.filter("rejected IS NOT NULL").select("rejected.*")
    )


def _run_concurrently(spark: SparkSession, actions: list[Callable[[], None]]) -> None:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
    for future in futures:
        future.result()
