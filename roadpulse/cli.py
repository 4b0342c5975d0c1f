"""Find speeding and accidents in vehicle position reports, and analyse the traffic."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from roadpulse.detectors.accidents import ARRIVAL_ORDER
from roadpulse.jobs.alerts import run_alerts, run_live_alerts, start_monitored_alerts
from roadpulse.plans.catalog import all_queries
from roadpulse.rules import DEFAULT_RULES, HOUR_S, AlertRules, Zone
from roadpulse.sources.feeds import LineFolder, ReportFolder
from roadpulse.streaming import accidents, cleaning, fines, monitors
from roadpulse.streaming.runs import StreamRun, run_job, streaming_session

_STREAM_STARTERS = {
    "monitored-alerts": start_monitored_alerts,
    "speed-fines": fines.start_speed_radar,
    "avg-speed-fines": fines.start_avg_speed_control,
    "avg-speed-fines-with-cutoff": fines.start_avg_speed_control_with_cutoff,
    "accidents": partial(
        accidents.start_accident_reporter,
        counter=accidents.StopCounter(order=ARRIVAL_ORDER),
    ),
    "expiring-accidents": partial(
        accidents.start_accident_reporter,
        counter=accidents.StopCounter(forget_after_s=HOUR_S),
    ),
    "accident-warnings": accidents.start_accident_warnings,
    "clean-reports": cleaning.start_deduplication,
    "vehicles": monitors.start_vehicle_tracking,
    "zone-speeds": monitors.start_zone_speeds,
    "silent-vehicles": monitors.start_silence_watch,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _run_alerts(args: argparse.Namespace) -> None:
    """Read report files and replace the three CSV outputs."""
    run_alerts(
        _get_spark_session(),
        args.input,
        args.output,
        rules=_build_rules(args),
        strict=not args.quarantine,
        single_file=args.single_file,
    )


def _run_live_alerts(args: argparse.Namespace) -> None:
    """Append to the three CSV outputs as report files arrive."""
    run_live_alerts(
        _get_spark_session(),
        args.input,
        args.output,
        args.checkpoint,
        rules=_build_rules(args),
        strict=not args.quarantine,
        disorder_s=args.disorder,
        state_entries=args.state_entries,
        interval=args.interval,
        max_files_per_batch=args.max_files,
        close=args.close,
    )


def _run_watch(args: argparse.Namespace) -> None:
    """Run one detector or monitor on a live folder of Parquet reports."""
    spark = streaming_session(_get_spark_session(), args.checkpoint)
    source = ReportFolder(spark, args.input, args.max_files)
    run = StreamRun(args.output, args.checkpoint, args.interval)
    run_job(_STREAM_STARTERS[args.job], source, run, close=args.close)


def _close_feed(args: argparse.Namespace) -> None:
    """Mark a live folder as complete, so that its open sessions and windows are emitted."""
    source_cls = ReportFolder if args.parquet else LineFolder
    source_cls(_get_spark_session(), args.input).close()


def _run_query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables and store its result as Parquet."""
    query = all_queries()[args.name]
    if "output_dir" in inspect.signature(query).parameters:
        query = partial(
            query, output_dir=args.outputs or f"{args.result.rstrip('/')}-outputs"
        )
    query(_get_spark_session(), args.data).write.parquet(args.result)


def _list_queries(_args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:<35}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    alerts = add_command("alerts", _run_alerts)
    alerts.add_argument("input", help="text file, folder or glob")
    alerts.add_argument("output", help="folder for the outputs")
    alerts.add_argument(
        "--single-file", action="store_true", help="one file per output"
    )
    _add_rule_options(alerts)

    live_alerts = add_command("live-alerts", _run_live_alerts)
    _add_stream_options(live_alerts)
    _add_rule_options(live_alerts)
    live_alerts.add_argument(
        "--disorder",
        type=int,
        default=0,
        help="seconds by which zone reports may be out of order",
    )
    live_alerts.add_argument(
        "--state-entries",
        type=int,
        default=accidents.STATE_ENTRIES,
        help="parts of the accident state, about one per 10,000 stops; fixed by the first run",
    )

    watch = add_command("watch", _run_watch)
    watch.add_argument("job", choices=_STREAM_STARTERS)
    _add_stream_options(watch)

    close_feed = add_command("close-feed", _close_feed)
    close_feed.add_argument("input", help="the live folder")
    close_feed.add_argument(
        "--parquet", action="store_true", help="it holds Parquet, not text"
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `queries`"
    )
    query.add_argument("data", help="folder of Parquet tables")
    query.add_argument("result", help="folder for the result, which must not exist yet")
    query.add_argument(
        "--outputs",
        help="folder for what else the query stores; by default RESULT-outputs",
    )

    add_command("queries", _list_queries)
    return parser


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="folder in which files arrive")
    parser.add_argument("output", help="folder for the outputs")
    parser.add_argument(
        "checkpoint", help="folder for progress and state; reuse it to resume"
    )
    parser.add_argument(
        "--interval",
        help='keep running with this pause, such as "10 seconds"; else catch up once',
    )
    parser.add_argument("--max-files", type=int, help="most files in one micro-batch")
    parser.add_argument(
        "--close", action="store_true", help="no more files will arrive"
    )


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    rules, zone = DEFAULT_RULES, DEFAULT_RULES.zone
    parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set malformed lines aside instead of failing",
    )
    parser.add_argument(
        "--speed-limit", type=int, default=rules.speed_limit_mph, metavar="MPH"
    )
    parser.add_argument(
        "--zone",
        type=int,
        nargs=2,
        default=(zone.first_seg, zone.last_seg),
        metavar="SEG",
    )
    parser.add_argument(
        "--zone-limit", type=float, default=zone.limit_mph, metavar="MPH"
    )
    parser.add_argument("--zone-gap", type=int, default=zone.gap_s, metavar="SECONDS")
    parser.add_argument(
        "--accident-reports", type=int, default=rules.accident_reports, metavar="N"
    )


def _build_rules(args: argparse.Namespace) -> AlertRules:
    zone = Zone(*args.zone, limit_mph=args.zone_limit, gap_s=args.zone_gap)
    return AlertRules(args.speed_limit, zone, args.accident_reports)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("roadpulse").getOrCreate()
