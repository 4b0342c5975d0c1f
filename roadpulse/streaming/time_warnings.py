"""Warn about out-of-order reports and identify the report that set the event-time high-water mark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.detectors.accidents import ARRIVAL_ORDER
from roadpulse.functions.measures import max_of, alias_expressions
from roadpulse.functions.road import bucket, difference, in_zone, is_speeding
from roadpulse.operators.ordered import with_running_aggregates
from roadpulse.rules import DEFAULT_RULES, AlertRules
from roadpulse.sources.feeds import filter_complete_reports
from roadpulse.storage.scratch import write_table
from roadpulse.streaming.runs import StreamRun

TIME_WARNINGS = "time_warnings"

# Reports with a null `received` sort first, so they get a sentinel minute below all others.
_ARRIVAL_MINUTE = f"nvl({bucket('received', 60)}, {-(2**31)})"
_BRANCH_MINUTE_KEYS = ["branch", "minute"]


def start_time_warnings(
    feed: DataFrame, run: StreamRun, rules: AlertRules = DEFAULT_RULES
) -> list[StreamingQuery]:
    """Append to `time_warnings` each report whose event time precedes that of an earlier arrival.

    Speeding reports (`branch` 'speed') and reports in the zone ('zone') are checked separately,
    across all vehicles. `high_time` is the maximum event time so far, and `high_report_id` and
    `high_vid` identify the first report with that time. Duplicate reports produce one warning.

    Reports are sorted within each arrival minute, and only each minute's high-water mark and latest
    arrival are compared across the branch. These are also saved for the next micro-batch in two
    tables next to the checkpoint. Writes alternate between them so a retried batch still has its input.
    """

    def get_state_path(batch_id: int) -> str:
        return f"{run.checkpoint_dir}/highest_times/{batch_id % 2}"

    def detect_out_of_order(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_df.persist()
        # The max of this struct is the first arrival with the highest time; `~` reverses sort order.
        mark_expr = f"struct(time, {-batch_id}L AS a, ~received AS b, ~report_id AS c, report_id, vid)"
        arrival_expr = f"struct({batch_id}L AS batch, received, report_id)"
        marks_df = batch_df.select(
            *_BRANCH_MINUTE_KEYS,
            *alias_expressions(known_mark=mark_expr, last_arrival=arrival_expr),
        )
        if batch_id > 0:
            reader = batch_df.sparkSession.read.schema(marks_df.drop("minute").schema)
            previous_state_df = reader.parquet(get_state_path(batch_id - 1))
            marks_df = marks_df.unionByName(previous_state_df, allowMissingColumns=True)
        max_aggs = alias_expressions(
            known_mark="max(known_mark)", last_arrival="max(last_arrival)"
        )
        minute_marks_df = write_table(
            marks_df.groupBy(_BRANCH_MINUTE_KEYS).agg(*max_aggs),
            get_state_path(batch_id),
        )

        running_aggs = {"high": max_of(mark_expr)}
        return (
            with_running_aggregates(
                batch_df.distinct(),
                _BRANCH_MINUTE_KEYS,
                ARRIVAL_ORDER,
                running_aggs,
                sized_by=batch_df,
            )
            .join(_prior_high_water_marks(minute_marks_df), _BRANCH_MINUTE_KEYS, "left")
            .withColumn("high", F.greatest("high", "known_mark"))
            .filter(
                "time < high.time AND report_id IS DISTINCT FROM last_arrival.report_id"
            )
            .selectExpr(
                *("branch", "report_id", "vid", "time"),
                *(
                    f"high.{name} AS high_{name}"
                    for name in ("time", "report_id", "vid")
                ),
                f"{difference('high.time', 'time')} AS behind_s",
            )
        )

    branch_conditions = (
        f"'speed', {is_speeding(rules.speed_limit_mph)}, 'zone', {in_zone(rules.zone)}"
    )
    stacked_df = filter_complete_reports(feed).selectExpr(
        *ARRIVAL_ORDER,
        "vid",
        "time",
        f"stack(2, {branch_conditions}) AS (branch, seen)",
    )
    matched_df = stacked_df.filter("seen").selectExpr(
        "* EXCEPT (seen)", f"{_ARRIVAL_MINUTE} AS minute"
    )
    return [run.append_batches(matched_df, TIME_WARNINGS, detect_out_of_order)]


def _prior_high_water_marks(minute_marks_df: DataFrame) -> DataFrame:
    """Return each minute's prior high-water mark and the last arrival from earlier micro-batches.

    Within each branch, the row with a null `minute` summarizes those earlier micro-batches.
    """
    window_spec = "PARTITION BY branch ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return minute_marks_df.selectExpr(
        *_BRANCH_MINUTE_KEYS,
        f"max(known_mark) OVER ({window_spec}) AS known_mark",
        f"max(if(minute IS NULL, last_arrival, NULL)) OVER ({window_spec}) AS last_arrival",
    )
