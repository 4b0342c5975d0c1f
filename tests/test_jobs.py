"""End-to-end job tests, from input files to stored outputs. The malformed line is synthetic."""

import os
import time

import pytest
from pyspark.errors import PySparkException

from roadpulse import avg_speed_fines, read_alerts, run_alerts
from roadpulse.cli import main
from roadpulse.jobs.archive import compact_reports, ingest_lines
from roadpulse.jobs.fine_ledger import FineLedger
from roadpulse.plans.alerts import traffic_alerts_job
from roadpulse.plans.catalog import all_queries
from roadpulse.plans.live import stream_traffic_alerts_job
from roadpulse.schemas import TABLE_SCHEMAS
from tests.support import (
    to_csv_line,
    to_csv_text,
    make_trip_reports,
    create_df,
    report,
    collect_sorted_rows,
    make_stopped_reports,
    write_tables,
)

BAD_LINE = "60,9,99,0,x,0,54,1"
REPORTS = [
    report(0, vid=1, spd=95, xway=3, dir=1, seg=20),
    *make_trip_reports((0, 52, 1000), (30, 56, 1810), vid=2, xway=4),
    *make_stopped_reports(30, 60, 90, 120, vid=3, xway=5, dir=1, seg=7, pos=700),
]
EXPECTED_OUTPUTS = {
    "speedfines.csv": "0,1,3,20,1,95\n",
    "avgspeedfines.csv": "0,30,2,4,0,60.397380000000005\n",
    "accidents.csv": "30,120,3,5,7,1,700\n",
}


def read_outputs(output_dir):
    """Read the text of each CSV output, whether it is a directory of part files or a single file."""

    def read_output(path):
        part_files = [path] if path.is_file() else sorted(path.rglob("part-*"))
        return "".join(part_file.read_text() for part_file in part_files)

    return {path.name: read_output(path) for path in output_dir.glob("*.csv")}


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in").mkdir()
    path = tmp_path / "in" / "reports.txt"
    path.write_text(to_csv_text(REPORTS))
    return path


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


class TestAlertsJob:
    @pytest.mark.parametrize("single_file", [False, True])
    def test_writes_three_outputs_and_overwrites_on_rerun(
        self, spark, source, out, single_file
    ):
        run_alerts(spark, str(source), str(out), single_file=single_file)
        assert read_outputs(out) == EXPECTED_OUTPUTS
        assert {
            path.name: path.is_file() for path in out.glob("[!.]*")
        } == dict.fromkeys(EXPECTED_OUTPUTS, single_file)

        source.write_text(to_csv_text([report(0)]))
        run_alerts(spark, str(source), str(out), single_file=single_file)
        assert read_outputs(out) == dict.fromkeys(EXPECTED_OUTPUTS, "")
        assert read_alerts(spark, str(out)).count() == 0

    def test_directory_and_single_file_outputs_overwrite_each_other(
        self, spark, source, out
    ):
        for spd, single_file in [(91, False), (92, True), (93, False)]:
            source.write_text(to_csv_text([report(0, spd=spd)]))
            run_alerts(spark, str(source), str(out), single_file=single_file)
            assert collect_sorted_rows(read_alerts(spark, str(out)), "spd") == [(spd,)]
            assert all(path.is_file() == single_file for path in out.glob("*.csv"))

    @pytest.mark.parametrize("query", [traffic_alerts_job, stream_traffic_alerts_job])
    def test_preserves_byte_order_mark_in_archived_lines(
        self, spark, tmp_path, out, query
    ):
        bom_line = "\ufeff" + to_csv_line(REPORTS[0])
        lines = [bom_line, bom_line, to_csv_line(report(9, spd=99))]
        data_dir = write_tables(
            tmp_path, report_lines=[(i, "a", i, line) for i, line in enumerate(lines)]
        )
        assert collect_sorted_rows(query(spark, data_dir, str(out)), "spd") == [(99,)]
        assert (
            collect_sorted_rows(spark.read.parquet(str(out / "quarantine")), "line")
            == [(bom_line,)] * 2
        )

    def test_fails_on_malformed_line_before_writing_output(self, spark, source, out):
        source.write_text(to_csv_text(REPORTS) + BAD_LINE)
        with pytest.raises(PySparkException, match=BAD_LINE):
            run_alerts(spark, str(source), str(out))
        assert not out.exists()

    def test_quarantines_malformed_line_in_non_strict_mode(self, spark, source, out):
        source.write_text(to_csv_text(REPORTS) + BAD_LINE)
        run_alerts(spark, str(source), str(out), strict=False)
        assert read_outputs(out) == EXPECTED_OUTPUTS
        quarantine_df = spark.read.parquet(str(out / "quarantine"))
        assert collect_sorted_rows(quarantine_df) == [
            (f"file:{source}", BAD_LINE, "not_integer", 5)
        ]

        source.write_text(to_csv_text(REPORTS))
        run_alerts(spark, str(source), str(out))
        assert spark.read.parquet(str(out / "quarantine")).count() == 0


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_alerts_with_custom_thresholds(self, source, out):
        threshold_args = [
            "--speed-limit",
            "95",
            "--zone-limit",
            "61",
            "--accident-reports",
            "3",
        ]
        main(["alerts", str(source), str(out), "--single-file", *threshold_args])
        assert {name: text.count("\n") for name, text in read_outputs(out).items()} == {
            "speedfines.csv": 0,
            "avgspeedfines.csv": 0,
            "accidents.csv": 2,
        }

    def test_live_alerts_resume_and_flush_when_the_feed_closes(
        self, spark, source, out, tmp_path
    ):
        command = ["live-alerts", str(source.parent), str(out), str(tmp_path / "state")]
        source.write_text(to_csv_text(REPORTS[:-1]))
        main([*command, "--quarantine"])
        assert read_outputs(out) == {
            **EXPECTED_OUTPUTS,
            "avgspeedfines.csv": "",
            "accidents.csv": "",
        }

        (source.parent / "later.txt").write_text(to_csv_text(REPORTS[-1:]) + BAD_LINE)
        main(["close-feed", str(source.parent)])
        main([*command, "--quarantine"])
        assert read_outputs(out) == EXPECTED_OUTPUTS
        assert collect_sorted_rows(
            spark.read.parquet(str(out / "quarantine")), "line"
        ) == [(BAD_LINE,)]

    def test_strict_live_alerts_accept_end_marker_and_reject_malformed_line(
        self, source, out, tmp_path
    ):
        command = ["live-alerts", str(source.parent), str(out), str(tmp_path / "state")]
        main(["close-feed", str(source.parent)])
        main(command)
        assert read_outputs(out) == EXPECTED_OUTPUTS

        (tmp_path / "bad").mkdir()
        (tmp_path / "bad" / "later.txt").write_text(BAD_LINE)
        with pytest.raises(PySparkException, match="Malformed report line"):
            main(
                [
                    "live-alerts",
                    *(str(tmp_path / name) for name in ("bad", "out2", "state2")),
                ]
            )

    def test_processes_files_regardless_of_age_or_name(self, source, out, tmp_path):
        command = ["live-alerts", str(source.parent), str(out), str(tmp_path / "state")]
        source.write_text(to_csv_text([report(0)]))
        main(command)
        old_file = source.parent / "END_OF_FEED_day2.txt"
        old_file.write_text(to_csv_text(REPORTS))
        os.utime(old_file, (time.time() - 8 * 86_400,) * 2)
        main([*command, "--close"])
        main(["alerts", str(source.parent), str(tmp_path / "batch")])
        assert read_outputs(out) == read_outputs(tmp_path / "batch") == EXPECTED_OUTPUTS

    def test_query_retains_side_outputs(self, spark, awkward_dir, out):
        main(["query", "ingest_reports", awkward_dir, str(out)])
        assert spark.read.parquet(f"{out}-outputs/quarantine").count() > 0

    def test_query_writes_result_to_parquet(self, spark, awkward_dir, out):
        main(["query", "speed_limit_sweep", awkward_dir, str(out)])
        assert spark.read.parquet(str(out)).count() == 30

    def test_lists_queries_with_descriptions(self, capsys):
        main(["queries"])
        descriptions = dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        )
        assert list(descriptions) == list(all_queries())
        assert all(description.endswith(".") for description in descriptions.values())


class TestArchive:
    def test_ingestion_is_lossless_and_idempotent(self, spark, out):
        rows = [(1, "a", 1, to_csv_line(REPORTS[0])), (2, "a", 2, BAD_LINE)]
        lines = create_df(spark, rows, TABLE_SCHEMAS["report_lines"])
        ingest_lines(lines, str(out))
        assert collect_sorted_rows(ingest_lines(lines, str(out)), "line_id", "spd") == [
            (1, 95)
        ]
        assert collect_sorted_rows(
            spark.read.parquet(str(out / "quarantine")), *lines.columns
        ) == [rows[1]]

    def test_compaction_keeps_latest_arrival_and_overwrites_table(self, spark, out):
        compact_reports(create_df(spark, [report(99)]), str(out))
        duplicates = [
            report(0, spd=60, received=9),
            *[report(0, spd=95, received=1)] * 2,
        ]
        compacted_df = compact_reports(create_df(spark, duplicates), str(out))
        assert collect_sorted_rows(
            compacted_df, "time", "spd", "copies", "conflicting"
        ) == [(0, 60, 3, True)]


class TestFineLedger:
    # Load 2 extends vehicle 1's crossing, merges vehicle 2's sessions and lowers vehicle 3's
    # average speed.
    LOADS = {
        1: make_trip_reports((0, 52, 0), (30, 56, 1200), vid=1)
        + make_trip_reports((0, 52, 0), (60, 56, 2400), vid=2)
        + make_trip_reports((0, 52, 0), (30, 56, 900), vid=3)
        + make_trip_reports((0, 52, 0), (30, 56, 900), vid=4),
        2: make_trip_reports((60, 56, 2400), vid=1)
        + make_trip_reports((30, 54, 900), vid=2)
        + make_trip_reports((60, 56, 950), vid=3),
    }

    def test_incremental_loads_are_idempotent_and_match_full_recompute(
        self, spark, out
    ):
        for load_no in (1, 1, 2, 1, 2):
            ledger = FineLedger(spark, str(out))
            ledger.apply(load_no, create_df(spark, self.LOADS[load_no]))
        assert collect_sorted_rows(
            ledger.changes(), "load_no", "vid", "action", "time2"
        ) == [
            (1, 1, "insert", 30),
            (1, 3, "insert", 30),
            (1, 4, "insert", 30),
            (2, 1, "update", 60),
            (2, 2, "insert", 60),
            (2, 3, "delete", 30),
        ]
        all_reports = create_df(spark, self.LOADS[1] + self.LOADS[2])
        assert collect_sorted_rows(ledger.fines()) == collect_sorted_rows(
            avg_speed_fines(all_reports)
        )

    def test_uncommitted_load_can_be_retried(self, spark, out):
        ledger = FineLedger(spark, str(out))
        for load_no, rows in self.LOADS.items():
            ledger.apply(load_no, create_df(spark, rows))
        expected_changes = collect_sorted_rows(ledger.changes())

        (out / "fines" / "commits" / "changes-2").unlink()
        ledger = FineLedger(spark, str(out))
        assert collect_sorted_rows(ledger.fines(), "vid") == [(1,), (3,), (4,)]
        ledger.apply(2, create_df(spark, self.LOADS[2]))
        assert collect_sorted_rows(ledger.changes()) == expected_changes
