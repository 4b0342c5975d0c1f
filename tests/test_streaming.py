"""Streaming job tests that add input one file at a time and restart the job after each."""

import os
import re
import time
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadpulse import avg_speed_fines
from roadpulse.analytics import alerting
from roadpulse.cli import main
from roadpulse.detectors.accidents import ARRIVAL_ORDER
from roadpulse.jobs.alerts import start_monitored_alerts
from roadpulse.schemas import TABLE_SCHEMAS
from roadpulse.sources.feeds import FeedClosedError, ReportFolder, as_unbounded_feed
from roadpulse.storage.alert_files import ACCIDENTS, AVG_SPEED_FINES, SPEED_FINES
from roadpulse.storage.batch_files import BatchFileSink
from roadpulse.storage.files import Folder
from roadpulse.streaming import accidents, cleaning, fines, monitors
from roadpulse.streaming.replay import replay_reports
from roadpulse.streaming.runs import (
    LateReportsWarning,
    StreamRun,
    run_job,
    streaming_session,
)
from roadpulse.streaming.time_warnings import TIME_WARNINGS, start_time_warnings
from tests.support import (
    INT_MAX,
    INT_MIN,
    to_arrow_table,
    make_trip_reports,
    create_df,
    report,
    collect_sorted_rows,
    make_stopped_reports,
)


class StreamingJobHarness:
    """Run a streaming job on an input directory, resuming from its checkpoint for each delivery."""

    def __init__(self, spark, root, job):
        self.spark, self.root, self.job = spark, root, job
        self.input = root / "in"
        self.input.mkdir()
        self.run = StreamRun(str(root / "out"), str(root / "state"))
        self.source = ReportFolder(streaming_session(spark), str(self.input))
        self.state_rows, self.queries = None, []

    def put(self, reports, age_days=0):
        table = to_arrow_table(reports, TABLE_SCHEMAS["position_reports"])
        pq.write_table(table, self.root / "upload")
        os.utime(self.root / "upload", (time.time() - age_days * 86_400,) * 2)
        (self.root / "upload").rename(self.input / f"{time.time_ns()}.parquet")

    def deliver(self, reports, close=False):
        self.put(reports)
        self.resume(close)

    def deliver_and_stop(self, reports, close=False):
        """Process the reports, but skip the no-data micro-batch that emits finalized results."""
        no_data_batches_key = "spark.sql.streaming.noDataMicroBatches.enabled"
        self.source.spark.conf.set(no_data_batches_key, False)
        self.deliver(reports, close)
        self.source.spark.conf.unset(no_data_batches_key)

    def deliver_with_crash(self, reports):
        """Simulate a crash between writing the output and committing the batch, then restart."""
        self.deliver_and_stop(reports)
        for commit_log in self.root.glob("state/*/commits"):
            max(commit_log.glob("[0-9]*"), key=lambda entry: int(entry.name)).unlink()
        self.resume()

    def close(self):
        self.resume(close=True)

    def resume(self, close=False):
        queries = self.queries = run_job(self.job, self.source, self.run, close=close)
        self.state_rows = sum(
            op.numRowsTotal for op in queries[0].lastProgress.stateOperators
        )

    def alerts(self, output, *columns):
        return collect_sorted_rows(
            output.read(self.spark, self.run.output_dir), *columns
        )

    def table(self, name, *columns):
        return collect_sorted_rows(self.run.read_table(self.spark, name), *columns)


@pytest.fixture
def live(spark, tmp_path, configure):
    configure("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", True)
    return partial(StreamingJobHarness, spark, tmp_path)


def test_speed_radar_emits_fines_immediately_and_keeps_late_reports(live):
    job = live(fines.start_speed_radar)
    job.deliver([report(9_000, spd=91), report(9_000, spd=99, lane=None)])
    assert job.alerts(SPEED_FINES, "time") == [(9_000,)]
    job.deliver_with_crash([report(5, spd=91)])
    assert job.alerts(SPEED_FINES, "time") == [(5,), (9_000,)]


def test_reads_file_with_old_modification_time(live):
    job = live(fines.start_speed_radar)
    job.deliver([report(1, spd=91)])
    job.put([report(2, spd=91)], age_days=8)
    job.resume()
    assert job.alerts(SPEED_FINES, "time") == [(1,), (2,)]


def test_rejects_file_added_after_feed_is_closed(live):
    job = live(fines.start_speed_radar)
    job.close()
    with pytest.raises(FeedClosedError, match=r"\d\.parquet arrived after"):
        job.deliver([report(2, spd=91)])


def test_running_job_stops_on_file_added_after_feed_is_closed(live):
    def start_then_close_and_deliver(feed, run):
        job.queries = fines.start_speed_radar(feed, run)
        job.source.close()
        job.put([report(2, spd=91)])
        return job.queries

    job = live(start_then_close_and_deliver)
    job.run = replace(job.run, interval="100 milliseconds")
    with pytest.raises(FeedClosedError, match=r"\d\.parquet arrived after"):
        job.resume()
    assert not any(query.isActive for query in job.queries)


def test_monitored_alerts_read_feed_once_and_identify_report_that_advanced_watermark(
    live,
):
    job = live(start_monitored_alerts)
    future_report, tied_report = (
        report(4000, vid, seg=54, spd=95, received=10) for vid in (7, 8)
    )
    late_report = report(20, vid=2, seg=52, spd=95)
    job.deliver(
        [
            report(5, seg=52),
            tied_report,
            future_report,
            late_report,
            late_report,
            *make_stopped_reports(1, 2, 3),
        ]
    )
    sources = [source for query in job.queries for source in query.lastProgress.sources]
    assert [s.numInputRows for s in sources if str(job.input) in s.description] == [8]
    with pytest.warns(LateReportsWarning):
        job.deliver_with_crash(
            [
                late_report,
                report(30, vid=3, seg=56),
                *make_stopped_reports(0, received=9_000),
            ]
        )
    assert job.table(TIME_WARNINGS, "branch", "vid", "high_report_id", "behind_s") == [
        ("speed", 2, future_report["report_id"], 3980),
        ("zone", 2, future_report["report_id"], 3980),
        ("zone", 3, future_report["report_id"], 3970),
    ]
    assert job.alerts(SPEED_FINES, "vid") == [(2,), (2,), (2,), (7,), (8,)]
    assert job.alerts(ACCIDENTS, "time1", "time2") == [(0, 3)]


class TestTimeWarnings:
    def test_reads_input_once(self, live, either_size):
        job = live(start_time_warnings)
        arrivals = [
            (50, 0),
            (40, 1),
            (900, 59),
            (60, 59),
            (70, 60),
            (950, 600),
            (80, 601),
        ]
        job.deliver(
            [
                report(event_time, event_time, spd=95, received=received)
                for event_time, received in arrivals
            ]
        )
        assert job.queries[0].lastProgress.numInputRows == len(arrivals)
        expected = [(40, 50), (60, 900), (70, 900), (80, 950)]
        assert job.table(TIME_WARNINGS, "time", "high_vid") == expected

    def test_handles_nulls_duplicates_and_empty_batches(self, live, either_size):
        job = live(start_time_warnings)
        speeding_report = partial(report, spd=95)
        job.deliver([])
        assert job.table(TIME_WARNINGS) == []

        last_report = speeding_report(20, vid=5, received=INT_MAX)
        job.deliver(
            [
                speeding_report(500, vid=1, received=None),
                speeding_report(400, vid=2, received=None),
                speeding_report(300, vid=3, received=INT_MIN),
                speeding_report(9_000, vid=None, received=0),
                speeding_report(10, vid=4, report_id=None),
                *(last_report, last_report, {**last_report, "received": 100}),
            ]
        )
        job.deliver([])
        job.deliver_with_crash(
            [
                speeding_report(500, vid=6, received=0),
                speeding_report(70, vid=7),
                last_report,
            ]
        )
        expected = [(2, 1), (3, 1), (5, 1), (5, 1), (7, 1)]
        assert job.table(TIME_WARNINGS, "vid", "high_vid") == expected


def test_retry_completes_partially_published_batch_without_duplicates(
    spark, tmp_path, monkeypatch
):
    original_move_in = Folder.move_in

    def fail_on_second_file(folder, source, name):
        if list(tmp_path.glob("part-*")):
            raise OSError("the machine is gone")
        original_move_in(folder, source, name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(Folder, "move_in", fail_on_second_file)
        BatchFileSink(spark, str(tmp_path), "csv").append(
            spark.range(6, numPartitions=3), "0"
        )
    sink = BatchFileSink(spark, str(tmp_path), "csv")
    sink.append(spark.range(6, numPartitions=2), "0")
    sink.append(spark.range(0), "1")
    assert len(list(tmp_path.glob("part-*"))) == 3
    assert collect_sorted_rows(spark.read.csv(str(tmp_path))) == [
        (str(number),) for number in range(6)
    ]


class TestAverageSpeed:
    def test_warns_when_future_timestamp_causes_reports_to_be_dropped(self, live):
        job = live(partial(fines.start_avg_speed_control, disorder_s=300))
        job.deliver([report(3700, vid=2, seg=54)])
        with pytest.warns(LateReportsWarning, match="avgspeedfines.csv"):
            job.deliver(make_trip_reports((100, 52, 0), (130, 56, 900)))

    def test_session_with_30s_gap_stays_open_across_other_traffic_and_restarts(
        self, live
    ):
        job = live(fines.start_avg_speed_control)
        job.deliver(make_trip_reports((100, 52, 0)))
        job.deliver(make_trip_reports((130, 54, 0), vid=2))
        job.deliver_with_crash(make_trip_reports((130, 56, 900)))
        assert job.alerts(AVG_SPEED_FINES) == []

        job.deliver(make_trip_reports((161, 52, 0), (162, 56, 900), vid=3))
        assert job.alerts(AVG_SPEED_FINES, "vid", "time1", "time2") == [(1, 100, 130)]
        assert job.state_rows == 1

        job.close()
        assert job.alerts(AVG_SPEED_FINES, "vid") == [(1,), (3,)]
        assert job.state_rows == 0

    def test_restart_after_end_marker_emits_open_sessions(self, live):
        job = live(fines.start_avg_speed_control)
        job.deliver_and_stop(
            make_trip_reports((100, 52, 0), (130, 56, 900)), close=True
        )
        assert job.alerts(AVG_SPEED_FINES) == []
        for _ in range(2):
            job.resume()
            assert job.alerts(AVG_SPEED_FINES, "vid") == [(1,)]

    @pytest.mark.filterwarnings("ignore:micro-batch")
    @pytest.mark.parametrize(("disorder_s", "fined"), [(0, []), (400, [(1,)])])
    def test_keeps_late_reports_only_within_allowed_lateness(
        self, live, disorder_s, fined
    ):
        job = live(partial(fines.start_avg_speed_control, disorder_s=disorder_s))
        job.deliver([report(500, vid=2, seg=54), report(9_000, vid=3, seg=10)])
        job.put(make_trip_reports((100, 52, 0), (130, 56, 900)))
        job.close()
        assert job.alerts(AVG_SPEED_FINES, "vid") == fined

    def test_late_report_merges_sessions_only_within_cutoff(self, live):
        job = live(fines.start_avg_speed_control_with_cutoff)
        endpoints = [(0, 52, 0), (60, 56, 2000)]
        job.deliver(
            make_trip_reports(*endpoints, vid=1)
            + make_trip_reports(*endpoints, vid=2)
            + [report(330, vid=3, seg=54)]
        )
        job.put(
            make_trip_reports((30, 54, 900), vid=1, received=330)
            + make_trip_reports((30, 54, 900), vid=2, received=331)
            + make_trip_reports((999, 54, 0), (999, 10, 0), vid=4, received=331)
        )
        job.close()
        assert job.alerts(AVG_SPEED_FINES, "vid") == [(1,)]
        assert job.table(fines.NOT_ADMITTED, "vid", "seg") == [(2, 54), (4, 54)]


class TestAccidents:
    @pytest.fixture(
        params=[accidents.STATE_ENTRIES, 1], ids=["many entries", "one entry"]
    )
    def reporter(self, request, live):
        def create_job(**settings):
            counter = accidents.StopCounter(state_entries=request.param, **settings)
            return live(partial(accidents.start_accident_reporter, counter=counter))

        return create_job

    @staticmethod
    def remembered_vehicles(job):
        checkpoint = f"{job.run.checkpoint_dir}/{ACCIDENTS.name}"
        state_df = job.source.spark.read.format("statestore").load(checkpoint)
        state_bytes = b"".join(
            reports
            for (reports,) in collect_sorted_rows(state_df, "value.groupState.reports")
        )
        return sorted(
            set(np.frombuffer(state_bytes, accidents.REPORT_STATE_DTYPE)["vid"])
        )

    def test_emits_each_alert_in_the_triggering_batch(self, reporter, configure):
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
        job = reporter(order=ARRIVAL_ORDER)
        job.deliver(make_stopped_reports(500, 100, received=500))
        assert job.alerts(ACCIDENTS) == []
        job.deliver_with_crash(
            make_stopped_reports(400, 200, 300, 250, 350, received=600)
        )
        expected = [(100, 400), (100, 500), (200, 350), (200, 400)]
        assert job.alerts(ACCIDENTS, "time1", "time2") == expected
        job.deliver(make_stopped_reports(260, received=999_999))
        assert job.alerts(ACCIDENTS, "time1", "time2") == [*expected, (250, 350)]

    def test_evicts_stop_state_only_after_ttl_is_exceeded(self, reporter):
        job = reporter(forget_after_s=3600)
        job.deliver(
            make_stopped_reports(0, 1, 10, vid=1)
            + make_stopped_reports(0, 1, 9, vid=2)
            + make_stopped_reports(2, vid=3)
        )
        job.deliver(make_stopped_reports(3610, vid=4))
        assert self.remembered_vehicles(job) == [1, 2, 4]
        job.deliver(
            make_stopped_reports(3610, vid=1)
            + make_stopped_reports(3610, vid=2)
            + make_stopped_reports(9_000, vid=5)
        )
        assert job.alerts(ACCIDENTS, "vid", "time1", "time2") == [(1, 0, 3610)]
        assert self.remembered_vehicles(job) == [5]

    def test_warnings_use_alerts_from_earlier_batches(self, live):
        job = live(accidents.start_accident_warnings)
        job.deliver(
            make_stopped_reports(0, 30, 60, 90, vid=1, seg=14) + [report(90, vid=2)]
        )
        job.deliver([report(91, vid=3), report(91, vid=1), report(91, vid=4, seg=9)])
        assert job.table(accidents.WARNINGS, "vid", "accident_seg", "alert_time") == [
            (3, 14, 90)
        ]
        job.deliver_with_crash([report(150, vid=5), report(151, vid=6)])
        assert job.table(accidents.WARNINGS, "vid") == [(3,), (5,)]

    def test_warnings_compute_alert_spans_once_and_release_cache(
        self, spark, live, monkeypatch
    ):
        row_count = spark.sparkContext.accumulator(0)
        original_alert_spans = alerting._latest_alert_spans

        def count_rows(batches):
            for batch in batches:
                row_count.add(len(batch))
                yield batch

        def compute_and_count_spans(alerts_df):
            spans_df = original_alert_spans(alerts_df)
            return spans_df.mapInArrow(count_rows, spans_df.schema)

        monkeypatch.setattr(alerting, "_latest_alert_spans", compute_and_count_spans)
        cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
        job = live(accidents.start_accident_warnings)
        job.deliver([*make_stopped_reports(0, 1, 2, 3, 4), report(5, vid=2)])
        assert job.table(accidents.WARNINGS, "vid", "alert_time") == [(2, 4)]
        assert row_count.value == 2
        assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids

    def test_warnings_track_source_vehicles_of_simultaneous_alerts(
        self, live, either_size
    ):
        job = live(accidents.start_accident_warnings)
        simultaneous_stops = [
            stop
            for vid in (1, 2, 3)
            for stop in make_stopped_reports(0, 1, 2, 20, vid=vid)
        ]
        staggered_stops = make_stopped_reports(
            0, 1, 2, 10, vid=4, seg=50
        ) + make_stopped_reports(0, 1, 2, 20, 20, vid=5, seg=50)
        job.deliver(
            simultaneous_stops
            + staggered_stops
            + make_stopped_reports(0, 1, 2, 20, vid=None, seg=70)
        )
        job.deliver([])
        moving_reports = [report(30, vid) for vid in (1, 2, 3, None)]
        moving_reports += [
            report(30, 4, seg=50),
            report(30, 5, seg=50),
            report(30, 6, seg=70),
        ]
        job.deliver([*moving_reports, *moving_reports, report(30, vid=7, lane=None)])
        expected = [(1, 20), (2, 20), (3, 20), (4, 20), (5, 10)]
        assert job.table(accidents.WARNINGS, "vid", "alert_time") == expected


def test_deduplication_keeps_first_occurrence_and_quarantines_invalid_reports(live):
    job = live(cleaning.start_deduplication)
    job.deliver([report(0, received=7), report(0, received=2), report(3600, vid=2)])
    assert job.table(cleaning.CLEAN_REPORTS, "vid", "first_received") == [
        (1, 2),
        (2, 3600),
    ]

    invalid_reports = [
        report(0, received=3601),
        report(9_001, received=9_000),
        report(9_000, pos=None),
    ]
    job.deliver_with_crash(
        [report(0, received=3600), report(9_000, vid=3), *invalid_reports]
    )
    assert job.table(cleaning.CLEAN_REPORTS, "vid") == [(1,), (2,), (3,)]
    assert job.table(cleaning.QUARANTINE, "reason") == [
        ("ahead",),
        ("incomplete",),
        ("late",),
    ]
    assert job.state_rows == 1


def test_deduplication_does_not_store_one_state_row_per_report(live, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    job = live(cleaning.start_deduplication)
    job.deliver(
        [
            report(vid % 60, vid, received=received)
            for vid in range(1000)
            for received in (90, 60)
        ]
    )
    assert job.state_rows <= 32

    job.deliver_with_crash(
        [report(vid % 60, vid, received=3600) for vid in range(500, 2000)]
    )
    assert job.state_rows <= 32
    expected = [(vid, 60 if vid < 1000 else 3600) for vid in range(2000)]
    assert job.table(cleaning.CLEAN_REPORTS, "vid", "first_received") == expected

    job.close()
    assert job.state_rows == 0


def test_deduplication_retains_state_row_until_its_latest_report_expires(live):
    job = live(partial(cleaning.start_deduplication, state_shards=1))
    job.deliver([report(0), report(59), report(3659)])
    job.deliver([report(59, received=3659)])
    assert job.state_rows == 2
    job.deliver([report(59, received=3659), report(3661)])
    assert job.table(cleaning.CLEAN_REPORTS, "time") == [(0,), (59,), (3659,), (3661,)]
    assert job.state_rows == 1


def test_deduplication_distinguishes_large_ids_among_many_duplicates(live):
    job = live(partial(cleaning.start_deduplication, state_shards=1))
    vid = 2**62
    job.deliver([report(-5, vid)])
    duplicates = [
        report(-5, vid + n, received=received) for n in (0, 1) for received in (9, 8)
    ] * 60_000
    job.deliver(
        [report(-5, vid + 1, received=7), *duplicates, report(-5, vid + 2, received=9)]
    )
    expected = [(vid, -5), (vid + 1, 7), (vid + 2, 9)]
    assert job.table(cleaning.CLEAN_REPORTS, "vid", "first_received") == expected


def test_deduplication_does_not_depend_on_processing_time(live, monkeypatch):
    job = live(cleaning.start_deduplication)
    job.put([report(0, received=2)])
    job.deliver([report(0, received=3)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(BatchFileSink, "append")
        job.deliver([report(0, received=3), report(0, vid=2, received=3)])

    # The failed micro-batch is already in the offset log; give it the first batch's timestamp.
    offset_log = job.root / "state" / cleaning.CLEAN_REPORTS / "offsets"
    first_entry, *_, last_entry = sorted(offset_log.glob("[0-9]*"))
    timestamp_pattern = re.compile(r'"batchTimestampMs":\d+')
    last_entry.write_text(
        timestamp_pattern.sub(
            timestamp_pattern.search(first_entry.read_text())[0], last_entry.read_text()
        )
    )
    (offset_log / f".{last_entry.name}.crc").unlink(missing_ok=True)
    job.resume()
    assert job.table(cleaning.CLEAN_REPORTS, "vid", "first_received") == [
        (1, 2),
        (2, 3),
    ]


def test_vehicle_table_upsert_is_idempotent_and_keeps_latest_position(spark, live):
    job = live(monitors.start_vehicle_tracking)
    job.deliver([report(100, pos=1), report(100, vid=2, pos=2)])
    job.deliver_with_crash([report(130, pos=3, spd=95)])
    job.deliver([report(70, pos=4, spd=95, received=200)])
    vehicles_df = monitors.get_vehicle_table(spark, job.run).read()
    assert collect_sorted_rows(vehicles_df, "vid", "pos", "reports", "speed_fines") == [
        (1, 3, 3, 2),
        (2, 2, 1, 0),
    ]


def test_zone_windows_are_emitted_as_they_close(live):
    job = live(monitors.start_zone_speeds)
    job.deliver(
        [report(0, seg=52, spd=40), report(30, seg=53, spd=100), report(61, 2, seg=56)]
    )
    assert job.table(monitors.ZONE_SPEEDS) == [(0, 0, -240, 2, 1, 1, 70.0)]
    job.close()
    windows = job.table(monitors.ZONE_SPEEDS, "window_start", "vehicles")
    assert windows == [(-240, 1), (-180, 2), (-120, 2), (-60, 2), (0, 2), (60, 1)]
    assert job.state_rows == 0


def test_detects_silent_vehicle_when_other_vehicles_advance_watermark(live):
    job = live(monitors.start_silence_watch)
    job.deliver(
        [
            report(0, vid=1),
            report(0, vid=2, lane=4),
            report(0, vid=3),
            report(120, vid=4),
        ]
    )
    assert job.table(monitors.SILENT_VEHICLES) == []
    job.deliver([report(120, vid=3), report(121, vid=4)])
    assert job.table(monitors.SILENT_VEHICLES, "vid", "time") == [(1, 0)]


def test_detectors_accept_any_streaming_source(spark, live):
    job = live(None)
    job.put(
        make_trip_reports((0, 52, 0), (30, 56, 900), (61, 54, 0))
        + make_stopped_reports(0, 1, 2, 3)
    )
    stream_df = spark.readStream.schema(TABLE_SCHEMAS["position_reports"]).parquet(
        str(job.input)
    )
    with pytest.warns(UserWarning, match="streaming_session"):
        fines_df = avg_speed_fines(stream_df)
    queries = [
        job.run.append(fines_df, "fines"),
        *accidents.start_accident_reporter(as_unbounded_feed(stream_df), job.run),
    ]
    for query in queries:
        query.awaitTermination()
    assert job.table("fines", "time1", "time2") == [(0, 30)]
    assert job.alerts(ACCIDENTS, "time1", "time2") == [(0, 3)]
    assert len(spark.read.csv(ACCIDENTS.path(job.run.output_dir)).columns) == 7


def test_job_with_trigger_interval_keeps_processing_new_files(live):
    job = live(fines.start_speed_radar)
    interval_run = StreamRun(
        job.run.output_dir, job.run.checkpoint_dir, "100 milliseconds"
    )
    (query,) = fines.start_speed_radar(job.source.feed(), interval_run)
    try:
        for count in (1, 2):
            job.put([report(count, spd=99)])
            query.processAllAvailable()
            assert len(job.alerts(SPEED_FINES)) == count
    finally:
        query.stop()


def test_watch_command_runs_a_monitor(live):
    job = live(monitors.start_silence_watch)
    job.put([report(0)])
    main(["close-feed", "--parquet", str(job.input)])
    main(
        [
            "watch",
            "silent-vehicles",
            str(job.input),
            job.run.output_dir,
            job.run.checkpoint_dir,
        ]
    )
    assert job.table(monitors.SILENT_VEHICLES, "vid") == [(1,)]


def test_replay_fails_if_output_exists(spark, tmp_path):
    archive_df = create_df(spark, [report(0, spd=99)])
    replay = partial(
        replay_reports, archive_df, "time", fines.start_speed_radar, str(tmp_path)
    )
    replay()
    with pytest.raises(FileExistsError):
        replay()
    assert SPEED_FINES.read(spark, str(tmp_path)).count() == 1


def test_streaming_session_inherits_caller_config_without_modifying_it(
    spark, configure
):
    merge_sessions_key = (
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    )
    assert streaming_session(spark).conf.get(merge_sessions_key) == "true"
    assert merge_sessions_key not in spark.conf.getAll
    configure(merge_sessions_key, "false")
    assert streaming_session(spark).conf.get(merge_sessions_key) == "false"


def test_checksum_config_depends_on_checkpoint_file_system(spark, tmp_path, configure):
    checksum_key = "spark.sql.streaming.checkpoint.fileChecksum.enabled"
    configure("spark.sql.shuffle.partitions", 333)
    local_conf = streaming_session(spark, str(tmp_path)).conf
    assert (
        local_conf.get(checksum_key),
        local_conf.get("spark.sql.shuffle.partitions"),
    ) == ("false", "333")
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./state", tmp_path.as_uri())
    assert (
        streaming_session(spark, "viewfs://remote/state").conf.get(checksum_key)
        == "true"
    )
