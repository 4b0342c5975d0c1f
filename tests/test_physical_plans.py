"""Test the physical plan properties that determine how queries scale."""

import re

import pytest

from roadpulse import accident_alerts, avg_speed_fines, speed_fines
from roadpulse.operators.joins import fits_broadcast, sort_merge_join
from roadpulse.plans import flow, intake, radar, safety, zone
from roadpulse.sources.tables import read_complete_reports


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("detector", "pushed_filter", "expected_shuffles"),
    [
        (speed_fines, "GreaterThan(spd,90)", 0),
        (avg_speed_fines, "GreaterThanOrEqual(seg,52)", 2),
    ],
)
def test_detectors_push_down_filters_and_avoid_python_udfs(
    spark, sample_dir, plan_of, detector, pushed_filter, expected_shuffles
):
    plan = plan_of(detector(read_complete_reports(spark, sample_dir)))
    assert pushed_filter in plan
    assert count_shuffles(plan) == expected_shuffles
    assert not re.search("Python|Pandas|SinglePartition|report_id|received", plan)


def test_accident_alerts_read_only_stopped_reports_and_shuffle_once(
    spark, sample_dir, plan_of
):
    reports_df = read_complete_reports(spark, sample_dir)
    alerts_df = accident_alerts(reports_df)
    assert (
        spark.read.parquet(*alerts_df.inputFiles()).count()
        == reports_df.where("spd = 0").count()
    )
    assert count_shuffles(plan_of(alerts_df)) == 1
    assert not re.search(
        "Python|Pandas|SinglePartition|report_id|received", plan_of(alerts_df)
    )


def test_sessions_preaggregate_by_time_before_shuffling_by_vehicle(
    spark, sample_dir, plan_of
):
    vehicle_exchange, time_exchange = re.findall(
        r"Exchange .*", plan_of(zone.zone_sessions(spark, sample_dir))
    )
    assert time_exchange.count("#") > vehicle_exchange.count("#")


@pytest.mark.parametrize(
    "query", [radar.posted_limit_fines, zone.multi_zone_avg_speed_fines]
)
def test_joins_respect_broadcast_threshold(
    spark, awkward_dir, plan_of, configure, query
):
    assert "BroadcastHashJoin" in plan_of(query(spark, awkward_dir))
    configure("spark.roadpulse.maxBroadcastBytes", 10)
    assert not re.search("Broadcast|Cartesian", plan_of(query(spark, awkward_dir)))


def test_aqe_skew_join_applies_between_aggregations_on_join_key(
    spark, plan_of, configure
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "id"
    )
    keys_df = spark.range(100).selectExpr("id % 50 AS key").distinct()
    totals_df = (
        sort_merge_join(skewed_df, keys_df, ["key"], "left_semi")
        .groupBy("key")
        .sum("id")
    )
    assert len(totals_df.collect()) == 13
    assert "skew=true" in plan_of(totals_df)


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(radar.fine_audit_sample(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_few_wide_rows_exceed_broadcast_threshold(spark, configure):
    configure("spark.roadpulse.maxBroadcastBytes", 10_000)
    assert fits_broadcast(spark.range(100))
    for expr in (
        "repeat('x', 6000)",
        "array(struct(sequence(1, 700)))",
        "map(1, space(6000))",
    ):
        assert not fits_broadcast(spark.range(2).selectExpr(f"{expr} AS value"))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "query",
    [
        intake.implausible_moves,
        flow.harsh_braking_segments,
        safety.accident_speed_impact,
    ],
)
def test_final_plan_scans_reports_once_with_skew_handling(
    spark, awkward_dir, plan_of, query
):
    result_df = query(spark, awkward_dir)
    result_df.collect()
    final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("position_reports.parquet") == 1
