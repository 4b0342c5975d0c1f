"""Test how many rows the expensive analyses shuffle, including when writing scratch tables."""

import pytest

from roadpulse.analytics.tracks import find_shared_ids, with_tracks
from roadpulse.models.unusual_trips import score_trips
from roadpulse.operators.forest import find_roots
from roadpulse.storage import scratch

NUM_REPORTS = 20_000


def count_shuffled_rows(plan):
    """Return the total rows written by the Exchange nodes of an executed physical plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = plan.children()
    return rows_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def shuffled_rows(monkeypatch, configure):
    # Exclude this AQE rule because it prunes completed shuffles from plans with empty results.
    rule = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    configure("spark.sql.adaptive.optimizer.excludedRules", rule)
    row_counts = []
    original_write_table = scratch.write_table

    def accumulate_shuffled_rows(df):
        df.collect()
        row_counts.append(count_shuffled_rows(df._jdf.queryExecution().executedPlan()))
        return sum(row_counts)

    def count_and_write(df, path):
        accumulate_shuffled_rows(df)
        return original_write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", count_and_write)
    return accumulate_shuffled_rows


@pytest.fixture
def traffic(spark):
    """Generate trips of 100 reports each, with every 97th report duplicated."""
    reports_df = spark.range(NUM_REPORTS).selectExpr(
        *(
            "id AS report_id",
            "int(id % 100 * 30 + id div 100) AS time",
            "id div 100 AS vid",
        ),
        *(
            "60 AS spd",
            "0 AS xway",
            "1 AS lane",
            "0 AS dir",
            "int(id % 100 div 2) AS seg",
        ),
        *("int(id % 100 * 805) AS pos", "time AS received"),
    )
    return reports_df.union(reports_df.filter("report_id % 97 = 0"))


def test_find_shared_ids_avoids_full_shuffle(traffic, shuffled_rows):
    assert shuffled_rows(find_shared_ids(traffic)) < 0.2 * NUM_REPORTS


def test_score_trips_shuffles_under_two_rows_per_report(traffic, shuffled_rows):
    assert shuffled_rows(score_trips(traffic)) < 2 * NUM_REPORTS


def test_find_roots_avoids_reshuffling_interleaved_chains_per_hop(
    spark, configure, shuffled_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    nodes_df = spark.range(5_000).selectExpr(
        "id AS node", "if(id < 200, NULL, id - 200) AS parent"
    )
    assert shuffled_rows(find_roots(nodes_df, ["node"])) < 2 * 5_000


def test_with_tracks_deduplicates_without_full_shuffle(traffic, shuffled_rows):
    tracked_df = with_tracks(traffic)
    assert shuffled_rows(tracked_df) < 0.2 * NUM_REPORTS
    assert tracked_df.count() == NUM_REPORTS
