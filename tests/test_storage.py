"""Test the scratch table lifecycle and `KeyedTable` merges and snapshots."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from roadpulse.storage.keyed_table import KeyedTable
from roadpulse.storage.scratch import materialize, scratch_folder, scratch_scope
from tests.support import create_df, collect_sorted_rows


def local_path(uri):
    return Path(urlparse(uri).path)


class TestScratch:
    def test_tables_persist_in_checkpoint_dir_until_scope_exits(self, spark):
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        outer_df = materialize(spark.range(2), "kept")
        with scratch_scope():
            scoped_df = materialize(spark.range(3), "temporary")
            scoped_file = local_path(scoped_df.inputFiles()[0])
            assert scoped_file.is_relative_to(local_path(checkpoint_dir))
            assert scoped_df.count() == 3
        assert not scoped_file.exists()
        assert outer_df.count() == 2

    def test_raises_on_cluster_without_checkpoint_dir(self):
        mock_spark = Mock()
        mock_spark.conf.get.return_value = None
        mock_spark.sparkContext.getCheckpointDir.return_value = None
        mock_spark.sparkContext.master = "yarn"
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_folder(mock_spark, "anything")


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), "key INT, value INT", ["key"], snapshot_every=2
        )

    @staticmethod
    def changes(spark, *rows):
        return create_df(spark, rows, "key INT, value INT, action STRING")

    def test_applies_upserts_and_deletes_across_snapshots(self, spark, table, tmp_path):
        steps = [
            ([(1, 10, "insert"), (2, 20, "insert")], [(1, 10), (2, 20)]),
            ([(1, 11, "update"), (3, 30, "insert")], [(1, 11), (2, 20), (3, 30)]),
            ([(2, 20, "delete"), (3, None, "update")], [(1, 11), (3, None)]),
            ([], [(1, 11), (3, None)]),
            ([(2, 22, "insert"), (1, 11, "delete")], [(2, 22), (3, None)]),
        ]
        assert collect_sorted_rows(table.read()) == []
        for version, (rows, expected) in enumerate(steps, 8):
            table.merge(version, self.changes(spark, *rows))
            assert collect_sorted_rows(table.read()) == expected
        assert sorted(p.name for p in tmp_path.glob("snapshots/*")) == [
            "version=11",
            "version=9",
        ]

    def test_removes_only_old_snapshots_written_by_same_instance(self, spark, tmp_path):
        for versions in ([0], [1, 2]):
            table = KeyedTable(
                spark, str(tmp_path), "key INT, value INT", ["key"], 1, 1
            )
            for version in versions:
                table.merge(version, self.changes(spark, (version, 0, "insert")))
        assert sorted(p.name for p in tmp_path.glob("snapshots/*")) == [
            "version=0",
            "version=2",
        ]
        assert collect_sorted_rows(table.read(), "key") == [(0,), (1,), (2,)]

    def test_merge_is_idempotent_and_rejects_out_of_order_versions(self, spark, table):
        table.merge(5, self.changes(spark, (1, 10, "insert")))
        table.merge(5, self.changes(spark, (1, 99, "update")))
        with pytest.raises(ValueError, match="after version 5"):
            table.merge(4, self.changes(spark, (1, 99, "update")))
        assert collect_sorted_rows(table.read()) == [(1, 10)]

    def test_failed_merge_is_not_committed(self, spark, table):
        changes_df = self.changes(
            spark, (1, 10, "insert"), (2, 20, "insert")
        ).repartition(2)
        failing_df = changes_df.selectExpr(
            "key", "assert_true(key = 1)::INT AS value", "action"
        )
        with pytest.raises(PySparkException):
            table.merge(0, failing_df)
        assert table.versions() == []
        table.merge(0, changes_df)
        assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]
