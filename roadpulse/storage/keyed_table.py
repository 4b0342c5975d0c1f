"""A Parquet table with one row per key that supports versioned upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.measures import alias_expressions
from roadpulse.storage.files import Folder, NewFolder


class KeyedTable:
    """A merge-on-read table on plain Parquet, with upsert cost proportional to the change set.

    Each merge is written to `changes/version=N` and committed by a marker in `commits`, making
    merges atomic and idempotent. Every `snapshot_every` merges, a full snapshot is written to
    `snapshots/version=N` to keep reads fast; after that, only `changes` needs the older
    directories. An instance retains the latest `keep_snapshots` snapshots that it wrote and never
    deletes snapshots from earlier runs.

    Concurrent writers are not supported. An instance sees the table as it was when opened, plus
    its own merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        keep_snapshots: int = 2,
    ) -> None:
        if keep_snapshots < 1:
            raise ValueError("the latest snapshot must be kept")
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._keep_snapshots = keep_snapshots
        self._own_snapshots: list[NewFolder] = []
        self._commits = Folder(spark, f"{path}/commits")
        markers = [name.partition("-") for name in self._commits.names()]
        self._committed = {
            kind: sorted(
                int(version) for prefix, _, version in markers if prefix == kind
            )
            for kind in ("changes", "snapshots")
        }

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return list(self._committed["changes"])

    def merge(self, version: int, changes: DataFrame) -> None:
        """Apply `changes` as `version`, unless that version is already committed.

        `changes` must have the table's columns, at most one row per key, and an `action` column:
        'delete' removes the key, and any other value upserts the row.
        """
        versions = self.versions()
        if version in versions:
            return
        if versions and version < versions[-1]:
            raise ValueError(f"version {version} comes after version {versions[-1]}")
        self._commit("changes", version, changes)
        last_snapshot_version = max(self._committed["snapshots"], default=-1)
        if sum(v > last_snapshot_version for v in versions) + 1 >= self._snapshot_every:
            self._take_snapshot(version)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot_versions = self._committed["snapshots"][-1:]
        snapshot = self._load("snapshots", snapshot_versions, self._schema).drop(
            "version"
        )
        row_struct = f"struct(action, {', '.join(snapshot.columns)})"
        latest_changes = (
            self.changes(after=max(snapshot_versions, default=-1))
            .groupBy(*self._keys)
            .agg(*alias_expressions(latest=f"max_by({row_struct}, version)"))
            .select("latest.*")
        )
        upserts = latest_changes.filter("action <> 'delete'").drop("action")
        return upserts.unionByName(
            snapshot.join(latest_changes, self._keys, "left_anti")
        )

    def changes(self, after: int = -1) -> DataFrame:
        """Return the change log for versions above `after`, with `action` and `version` columns."""
        versions = [version for version in self.versions() if version > after]
        return self._load("changes", versions, f"{self._schema}, action STRING")

    def _take_snapshot(self, version: int) -> None:
        snapshot_dir = NewFolder(
            self._spark, f"{self._path}/snapshots/version={version}"
        )
        self._commit("snapshots", version, self.read())
        self._own_snapshots.append(snapshot_dir)
        if len(self._own_snapshots) > self._keep_snapshots:
            self._own_snapshots.pop(0).remove()

    def _commit(self, kind: str, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self._path}/{kind}/version={version}")
        self._commits.write_text(f"{kind}-{version}")
        self._committed[kind].append(version)

    def _load(self, kind: str, versions: Sequence[int], schema: str) -> DataFrame:
        reader = self._spark.read.schema(f"{schema}, version BIGINT")
        if not versions:
            return reader.parquet().limit(0)
        base_path = f"{self._path}/{kind}"
        return reader.option("basePath", base_path).parquet(
            *(f"{base_path}/version={version}" for version in versions)
        )
