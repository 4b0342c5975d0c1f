"""A persistent table of average-speed fines, updated incrementally as reports are loaded."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.detectors.average_speed import (
    FINE_COLUMNS,
    get_fined_crossings,
    session_measures,
    zone_sessions,
)
from roadpulse.operators.joins import join_by_size
from roadpulse.operators.sessions import merge_sessions
from roadpulse.rules import DEFAULT_ZONE, Zone
from roadpulse.schemas import VEHICLE_CARRIAGEWAY_KEYS
from roadpulse.storage.alert_files import AVG_SPEED_FINES
from roadpulse.storage.keyed_table import KeyedTable
from roadpulse.storage.scratch import write_table

_FINE_KEY = [*VEHICLE_CARRIAGEWAY_KEYS, "time1"]


class FineLedger:
    """Incrementally maintained fines for all loaded reports, stored under `path`.

    A late report can extend a crossing, merge two sessions or lower a crossing's average speed
    below the limit. The ledger therefore stores each load's session aggregates (not its raw
    reports) and re-merges them for the vehicles affected by a new load.
    """

    def __init__(
        self, spark: SparkSession, path: str, zone: Zone = DEFAULT_ZONE
    ) -> None:
        self._spark = spark
        self._zone = zone
        self._sessions_path = f"{path}/sessions"
        self._fines = KeyedTable(
            spark, f"{path}/fines", AVG_SPEED_FINES.schema, _FINE_KEY
        )

    def apply(self, load_no: int, reports: DataFrame) -> None:
        """Merge a load of complete reports into the ledger. Load numbers must be increasing.

        Idempotent: previously applied loads are skipped, and interrupted loads can be retried.
        """
        applied_loads = self._fines.versions()
        if load_no in applied_loads:
            return
        new_sessions = write_table(
            zone_sessions(reports, self._zone), self._load_path(load_no)
        )
        load_paths = map(self._load_path, [*applied_loads, load_no])
        stored_sessions = self._spark.read.schema(new_sessions.schema).parquet(
            *load_paths
        )
        partial_sessions = join_by_size(
            stored_sessions, new_sessions, VEHICLE_CARRIAGEWAY_KEYS, "left_semi"
        )
        measures = session_measures(self._zone.first_seg, self._zone.last_seg)
        sessions = merge_sessions(
            partial_sessions, VEHICLE_CARRIAGEWAY_KEYS, self._zone.gap_s, measures
        )
        old_fines = join_by_size(
            self.fines(), new_sessions, VEHICLE_CARRIAGEWAY_KEYS, "left_semi"
        )
        new_fines = get_fined_crossings(sessions, self._zone.limit_mph)
        self._fines.merge(load_no, _diff_fines(old_fines, new_fines))

    def fines(self) -> DataFrame:
        """Return the current snapshot of fines."""
        return self._fines.read()

    def changes(self) -> DataFrame:
        """Return the change log: `load_no`, `action` and the new fine (the old one for deletes)."""
        return self._fines.changes().selectExpr(
            "int(version) AS load_no", "action", *FINE_COLUMNS
        )

    def _load_path(self, load_no: int) -> str:
        return f"{self._sessions_path}/load-{load_no}"


def _diff_fines(old_fines: DataFrame, new_fines: DataFrame) -> DataFrame:
    old = old_fines.selectExpr(*_FINE_KEY, "struct(time2, avg_spd) AS old")
    new = new_fines.selectExpr(*_FINE_KEY, "struct(time2, avg_spd) AS new")
    return (
        old.join(new, _FINE_KEY, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *_FINE_KEY,
            "nvl(new, old).time2 AS time2",
            "nvl(new, old).avg_spd AS avg_spd",
            """CASE WHEN old IS NULL THEN 'insert'
                    WHEN new IS NULL THEN 'delete'
                    ELSE 'update' END AS action""",
        )
    )
