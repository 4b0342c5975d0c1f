"""The three CSV alert outputs: comma-separated and headerless, with full-precision numbers."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roadpulse.storage.files import Folder, TemporaryFolder


@dataclass(frozen=True)
class AlertFile:
    """File name and schema of an alert output."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    def path(self, output_dir: str) -> str:
        return f"{output_dir}/{self.name}"

    def write(
        self, alerts: DataFrame, output_dir: str, *, single_file: bool = False
    ) -> None:
        """Overwrite this output in `output_dir`, even if there are no alerts.

        By default, the output is a directory of part files written in parallel. With `single_file`,
        one task writes a single file, which is only suitable for small outputs. An existing
        directory at that file's path is renamed with a `_replaced` prefix for manual cleanup.
        """
        output_df = alerts.select(*self.columns)
        if single_file:
            self._write_single_file(output_df, output_dir)
        else:
            output_df.write.mode("overwrite").csv(self.path(output_dir))

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read this output, whether written by a batch or streaming job."""
        return spark.read.schema(self.schema).csv(self.path(output_dir))

    def _write_single_file(self, df: DataFrame, output_dir: str) -> None:
        spark = df.sparkSession
        output = Folder(spark, output_dir)
        with TemporaryFolder(spark, output_dir, "_draft") as staging:
            # Unlike coalesce, repartition preserves the upstream detector's parallelism.
            df.repartition(1).write.mode("append").csv(staging.path)
            (part_file,) = (
                name for name in staging.names() if name.startswith("part-")
            )
            if output.has_folder(self.name):
                output.move_in(
                    self.path(output_dir), f"_replaced-{self.name}-{uuid4().hex}"
                )
            output.replace_file(f"{staging.path}/{part_file}", self.name)


# Downstream consumers depend on these file names and column orders.
SPEED_FINES = AlertFile(
    "speedfines.csv", "time INT, vid BIGINT, xway INT, seg INT, dir INT, spd INT"
)
AVG_SPEED_FINES = AlertFile(
    "avgspeedfines.csv",
    "time1 INT, time2 INT, vid BIGINT, xway INT, dir INT, avg_spd DOUBLE",
)
ACCIDENTS = AlertFile(
    "accidents.csv",
    "time1 INT, time2 INT, vid BIGINT, xway INT, seg INT, dir INT, pos INT",
)
