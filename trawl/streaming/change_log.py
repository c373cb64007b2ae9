"""Tables kept as a log of changes.

Every micro-batch appends its rows under its own id and touches nothing else. Readers take the newest
row per key. An ordinary batch job now and then writes what the log amounts to as a new base, from which
readers start; batches that it covers are not read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.streaming.runner import head_version, read_version, write_version


class ChangeLog:
    """The rows of a folder, ``columns`` as a schema string; ``newest`` reduces them to one per key."""

    def __init__(self, spark: SparkSession, root: str, columns: str, newest: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.columns, self.newest = spark, root, columns, newest

    def start_from(self, rows: DataFrame) -> None:
        """Let a new log start from the rows of an existing table."""
        if head_version(self.spark, f"{self.root}/base") is None:
            write_version(rows, f"{self.root}/base", 0)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch; a replay writes the same files again."""
        rows.write.mode("overwrite").parquet(f"{self.root}/log/batch={batch_id}")

    def _changes(self) -> DataFrame:
        try:
            return self.spark.read.schema(f"{self.columns}, batch long").parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{self.columns}, batch long")

    def read(self) -> DataFrame:
        """The newest row of every key."""
        covered = head_version(self.spark, f"{self.root}/base")
        rows = self._changes().where(F.col("batch") >= (covered or 0)).drop("batch")
        if covered is not None:
            rows = rows.unionByName(read_version(self.spark, f"{self.root}/base", covered))
        return self.newest(rows)

    def compact(self, batches: int) -> None:
        """Write the table after the first ``batches`` batches as the new base."""
        write_version(self.read(), f"{self.root}/base", batches)
