"""The root directory for a job's tables, streaming checkpoints and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.folders import Folder
from tillstream.sources.scratch import new_scratch_path
from tillstream.sources.tables import StoredTable, TableSpec


class Workspace:
    """Persistent storage for a job. Rerunning a job in the same workspace resumes it.

    If ``root`` is omitted, a new directory under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "job")).rstrip("/")
        self._tables: dict[TableSpec, StoredTable] = {}

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the workspace's table for the given spec."""
        if spec not in self._tables:
            self._tables[spec] = StoredTable(
                self.spark, f"{self.root}/tables/{spec.name}", spec
            )
        return self._tables[spec]

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def progress_path(self, query_name: str) -> str:
        """Return the checkpoint location for a streaming query's offsets and state."""
        return f"{self.root}/progress/{query_name}"

    def has_progress(self, query_name: str = "") -> bool:
        """Return whether this query, or any query if no name is given, has a checkpoint here."""
        return Folder(self.spark, self.progress_path(query_name)).exists()
