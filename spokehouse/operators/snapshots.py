"""Tables that are replaced whole, one committed version at a time, with a record of processed files.

Parquet files cannot be updated in place, and a Spark job cannot overwrite a
folder it is reading. A merge therefore writes the table's next version to a
new folder, then records which delivered files that version includes, and
finally writes a small commit marker. Readers only see versions with a
marker, so a merge that stops part-way leaves the previous version in force;
rerunning it rewrites the same version folder and the same record, which
makes a retry idempotent. Companion tables staged for a version come into force
with it, so several tables change together. Earlier versions are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class SnapshotTable:
    """A versioned table under ``root``: ``v=N`` data folders, ``_files`` and ``_commits`` records."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _read_or_none(self, path: str, fmt: str) -> DataFrame | None:
        try:
            return self.spark.read.format(fmt).load(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # unreadable state is not the same as none
                raise
            return None

    def version(self) -> int | None:
        """The latest committed version, or None for a table never committed."""
        commits = self._read_or_none(f"{self.root}/_commits", "json")
        if commits is None:
            return None
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, companion: str | None = None) -> DataFrame:
        """The table, or one of its companion tables, as of the latest committed version."""
        v = self.version()
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{companion}/v={v}" if companion else f"{self.root}/v={v}")

    def stage(self, companion: str, df: DataFrame) -> DataFrame:
        """Write a companion table of the next version and return it as written.

        ``read`` finds it once that version is committed.
        """
        path = f"{self.root}/{companion}/v={(self.version() or 0) + 1}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def processed_files(self) -> DataFrame:
        """File names included in any committed version (empty before the first commit)."""
        empty = self.spark.createDataFrame([], "file_name string")
        v = self.version()
        if v is None:
            return empty
        files = self._read_or_none(f"{self.root}/_files", "parquet")
        if files is None:
            return empty
        return files.filter(F.col("version") <= v).select("file_name").distinct()

    def commit(self, df: DataFrame, files: DataFrame | None = None) -> int:
        """Write ``df`` as the next version, record ``files`` as processed, then commit."""
        current = self.version()
        v = 1 if current is None else current + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v={v}")
        if files is not None:
            files.select("file_name").distinct().write.mode("overwrite").parquet(f"{self.root}/_files/version={v}")
        self.spark.range(1).select(F.lit(True).alias("committed")).write.mode("overwrite").json(
            f"{self.root}/_commits/version={v}"
        )
        return v
