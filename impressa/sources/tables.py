"""Access to the pipeline's tables stored as Parquet files in one folder.

A folder holds ``landing_files`` (listing of the landing folder), ``log_lines``
(decompressed text of the landing files, one row per line), ``archive_rows``
(the Parquet archive), ``serving_rollup`` (the serving table), ``batch_manifests``,
``rollup_partials`` and ``batch_commits`` (files and rollups of earlier batches and when
they were loaded),
``run_ledger`` and ``run_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.session import scratch_path


class LogTables:
    """Lazy readers for the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def log_lines(self) -> DataFrame:
        return self.table("log_lines")

    @property
    def archive_rows(self) -> DataFrame:
        return self.table("archive_rows")

    @property
    def serving_rollup(self) -> DataFrame:
        return self.table("serving_rollup")

    @property
    def rollup_partials(self) -> DataFrame:
        return self.table("rollup_partials")

    @property
    def batch_commits(self) -> DataFrame:
        return self.table("batch_commits")

    @property
    def batch_manifests(self) -> DataFrame:
        return self.table("batch_manifests")

    @property
    def run_ledger(self) -> DataFrame:
        return self.table("run_ledger")

    @property
    def run_requests(self) -> DataFrame:
        return self.table("run_requests")

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Log lines of the files named in ``files.name``.

        The set of names is stored first. Spark broadcasts it if its size allows,
        so that lines are filtered where they are read.
        """
        names = files.select(F.col("name").alias("file_name")).distinct()
        return self.log_lines.join(small_side(names), "file_name", "left_semi")


def small_side(df: DataFrame) -> DataFrame:
    """``df`` stored and read back, so that Spark knows its size in bytes and chooses the join by it."""
    return stored(df, "join-side")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: later steps read only the columns they use."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
