"""A keyed ledger of recorded runs: ``(dt, dag_id)`` may appear only once.

Requests are applied in ``request_id`` order. A request whose key is neither
in the ledger nor in an earlier request is inserted; the others are
duplicates. In strict mode any duplicate fails the job before anything is
written. The check is set-based: one aggregate per key finds each key's first
request, and an anti join against the ledger decides which first requests are
new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.session import checkpoint_root
from impressa.sinks.files import path_exists

LEDGER_SCHEMA = "dt date, dag_id string"
KEY = ["dt", "dag_id"]


class DuplicateRunError(RuntimeError):
    pass


class KeyedLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def create(self, rows: DataFrame | None = None) -> bool:
        if self.exists():
            return False
        if rows is None:
            rows = self.spark.createDataFrame([], LEDGER_SCHEMA)
        rows.select(*KEY).distinct().write.mode("errorifexists").parquet(self.path)
        return True

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def classify(self, requests: DataFrame) -> DataFrame:
        """Status of each request: 'inserted' or 'duplicate'."""
        firsts = requests.groupBy(*KEY).agg(F.min("request_id").alias("first_id"))
        new_keys = firsts.join(self.read().select(*KEY).distinct(), KEY, "left_anti")
        winners = new_keys.select(F.col("first_id").alias("request_id"), F.lit(True).alias("won"))
        return requests.join(winners, "request_id", "left").select(
            "request_id",
            "dt",
            "dag_id",
            F.when(F.col("won"), F.lit("inserted")).otherwise(F.lit("duplicate")).alias("status"),
        )

    def refusals(self, requests: DataFrame) -> DataFrame:
        """Requests whose key is taken, with the earlier request that took it: ``recorded_by``, null if the ledger has it already."""
        known = self.read().select(*KEY, F.lit(None).cast("long").alias("request_id"), F.lit(True).alias("held"))
        asked = requests.select(*KEY, F.col("request_id").cast("long"), F.lit(False).alias("held"))
        holders = (
            known.unionByName(asked)
            .groupBy(F.col("dt").alias("key_dt"), F.col("dag_id").alias("key_dag"))
            .agg(F.min("request_id").alias("first_id"), F.max("held").alias("held"))
        )
        same_key = F.col("dt").eqNullSafe(F.col("key_dt")) & F.col("dag_id").eqNullSafe(F.col("key_dag"))
        refused = requests.join(holders, same_key).where(F.col("held") | (F.col("request_id") != F.col("first_id")))
        return refused.select(*requests.columns, F.when(~F.col("held"), F.col("first_id")).alias("recorded_by"))

    def append_unique(self, requests: DataFrame, strict: bool = False) -> DataFrame:
        """Record new keys once; returns each request's status (materialised)."""
        self.create()
        checkpoint_root(self.spark)
        statuses = self.classify(requests).checkpoint()
        if strict and not statuses.where(F.col("status") == "duplicate").isEmpty():
            raise DuplicateRunError("a requested run key is already recorded")
        inserted = statuses.where(F.col("status") == "inserted").select(*KEY)
        if not inserted.isEmpty():
            inserted.write.mode("append").parquet(self.path)
        return statuses
