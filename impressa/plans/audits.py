"""Checks of what the ingest has loaded: against the logs, the archive, the ledger and its own batches.

Each function takes a Spark session and the folder of the pipeline's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.functions.names import is_log_name, log_stem
from impressa.operators.comparison import compare_rollups, side_by_side
from impressa.operators.rollup import with_day
from impressa.plans import reports
from impressa.schema import ROLLUP_COLUMNS, SERVING_COLUMNS
from impressa.session import scratch_path
from impressa.sinks.ledger import KeyedLedger
from impressa.sources.tables import LogTables


def serving_vs_logs(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how the serving table differs from a rollup of the raw logs.

    Keys are equal, different (in depth or count), missing from the serving table, or
    extra in it; impressions are summed on both sides.
    """
    t = LogTables(spark, root)
    compared = compare_rollups(t.serving_rollup, reports.daily_rollup_query(t, reports.log_files_of(t)))
    served, logged = F.col("actual"), F.col("expected")
    both = served.isNotNull() & logged.isNotNull()
    return with_day(compared).groupBy("day").agg(
        F.coalesce(F.sum("actual.count_event"), F.lit(0)).cast("long").alias("serving_impressions"),
        F.coalesce(F.sum("expected.count_event"), F.lit(0)).cast("long").alias("log_impressions"),
        F.count(F.when(both & (served == logged), 1)).alias("equal_keys"),
        F.count(F.when(both & (served != logged), 1)).alias("different_keys"),
        F.count(F.when(served.isNull(), 1)).alias("missing_keys"),
        F.count(F.when(logged.isNull(), 1)).alias("extra_keys"),
    )


def first_commits(t: LogTables) -> DataFrame:
    """When each batch first reached the serving table; later records are replays."""
    return t.batch_commits.groupBy("batch_id").agg(F.min("committed_at").alias("committed_at"))


def serving_changes_since(spark: SparkSession, root: str, since: str = "2024-08-25 00:00:00 UTC") -> DataFrame:
    """Serving rows that batches committed at or after ``since`` have added or changed.

    Whoever copied the table at that time only has to put these rows in by key.
    """
    t = LogTables(spark, root)
    batches = t.rollup_partials.join(first_commits(t), "batch_id").select(*ROLLUP_COLUMNS, "committed_at")
    base = t.serving_rollup.select(*ROLLUP_COLUMNS, F.lit(None).cast("timestamp").alias("committed_at"))
    known_then = F.coalesce(F.col("committed_at") < F.lit(since).cast("timestamp"), F.lit(True))
    versions = side_by_side(base.unionByName(batches), old=known_then, new=F.lit(True))
    changed = versions.where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").otherwise("update")
    return with_day(changed.select("*", "new.*", change.alias("change"))).select(*SERVING_COLUMNS, "change")


def ingest_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """How long the files of each batch waited from their arrival until the serving table had them.

    A file rewritten after the commit has a negative wait. Batches that were never
    committed have no times.
    """
    t = LogTables(spark, root)
    wait = F.unix_micros("committed_at") - F.unix_micros("arrived_at")
    return (
        t.batch_manifests.join(first_commits(t), "batch_id", "left")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.max("committed_at").alias("committed_at"),
            (F.avg(wait) / 1_000_000).alias("avg_lag_seconds"),
            (F.max(wait) / 1_000_000).alias("max_lag_seconds"),
        )
    )


def file_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """For each log file: is it archived, how many batches loaded it, and was it rewritten afterwards?

    A file with more than one load was counted twice; a changed one is outdated in the
    serving table; an archived one without a load is lost.
    """
    t = LogTables(spark, root)
    listed = t.landing_files.select(F.col("name").alias("file_name"), F.col("modified_at").alias("written_at"), F.lit(True).alias("in_folder"))
    loaded = t.batch_manifests.join(first_commits(t), "batch_id", "left").select(
        "file_name", F.col("arrived_at").alias("written_at"), F.lit(False).alias("in_folder"), "batch_id", "committed_at"
    )
    files = (
        listed.unionByName(loaded, allowMissingColumns=True)
        .where(is_log_name(F.col("file_name")))
        .groupBy("file_name")
        .agg(
            F.max("in_folder").alias("in_folder"),
            F.countDistinct(F.when(F.col("committed_at").isNotNull(), F.col("batch_id"))).alias("loads"),
            F.max("committed_at").alias("loaded_at"),
            F.max("written_at").alias("written_at"),
        )
    )
    archived = t.archive_rows.select(F.col("source").alias("stem"), F.lit(True).alias("found")).distinct()
    return files.join(archived, log_stem(F.col("file_name")) == F.col("stem"), "left").select(
        "file_name",
        "in_folder",
        F.coalesce("found", F.lit(False)).alias("archived"),
        "loads",
        "loaded_at",
        "written_at",
        F.coalesce(F.col("written_at") > F.col("loaded_at"), F.lit(False)).alias("changed"),
    )


def lost_files(t: LogTables) -> DataFrame:
    """Landing files that are archived, and so never pending again, though no committed batch lists them."""
    committed = t.batch_manifests.join(t.batch_commits, "batch_id", "left_semi")
    files = t.landing_files.where(is_log_name(F.col("name"))).select("file_id", "name", log_stem(F.col("name")).alias("source"))
    return files.join(t.archive_rows, "source", "left_semi").join(committed, files["name"] == committed["file_name"], "left_anti")


def refused_runs(spark: SparkSession, root: str) -> DataFrame:
    """Record the requested runs in a copy of the ledger; returns the refused requests and what holds their place."""
    t = LogTables(spark, root)
    ledger = KeyedLedger(spark, scratch_path(spark, "ledger"))
    ledger.create(t.run_ledger)
    refused = ledger.refusals(t.run_requests).checkpoint()
    ledger.append_unique(t.run_requests)
    return refused
