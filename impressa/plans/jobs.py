"""Jobs that write: ingest, archive, upsert and ledger runs over a tables folder.

Each job adopts the folder's existing tables (serving table, archive, ledger)
into a fresh warehouse under the session's checkpoint directory, runs, and
returns the resulting table. The input folder is only read.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.operators import records
from impressa.operators.rollup import daily_rollup
from impressa.plans import audits, reports
from impressa.plans.ingest import IngestJob, StopAfterStep, log_files
from impressa.schema import SERVING_COLUMNS
from impressa.session import scratch_path
from impressa.sinks.archive import ArchiveStore, archive_records
from impressa.sinks.files import path_exists
from impressa.sinks.ledger import KEY, KeyedLedger
from impressa.sinks.serving import ServingStore
from impressa.sources.json_values import scan_values
from impressa.sources.landing import list_landing, read_lines
from impressa.sources.tables import LogTables


def ingest_job(spark: SparkSession, root: str, archive: DataFrame | None = None, **kw) -> IngestJob:
    """An ingest job over a tables folder, in a new warehouse seeded from it."""
    t = LogTables(spark, root)
    job = IngestJob(spark, scratch_path(spark, "ingest"), t.landing_files, t.lines_of, **kw)
    job.serving.take_over(t.path("serving_rollup"))
    job.archive.seed(t.archive_rows if archive is None else archive)
    return job


def _serving(job: IngestJob) -> DataFrame:
    job.serving.merge_repeated_keys()
    return job.serving.read()


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    job = ingest_job(spark, root)
    job.run()
    return _serving(job)


def resume_incremental_ingest(spark: SparkSession, root: str, stop_after: str = "serving") -> DataFrame:
    job = ingest_job(spark, root)
    try:
        job.run(stop_after=stop_after)
    except StopAfterStep:
        pass
    job.run()
    job.run()
    return _serving(job)


def replay_ingest(spark: SparkSession, root: str) -> DataFrame:
    job = ingest_job(spark, root)
    first = job.run()
    job.run()
    if first is not None:
        job.replay(first)
    return _serving(job)


def backlog_catch_up(spark: SparkSession, root: str) -> DataFrame:
    job = ingest_job(spark, root)
    job.catch_up()
    return _serving(job)


def reload_lost_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the files that are archived though no batch brought them into the serving table; returns that table.

    They become a batch of their own, whose manifest names them.
    """
    job = ingest_job(spark, root)
    lost = audits.lost_files(LogTables(spark, root)).checkpoint()
    if not lost.isEmpty():
        job.load(lost)
    return _serving(job)


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    job = ingest_job(spark, root)
    job.run()
    counts = job.counts()
    empty = spark.createDataFrame([(0, 0, 0, 0, 0)], counts.schema)
    return counts.unionByName(empty).agg(*[F.sum(c).cast("long").alias(c) for c in counts.columns])


def archive_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Clean every ``*.json.gz`` landing file into a new archive; returns its rows."""
    t = LogTables(spark, root)
    files = log_files(t.landing_files).checkpoint()
    values = scan_values(t.lines_of(files), keep_keys=False)
    rows = archive_records(values, F.substring(F.col("file_name"), F.lit(1), F.length("file_name") - F.lit(8)))
    store = ArchiveStore(spark, scratch_path(spark, "archive"))
    store.write_new(rows, sources=files)
    store.write_new(rows, sources=files)
    return store.read()


def archive_new_files(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pending files next to the existing archive; returns the archive."""
    job = ingest_job(spark, root)
    pending = job.pending().checkpoint()
    values = scan_values(job.lines_for(pending), keep_keys=False)
    rows = archive_records(values, F.substring(F.col("file_name"), F.lit(1), F.length("file_name") - F.lit(8)))
    job.archive.write_new(rows, sources=pending)
    job.archive.write_new(rows, sources=pending)
    return job.archive.read()


def first_load(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Start a new site: load every log file of the folder ``landing`` into a new warehouse; returns the serving table.

    Run again, it loads what has arrived since.
    """
    job = IngestJob(spark, warehouse, list_landing(spark, landing), lambda files: read_lines(files, landing))
    job.serving.create()
    job.run()
    return job.serving.read()


def _store(spark: SparkSession, root: str) -> ServingStore:
    t = LogTables(spark, root)
    store = ServingStore(spark, scratch_path(spark, "serving"))
    store.take_over(t.path("serving_rollup"))
    return store


def create_rollup_table(spark: SparkSession, root: str) -> DataFrame:
    """The serving table of the folder, left as it is; a new, empty one if the folder has none."""
    t = LogTables(spark, root)
    if path_exists(spark, t.path("serving_rollup")):
        return t.serving_rollup.select(*SERVING_COLUMNS)
    store = ServingStore(spark, scratch_path(spark, "serving"))
    store.create()
    return store.read()


def load_rollup(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root)
    batch = reports.transform_to_rollup(LogTables(spark, root)).checkpoint()
    store.apply("load-1", batch)
    store.apply("load-1", batch)
    return store.read()


def upsert_rollup(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root)
    batch = reports.daily_rollup_query(LogTables(spark, root)).checkpoint()
    store.apply("upsert-1", batch)
    return store.read()


def upsert_batches(store: ServingStore, batches: DataFrame, order: list[str]) -> None:
    """Apply rollups tagged with ``batch_id`` in the given order, each id once."""
    for batch_id in order:
        store.apply(batch_id, batches.where(F.col("batch_id") == batch_id).drop("batch_id"))


def renormalize_serving_terms(spark: SparkSession, root: str) -> DataFrame:
    """Repair legacy terms in place, rewriting only the days whose rows change."""
    store = _store(spark, root)
    store.standardize_terms()
    return store.read()


def _store_with_batches(spark: SparkSession, root: str) -> tuple[ServingStore, LogTables]:
    t = LogTables(spark, root)
    store = _store(spark, root)
    store.import_batches(t.rollup_partials, t.batch_commits)
    return store, t


def withdraw_batch(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Take one loaded batch out of the serving table: ``batch_id``, or the one with the greatest id."""
    store, t = _store_with_batches(spark, root)
    if batch_id is None:
        batch_id = t.rollup_partials.join(t.batch_commits, "batch_id", "left_semi").agg(F.max("batch_id")).first()[0]
    store.withdraw(str(batch_id))
    return store.read()


def serving_compaction(spark: SparkSession, root: str, cutoff: str = "2024-08-25 00:00:00 UTC") -> DataFrame:
    """Fold batches whose last commit lies before ``cutoff`` into the base; returns all rows the store then keeps."""
    store, t = _store_with_batches(spark, root)
    commits = t.batch_commits.groupBy("batch_id").agg(F.max("committed_at").alias("last"))
    settled = commits.where(F.col("last") < F.lit(cutoff).cast("timestamp"))
    store.fold([str(r.batch_id) for r in settled.select("batch_id").collect()])
    return store.contents().withColumn("batch_id", F.col("batch_id").cast("long"))


def rebuild_serving_days(spark: SparkSession, root: str, first_day: str = "2024-08-10", last_day: str = "2024-08-16") -> DataFrame:
    """Roll these days up again from all log files and put the result in the place of what the table has for them."""
    t = LogTables(spark, root)
    store = _store(spark, root)
    rollup = daily_rollup(records.impressions(scan_values(t.lines_of(log_files(t.landing_files)), keep_text=False, keep_keys=False, numbered=False)))
    first, last = date.fromisoformat(first_day), date.fromisoformat(last_day)
    store.replace_days([first + timedelta(days=n) for n in range((last - first).days + 1)], rollup)
    return store.read()


def _ledger(spark: SparkSession, root: str) -> tuple[KeyedLedger, LogTables]:
    t = LogTables(spark, root)
    ledger = KeyedLedger(spark, scratch_path(spark, "ledger"))
    ledger.create(t.run_ledger)
    return ledger, t


def append_unique(spark: SparkSession, root: str) -> DataFrame:
    ledger, t = _ledger(spark, root)
    return ledger.append_unique(t.run_requests)


def run_ledger_insert(spark: SparkSession, root: str) -> DataFrame:
    ledger, t = _ledger(spark, root)
    ledger.create()
    statuses = ledger.append_unique(t.run_requests)
    statuses.where("status = 'duplicate'").select("request_id", *KEY).write.parquet(scratch_path(spark, "refused-runs"))
    return ledger.read()
