"""Incremental ingest: landing files to archive, rejects and serving table.

One run discovers the pending landing files (``*.json.gz`` whose stem is not
archived or marked done), fixes them as a batch, splits their JSON values,
rolls impressions up by day and six dimensions, merges the rollup into the
serving table, archives the files, records rejects and marks the files done.

Steps, each repeatable, in order:

1. ``fixed``: the batch id and its file list are written as a manifest;
2. ``partial``: the batch rollup is stored under the batch id;
3. ``serving``: the touched days of the serving table are recomputed and switched at once;
4. ``archive``: files not yet archived are written, one partition each;
5. ``done``: the files are recorded as done and the batch is finished.

A run first finishes any batch whose manifest has no ``done`` record, so a job
stopped after any step resumes where it stopped and no file is lost or counted
twice. A batch id already committed to the serving table is skipped.

A backlog is read and archived as one batch, too, but its slots enter the serving
table one by one, in time order, each under an id and with a commit of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.functions.logtime import LOCAL_ZONE
from impressa.functions.names import log_stem, slot_text
from impressa.operators import records
from impressa.operators.rollup import daily_rollup
from impressa.session import checkpoint_root
from impressa.sinks.archive import ArchiveStore, archive_records
from impressa.sinks.files import finished_writes, path_exists
from impressa.sinks.serving import ServingStore
from impressa.sources.json_values import DEFAULT_CHUNK_LINES, scan_values

STEPS = ("fixed", "partial", "serving", "archive", "done")

MANIFEST_SCHEMA = "file_id long, name string, source string, slot string"
COUNTS_SCHEMA = "files long, values_read long, rejects long, impressions long, rollup_rows long"


def slot_or_last(name: F.Column) -> F.Column:
    """The slot token in a file's name, or a text that sorts behind all tokens."""
    return F.coalesce(slot_text(name), F.lit("without slot"))


class StopAfterStep(RuntimeError):
    """Raised on request after a step, to exercise resuming."""


def log_files(landing_files: DataFrame) -> DataFrame:
    """Landing entries named ``*.json.gz`` (a leading '_' is allowed)."""
    return landing_files.where(F.col("name").endswith(".json.gz")).select(
        "file_id", "name", log_stem(F.col("name")).alias("source")
    )


def batch_counts(files: int, values: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row describing what a batch read and loaded (one pass over the values)."""
    rejected = (F.col("kind") != "object") | (F.col("lt.status") == "bad")
    totals = records.with_time(values).agg(F.count(F.lit(1)).alias("read"), F.count(F.when(rejected, 1)).alias("rejects")).first()
    read, rejects = int(totals["read"]), int(totals["rejects"])
    rows = rollup.count()
    return values.sparkSession.createDataFrame([(files, read, rejects, read - rejects, rows)], COUNTS_SCHEMA)


class IngestJob:
    """Incremental ingest over a warehouse folder.

    ``landing_files`` lists the landing folder; ``lines_for(files)`` returns the
    text lines (``file_name``, ``line_no``, ``body``) of the files named in
    ``files.name``.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        landing_files: DataFrame,
        lines_for: Callable[[DataFrame], DataFrame],
        zone: str = LOCAL_ZONE,
        chunk_lines: int = DEFAULT_CHUNK_LINES,
    ):
        self.spark = spark
        self.root = warehouse.rstrip("/")
        self.landing_files = landing_files
        self.lines_for = lines_for
        self.zone = zone
        self.chunk_lines = chunk_lines
        self.serving = ServingStore(spark, f"{self.root}/serving_table", zone)
        self.archive = ArchiveStore(spark, f"{self.root}/archive")
        self.manifests = f"{self.root}/manifests"
        self.done_path = f"{self.root}/done"
        self.rejects_path = f"{self.root}/rejects"
        self.counts_path = f"{self.root}/batch_counts"
        self.last_values: DataFrame | None = None
        checkpoint_root(spark)

    # ----------------------------------------------------------- state

    def done_sources(self) -> DataFrame:
        if not path_exists(self.spark, self.done_path):
            return self.spark.createDataFrame([], "source string")
        return self.spark.read.parquet(self.done_path).select("source")

    def pending(self) -> DataFrame:
        finished = self.archive.sources().unionByName(self.done_sources())
        return log_files(self.landing_files).join(finished, "source", "left_anti")

    def _finished(self, folder: str) -> list[str]:
        """Batches whose rows under ``folder`` were written to the end."""
        return finished_writes(self.spark, folder, "batch_id")

    def batch_ids(self) -> list[str]:
        return self._finished(self.manifests)

    def unfinished(self) -> list[str]:
        done = set(self._finished(self.done_path))
        return [b for b in self.batch_ids() if b not in done]

    def manifest(self, batch_id: str) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.manifests}/batch_id={batch_id}")

    def next_batch_id(self) -> str:
        ids = [int(b) for b in self.batch_ids() if b.isdigit()]
        return f"{(max(ids) + 1) if ids else 1:09d}"

    # ------------------------------------------------------------- run

    def run(self, files: DataFrame | None = None, stop_after: str | None = None) -> str | None:
        """Finish unfinished batches, then process pending files as a new batch.

        ``files`` optionally narrows the new batch to some pending files (by
        ``file_id``). Returns the new batch id, or None when nothing is pending.
        """
        for batch_id in self.unfinished():
            self.process(batch_id, stop_after=stop_after)
        todo = self.pending()
        if files is not None:
            todo = todo.join(files.select("file_id"), "file_id", "left_semi")
        todo = todo.checkpoint()
        if todo.isEmpty():
            return None
        return self.load(todo, stop_after)

    def load(self, files: DataFrame, stop_after: str | None = None, by_slot: bool = False) -> str:
        """Process files (``file_id``, ``name``, ``source``) as a new batch, pending or not; returns its id.

        Sources that are archived already keep their archive as it is. ``by_slot``
        commits the files of each slot to the serving table on their own.
        """
        slot = slot_or_last(F.col("name")) if by_slot else F.lit(None).cast("string")
        batch_id = self.next_batch_id()
        files.select("file_id", "name", "source", slot.alias("slot")).write.mode("overwrite").parquet(f"{self.manifests}/batch_id={batch_id}")
        self._stop("fixed", stop_after)
        self.process(batch_id, stop_after=stop_after)
        return batch_id

    def _stop(self, step: str, stop_after: str | None) -> None:
        if stop_after == step:
            raise StopAfterStep(step)

    def process(self, batch_id: str, stop_after: str | None = None) -> None:
        files = self.manifest(batch_id)
        listed = files.agg(F.count(F.lit(1)).alias("files"), F.collect_set("slot").alias("slots")).first()
        slots = sorted(listed["slots"])
        values = scan_values(self.lines_for(files), self.chunk_lines, keep_keys=False)
        self.last_values = values
        impressions = records.impressions(values)
        if slots:
            slot_batch = F.concat(F.lit(f"{batch_id}-"), slot_or_last(F.col("file_name")))
            rollup = daily_rollup(impressions.withColumn("batch_id", slot_batch), apart=("batch_id",)).persist()
        else:
            rollup = daily_rollup(impressions).persist()
        counts = batch_counts(listed["files"], values, rollup)
        totals = counts.first()
        has_rows = totals["impressions"] > 0

        # 2 and 3: the rollup, stored and then made part of the serving table in one step.
        partial_stored = lambda: self._stop("partial", stop_after)
        if has_rows and slots:
            self.serving.apply_each(rollup, [f"{batch_id}-{slot}" for slot in slots], partial_stored)
        elif not has_rows or not self.serving.apply(batch_id, rollup, partial_stored):
            self._stop("partial", stop_after)
        self._stop("serving", stop_after)

        if totals["rejects"] > 0:
            records.rejects(values).write.mode("overwrite").parquet(f"{self.rejects_path}/batch_id={batch_id}")
        counts.write.mode("overwrite").parquet(f"{self.counts_path}/batch_id={batch_id}")

        # 4: archive each file of the batch that is not archived yet.
        source = F.substring(F.col("file_name"), F.lit(1), F.length("file_name") - F.lit(8))
        archived = archive_records(values, source)
        self.archive.write_new(archived, sources=files, batch=batch_id)
        self._stop("archive", stop_after)

        # 5: mark the files done; this also finishes the batch.
        files.select("source").write.mode("overwrite").parquet(f"{self.done_path}/batch_id={batch_id}")
        rollup.unpersist()
        self._stop("done", stop_after)

    def replay(self, batch_id: str) -> None:
        """Submit an earlier batch again; a finished batch that counts in the serving table changes nothing and isn't read."""
        if batch_id in self._finished(self.done_path) and self.serving.is_loaded(batch_id):
            return
        self.process(batch_id)

    def catch_up(self) -> list[str]:
        """Process the backlog slot by slot in time order until nothing is pending; returns the batches' ids.

        A slot is the first 'yyyyMMdd_HHmm' token in a name; files without one
        come last, together. Each slot is committed before the next.
        """
        for batch_id in self.unfinished():
            self.process(batch_id)
        ran = []
        while not (todo := self.pending().checkpoint()).isEmpty():
            ran.append(self.load(todo, by_slot=True))
        return ran

    def counts(self) -> DataFrame:
        if not path_exists(self.spark, self.counts_path):
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        cols = [c.split()[0] for c in COUNTS_SCHEMA.split(", ")]
        return self.spark.read.parquet(self.counts_path).select(*cols)

    def rejects(self) -> DataFrame:
        schema = "source string, file_name string, seq long, raw string, reason string"
        if not path_exists(self.spark, self.rejects_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.rejects_path).select("source", "file_name", "seq", "raw", "reason")
