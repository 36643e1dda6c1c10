"""Structured Streaming ingest: pick up each landing file once as it arrives.

The stream carries landing-listing rows (``file_id``, ``name``, ...), for
example from :func:`landing_stream` over a real landing folder. Every
micro-batch goes through the same repeatable steps as the batch ingest
(:class:`impressa.plans.ingest.IngestJob`): its file list is fixed under the
micro-batch id before any work, its rollup is stored once under that id, the
touched days of the serving table are recomputed, the files are archived and
marked done, and rejects are written. Progress lives in the stream's
checkpoint, so a restarted query resumes after the last committed micro-batch,
and a micro-batch that runs again after a failure changes nothing.

Late events simply update their own day: there is no watermark, because a
watermark would drop late rows, and the merge rule makes arrival order
irrelevant.

Per-day running totals (:meth:`StreamingIngest.day_totals`) come from a small
per-micro-batch aggregate stored under the same id and summed on read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from impressa.functions.logtime import LOCAL_ZONE, local_date
from impressa.operators import records
from impressa.plans.ingest import IngestJob, StopAfterStep, log_files
from impressa.sinks.files import is_written, path_exists, refuse_skipped
from impressa.sources.json_values import DEFAULT_CHUNK_LINES, scan_values

LISTING_SCHEMA = "file_id long, path string, name string, size_bytes long, modified_at timestamp"
DAY_TOTALS_SCHEMA = "day date, impressions long, max_position int, files long"


def landing_stream(spark: SparkSession, folder: str, pattern: str = "*.json.gz", max_files: int = 1000) -> DataFrame:
    """Stream of listing rows for files arriving in a landing folder (contents not read).

    Fails at the start if log files are there that Spark would skip for their names;
    :class:`StreamingIngest` looks again in every micro-batch if it is given the folder.
    """
    from impressa.functions.names import base_name

    refuse_skipped(spark, folder)

    raw = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", max_files)
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        base_name(F.col("path")).alias("name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


class StreamingIngest:
    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        lines_for: Callable[[DataFrame], DataFrame],
        zone: str = LOCAL_ZONE,
        chunk_lines: int = DEFAULT_CHUNK_LINES,
        landing: str | None = None,
    ):
        self.spark = spark
        self.root = warehouse.rstrip("/")
        self.zone = zone
        self.landing = landing
        empty = spark.createDataFrame([], LISTING_SCHEMA)
        self.job = IngestJob(spark, self.root, empty, lines_for, zone=zone, chunk_lines=chunk_lines)
        self.totals_path = f"{self.root}/day_totals"
        self.fail_once: dict[int, str] = {}

    def _batch_id(self, micro_batch: int) -> str:
        return f"stream-{micro_batch:09d}"

    def handle(self, entries: DataFrame, micro_batch: int) -> None:
        """foreachBatch body: fix the batch's files once, then run the repeatable steps.

        Fails if log files have arrived that Spark skips for their names.
        """
        if self.landing:
            refuse_skipped(self.spark, self.landing)
        job = self.job
        batch_id = self._batch_id(micro_batch)
        manifest = f"{job.manifests}/batch_id={batch_id}"
        if not is_written(self.spark, manifest):
            finished = job.archive.sources().unionByName(job.done_sources())
            files = log_files(entries).join(finished, "source", "left_anti").dropDuplicates(["source"])
            files.select("file_id", "name", "source").write.mode("overwrite").parquet(manifest)
        step = self.fail_once.pop(micro_batch, None)
        try:
            job.process(batch_id, stop_after=step)
        except StopAfterStep as stop:
            raise RuntimeError(f"micro-batch {micro_batch} stopped after {stop}") from stop
        self._write_day_totals(batch_id)

    def _write_day_totals(self, batch_id: str) -> None:
        values = self.job.last_values
        if values is None:
            values = scan_values(self.job.lines_for(self.job.manifest(batch_id)), self.job.chunk_lines)
        imp = records.impressions(values)
        per_day = imp.groupBy(local_date(F.col("date"), self.zone).alias("day")).agg(
            F.count(F.lit(1)).alias("impressions"),
            F.max("position").alias("max_position"),
            F.countDistinct("file_name").alias("files"),
        )
        per_day.write.mode("overwrite").parquet(f"{self.totals_path}/batch_id={batch_id}")

    def start(self, entries: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = entries.writeStream.foreachBatch(self.handle).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self, entries: DataFrame, checkpoint: str) -> None:
        """Consume everything available now and stop."""
        query = self.start(entries, checkpoint)
        try:
            query.awaitTermination()
        except Exception as err:
            raise RuntimeError(f"streaming ingest stopped: {err}") from err

    def serving(self) -> DataFrame:
        return self.job.serving.read()

    def day_totals(self) -> DataFrame:
        """Running totals per local day over everything consumed so far."""
        if not path_exists(self.spark, self.totals_path):
            return self.spark.createDataFrame([], DAY_TOTALS_SCHEMA)
        parts = self.spark.read.schema(DAY_TOTALS_SCHEMA).parquet(self.totals_path)
        return parts.groupBy("day").agg(
            F.sum("impressions").cast("long").alias("impressions"),
            F.max("max_position").cast("int").alias("max_position"),
            F.sum("files").cast("long").alias("files"),
        )
