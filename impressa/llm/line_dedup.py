"""Lines that many documents repeat, dropped everywhere but in the last document that has them.

Menus, licence texts and notices come back line by line in document after document.
What is known of each line is kept in runs: tables of (line hash, number of documents,
largest document id), each stored in buckets of the hash and sorted by it. Every batch
of documents adds one run. It leaves out the lines that the runs already know well
enough, which a merge anti-join finds without moving a run. When a level holds four
runs, they are merged into one of the next level, so a line is rewritten only a few
times however many batches come.

All work is done by Spark's own functions. A line that very many documents have is
counted within each task first, and the few lines that make up a large share of all are
broadcast to the documents, so no task receives all copies of a line.
"""

from __future__ import annotations

import math
import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .common import stored

WHITE = " \t\n\x0b\x0c\r"
_HASH = ["line_hash", "line_hash2"]
_RUNS_PER_LEVEL = 4
_BUCKET_LINES = 4_000_000
_FREQUENT_SHARE = 2_000


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A to Z in lower case; what two lines must share to be the same."""
    bare = F.btrim(line, F.lit(WHITE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def hashed_lines(docs: DataFrame, shortest: int = 20) -> DataFrame:
    """``doc_id``, ``text_hash``, ``place`` in the text and 128 bits of hash for each line whose key has ``shortest`` code points."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = lines.where(F.char_length("line") >= shortest).withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= shortest)
    return keys.select("doc_id", "text_hash", "place", F.xxhash64("line").alias(_HASH[0]), F.xxhash64(F.lit(1), "line").alias(_HASH[1]))


class LineRuns:
    """Levelled sorted runs of line hashes.

    Documents of one id must come in one batch. Batches may come in any order;
    those with the largest ids first leave the least to store.
    """

    def __init__(self, spark: SparkSession, least: int, lines: int):
        """``least`` documents make a line a repeated one; ``lines`` expected in all set the number of buckets."""
        self.spark = spark
        self.least = least
        self.buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(lines / _BUCKET_LINES))
        self.levels: list[list[str]] = []
        self.paths: dict[str, str] = {}

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``hashed_lines`` as a run of its own."""
        by_document = lines.groupBy(*_HASH, "doc_id").agg(F.lit(1).alias("one"))
        new = by_document.groupBy(*_HASH).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id"))
        for run in [run for level in self.levels for run in level]:
            known = self.spark.table(run).where(F.col("documents") >= self.least)
            settled = [new[c] == known[c] for c in _HASH] + [F.coalesce(known["last_id"] >= new["last_id"], new["last_id"].isNull())]
            new = new.join(known.hint("merge"), settled, "left_anti")
        self._store(new, 0)

    def _store(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        path = self.paths[name] = scratch_path(self.spark, "line-run")
        ordered = lines.repartition(self.buckets, *_HASH)
        ordered.write.bucketBy(self.buckets, *_HASH).sortBy(*_HASH).option("path", path).saveAsTable(name)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == _RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(full), level + 1)
            self._forget(full)

    def _merged(self, runs: list[str]) -> DataFrame:
        # Read as plain files: Spark 4.1 takes a union of bucketed tables for one table with their buckets and adds up each alone.
        together = self.spark.read.schema(self.spark.table(runs[0]).schema).parquet(*(self.paths[run] for run in runs))
        return together.groupBy(*_HASH).agg(F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"))

    def _forget(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")

    def close(self) -> DataFrame:
        """All repeated lines, from all runs; the runs can't be used any more."""
        runs = [run for level in self.levels for run in level]
        repeated = stored(self._merged(runs).where(F.col("documents") >= self.least), "repeated-lines")
        self._forget(runs)
        self.levels = []
        return repeated


def drop_repeated(docs: DataFrame, least: int = 3, shortest: int = 20, batches: int = 6) -> DataFrame:
    """The documents with ``text`` freed of repeated lines, and ``n_lines`` and ``n_dropped``.

    Lines count as the same by ``line_key``. Those with at least ``shortest``
    code points that ``least`` documents have stay only in the document with the
    largest id. A null or empty text is one empty line. Rows of the same id count
    as one document, and so do all rows without an id, which ranks lowest.
    Columns other than ``doc_id`` and ``text`` are left out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    limits = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = reduce(lambda total, limit: total + F.coalesce(F.col("doc_id") <= limit, F.lit(True)).cast("int"), limits, F.lit(0))
    lines = stored(hashed_lines(docs, shortest).withColumn("batch", batch), "line-hashes", "batch")
    total = lines.count()
    runs = LineRuns(docs.sparkSession, least, total)
    for number in range(len(limits) + 1):
        runs.add(lines.where(F.col("batch") == number))
    repeated = runs.close()

    # At most _FREQUENT_SHARE lines can each be in more than that fraction of all rows.
    frequent = F.col("documents") > total // _FREQUENT_SHARE
    copies = lines.select("doc_id", "text_hash", "place", *_HASH)
    earlier = F.coalesce(F.col("doc_id") < F.col("last_id"), F.col("doc_id").isNull() & F.col("last_id").isNotNull())
    gone = copies.join(F.broadcast(repeated.where(frequent)), _HASH).union(copies.join(repeated.where(~frequent), _HASH)).where(earlier)
    gone = gone.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.collect_list("place")).alias("gone"))
    gone = gone.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"), "gone")

    text_hash = F.xxhash64("text")
    found = docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (text_hash == gone["gone_hash"]), "left")
    # Binding the lines to a name first splits each text only once.
    kept = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda place: F.get(lines, place)), "\n"),
    )
    n_lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return found.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept[0]).alias("text"),
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"),
    )
