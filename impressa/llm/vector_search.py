"""Nearest vectors by inner product through a permutation index.

Every vector is described by the order of the pivots nearest to it. It is
posted in the inverted files of its first few pivots; a query reads the files
of its own first pivots, ranks what it finds there by the footrule distance
between both orders, and computes inner products for the best of them only.

Equal vectors are searched and posted once, with the smallest of their ids:
no query can need more of them than it asks neighbours. Long files are split,
so that one frequent region of the space doesn't end in one task.

Vectors that are null, of length zero, or that hold null or non-finite
components take no part, nor do rows without an id. Rows with the same id count as one
row; if their vectors differ, the nearer one counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import about, stored


@dataclass(frozen=True)
class PermutationIndex:
    """How far the index is read; more of each finds more of the true neighbours.

    The defaults suit vectors with little structure, whose neighbours are
    hardly nearer than the rest: they find over nine tenths of them.
    """

    pivots: int = 64
    posted: int = 8  # files that a vector is posted in
    probed: int = 16  # files that a query reads
    reranked: float = 0.3  # share of a file for which a query's inner products are computed
    least_reranked: int = 1_000
    file_rows: int = 20_000  # longer files are split

    def ranks(self, vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """The place of every pivot (columns) in the order of each vector (rows), nearest first."""
        order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
        places = np.empty_like(order, dtype=np.int16)
        np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
        return places


def _matrix(embeddings: pd.Series) -> np.ndarray:
    return np.array(embeddings.tolist(), dtype=np.float64)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be searched."""
    known = vectors.select(F.col("vec_id").cast("long"), "embedding")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return known.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, index: PermutationIndex = PermutationIndex()) -> DataFrame:
    """The ``k`` nearest other vectors found for every query, nearest first, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision.
    """
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    few = usable(vectors).distinct().withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
    single = stored(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = stored(usable(queries).groupBy("embedding").agg(F.min("vec_id").alias("asked")), "queries")

    sample = about(single.select("embedding", F.col("ids")[0].alias("first")), index.pivots, "first").orderBy("first").toPandas()
    if not len(sample):
        return asked.selectExpr("asked query_id", "0 rank", "asked vec_id", "0D score").limit(0)
    pivots = _matrix(sample["embedding"])
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    @F.pandas_udf("array<int>")
    def order(embeddings: pd.Series) -> pd.Series:
        return pd.Series([*np.argsort(index.ranks(_matrix(embeddings), pivots), axis=1).astype(np.int32)])

    posts = single.withColumn("pivot", F.explode(F.slice(order("embedding"), 1, index.posted)))
    parts = posts.groupBy("pivot").agg(F.ceil(F.count("*") / index.file_rows).cast("int").alias("parts"))
    parts = F.broadcast(stored(parts, "file-parts"))  # a row for each pivot
    files = posts.join(parts, "pivot").withColumn("part", F.pmod(F.xxhash64(F.col("ids")[0]), F.col("parts")).cast("int"))
    probes = asked.withColumn("pivot", F.explode(F.slice(order("embedding"), 1, index.probed)))
    probes = probes.join(parts, "pivot").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def search(posts: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(posts) and len(probes):
            data, wanted = _matrix(posts["embedding"]), _matrix(probes["embedding"])
            there, own = np.ascontiguousarray(index.ranks(data, pivots).T), index.ranks(wanted, pivots)
            most = max(index.least_reranked, int(index.reranked * len(data)))
            for asked, vector, ranks in zip(probes["asked"], wanted, own):
                footrule = np.abs(there - ranks[:, None]).sum(axis=0, dtype=np.int32)
                best = np.argpartition(footrule, most)[:most] if len(footrule) > most else np.arange(len(footrule))
                scores = (data[best] * vector).sum(axis=1)
                enough = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
                results += [(asked, i, scores[n]) for n in np.flatnonzero(scores >= enough) for i in posts["ids"].iat[best[n]]]
        return pd.DataFrame(results, columns=["asked", "vec_id", "score"])

    found = files.select("pivot", "part", "ids", "embedding").groupBy("pivot", "part").cogroup(
        probes.select("pivot", "part", "asked", "embedding").groupBy("pivot", "part")
    ).applyInPandas(search, "asked long, vec_id long, score double")
    nearest_first = [F.desc("score"), F.asc("vec_id")]
    merged = found.groupBy("asked", "vec_id").agg(F.max("score").alias("score"))
    merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy("asked").orderBy(*nearest_first))).where(F.col("rank") <= k + 1)
    answers = merged.groupBy("asked").agg(F.collect_list(F.struct("rank", "vec_id", "score")).alias("near"))

    # Every query with the answers of its vector, without itself.
    answers = stored(answers.join(asked, "asked").select("embedding", F.sort_array("near").alias("near")), "neighbours")
    own = usable(queries).distinct().join(answers, "embedding").select(F.col("vec_id").alias("query_id"), "near")
    others = own.select("query_id", F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k).alias("near"))
    return others.select("query_id", F.posexplode("near").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"), F.col("found.score").alias("score")
    )
