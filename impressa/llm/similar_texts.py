"""Texts that share most of their word n-grams: an exact Jaccard join that skips by set relations.

A text is the set of its shingles. Equal sets are one class from the start.
Shingles are ordered by how many texts have them, rarest first, and each class
is posted under the first few: two classes that are similar enough must meet in
one of these index lists.

Lists are not compared pair by pair. First, every member is held only against
its list's most typical set. A set similar to it belongs with it, and so takes
over what was found for it. Only sets that are still in different components are
then compared with each other, and only those in blocks of the list that sizes
and positions allow. A parity bitmap of each set bounds the difference of two
sets from below and drops nearly all other pairs before sets are read.

Counts of shingles are kept in a table of fixed size, so an entry may count
several shingles together. That only changes the order, which is the same for
all texts; results are exact but for
collisions of hashes, of 64 bits in the index and 40 between two sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .graph import components

_SKETCH_BITS = 20
_BLOCKS = 16
_TASKS_PER_BRANCH = 64
_BITMAP_BITS = 1024
_SHORT = 5


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct hashes of a text's runs of ``words`` words, sorted; of the whole text if it is shorter.

    Words are what stands between ASCII white space, with A to Z in lower case.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, found)), dtype=np.uint64)
    span = min(words, len(hashes))
    code = np.full(len(hashes) - span + 1, span, dtype=np.uint64)
    for j in range(span):
        code = _mixed(code) + hashes[j : len(hashes) - span + 1 + j]
    return np.unique(_mixed(code))


def count_sketch(rows: DataFrame, hashes: Callable[[pd.DataFrame], Iterator[np.ndarray]]) -> np.ndarray:
    """About how often hashes fall into each of 2**20 entries; ``hashes`` gives those of a batch.

    Tasks send a byte for each entry, on a logarithmic scale. These are added up
    in a tree, so that no task adds more than a branch of them at first.
    """
    size = 1 << _SKETCH_BITS
    shift = np.uint64(64 - _SKETCH_BITS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            waiting, n = [], 0
            for found in hashes(batch):
                waiting.append(found)
                n += len(found)
                if n > 1 << 19:
                    total += np.bincount(np.concatenate(waiting) >> shift, minlength=size)
                    waiting, n = [], 0
            if n:
                total += np.bincount(np.concatenate(waiting) >> shift, minlength=size)
        parts = np.ceil(np.log2(total + 1.0) * 5).astype(np.uint8).reshape(_BLOCKS, -1)
        filled = [(TaskContext.get().partitionId() // _TASKS_PER_BRANCH, block, part.tobytes()) for block, part in enumerate(parts) if part.any()]
        yield pd.DataFrame(filled, columns=["branch", "block", "counts"])

    def add(decode: Callable[[bytes], np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[tuple[int, int], np.ndarray] = {}
            for batch in batches:
                for branch, block, counts in zip(batch["branch"], batch["block"], batch["counts"]):
                    sums[branch, block] = sums.get((branch, block), 0.0) + decode(counts)
            yield pd.DataFrame([(*key, total.tobytes()) for key, total in sums.items()], columns=["branch", "block", "counts"])

        return added

    schema = "branch int, block int, counts binary"
    branches = rows.mapInPandas(count, schema).repartition("branch", "block").mapInPandas(add(lambda c: np.exp2(np.frombuffer(c, np.uint8) / 5) - 1), schema)
    summed = branches.withColumn("branch", F.lit(0)).repartition(_BLOCKS, "block").mapInPandas(add(np.frombuffer), schema)
    total = np.zeros((_BLOCKS, size // _BLOCKS), dtype=np.float32)
    for row in summed.collect():
        total[row.block] = np.frombuffer(row.counts)
    return total.ravel()


def describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``set_id`` (equal for equal sets), ``n``, and what the join needs of each set.

    Of equal sets that a task meets, only the first carries its ``prefix``.
    """
    counts = docs.sparkSession.sparkContext.broadcast(count_sketch(docs.select("text"), lambda batch: (shingles(t, words) for t in batch["text"])))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, posted = counts.value, set()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = []
                part = batch.iloc[at : at + 1000]
                for text in part["text"]:
                    codes = shingles(text, words)
                    own = set_id(codes)
                    common = seen[codes >> np.uint64(64 - _SKETCH_BITS)]
                    first = len(codes) - -(-percent * len(codes) // 100) + 1 if len(codes) else 0
                    prefix = codes[np.lexsort((codes, common))[:first]]
                    parity = np.bincount(codes & np.uint64(_BITMAP_BITS - 1), minlength=_BITMAP_BITS) & 1
                    if own in posted:
                        prefix = prefix[:0]
                    elif len(posted) < 100_000:
                        posted.add(own)
                    found.append((own, len(codes), float(np.log1p(common).mean()) if len(codes) else 0.0, np.packbits(parity.astype(np.uint8)).view(np.int64), prefix.view(np.int64)))
                frame = pd.DataFrame(found, columns=["set_id", "n", "typical", "bitmap", "prefix"])
                frame.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield frame

    sets = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(rows, "doc_id string, set_id long, n long, typical double, bitmap array<long>, prefix array<long>")
    return sets.withColumn("doc_id", F.col("doc_id").cast("long"))


def _short(codes: np.ndarray) -> bytes:
    """The last five bytes of each hash: enough to tell the shingles of two sets apart, in less room."""
    return codes.view(np.uint8).reshape(-1, 8)[:, :_SHORT].tobytes()


def _common(a: bytes, b: bytes) -> int:
    """How many hashes two shortened sets share."""
    wide = []
    for codes in (a, b):
        full = np.zeros((len(codes) // _SHORT, 8), dtype=np.uint8)
        full[:, :_SHORT] = np.frombuffer(codes, dtype=np.uint8).reshape(-1, _SHORT)
        wide.append(full.view(np.uint64).ravel())
    return len(np.intersect1d(*wide, assume_unique=True))


def set_id(codes: np.ndarray) -> int:
    """A 64-bit fingerprint of a set."""
    return xxhash.xxh64_intdigest(codes.tobytes()) - (1 << 63)


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id``.

    Two documents are linked when their shingle sets have at least ``percent``
    percent of their union in common. ``component_id`` is the smallest document
    id that links lead to, the document's own included. Documents without
    words are linked with nothing. A null id never names a component unless
    the document stands alone.
    """
    described = stored(describe(docs, words, percent), "text-sets")
    # Stored, as are other sides of joins, so that Spark may split the many rows that meet one set.
    facts = stored(described.where("n > 0").select("set_id", "n", "bitmap").dropDuplicates(["set_id"]), "set-facts")
    # Classes of about equal size: similar sets lie in the same or in neighbouring ones.
    size_block = F.floor(F.log("n") / F.log(F.lit(100 / percent))).cast("int")
    posts = described.select("set_id", "n", "typical", F.posexplode("prefix").alias("place", "shingle"))
    met = posts.groupBy("shingle").agg(F.max(F.struct("typical", "set_id")).alias("top"), F.count("*").alias("members")).where("members > 1")
    lists = stored(met.select("shingle", F.col("top.set_id").alias("head")), "index-lists")
    posts = stored(posts.drop("typical").join(lists, "shingle"), "shared-posts")

    held = posts.where("set_id != head").select(F.col("set_id").alias("a"), F.col("head").alias("b")).distinct()
    links = _verified(docs, described, _closest(_possible(held, facts, percent)), words, percent)
    found = components(links)

    # What is left: members of one list that no link has joined so far.
    rest = posts.join(found.withColumnRenamed("id", "set_id"), "set_id", "left")
    rest = rest.select("shingle", "set_id", "n", "place", F.coalesce("component", "set_id").alias("component"), size_block.alias("block"))
    apart = rest.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rest = stored(rest.join(stored(apart.select("shingle"), "open-lists"), "shingle", "left_semi"), "open-posts")
    a = rest.select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("set_id", "n", "place", "component")), F.explode(F.array("block", F.col("block") + 1)).alias("block"))
    b = rest.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("set_id", "n", "place", "component")), "block")
    overlap = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    possible = (
        (F.col("component_a") != F.col("component_b"))
        & ((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("set_id_a") < F.col("set_id_b"))))
        & (F.col("n_a") * 100 >= F.col("n_b") * percent)
        & (overlap * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
    )
    same_list = a.join(b, [a["shingle"] == b["shingle"], a["block"] == b["block"], possible])
    left = same_list.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()
    more = _verified(docs, described, _possible(left, facts, percent), words, percent)
    found = components(links.union(more))

    grouped = described.select("doc_id", "set_id", "n").join(found.withColumnRenamed("id", "set_id"), "set_id", "left")
    grouped = grouped.select("doc_id", "set_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component", "set_id")).alias("component"))
    smallest = stored(grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "smallest-ids")
    return grouped.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "set_id")


def _possible(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Those pairs of set ids (``a``, ``b``) that sizes and bitmaps allow, with the ``differing`` bits."""
    a, b = (facts.select(F.col("set_id").alias(s), F.col("n").alias(f"n_{s}"), F.col("bitmap").alias(f"bitmap_{s}")) for s in "ab")
    bits = F.aggregate(F.zip_with("bitmap_a", "bitmap_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
    total = F.col("n_a") + F.col("n_b")
    compared = pairs.join(a, "a").join(b, "b").select("a", "b", bits.alias("differing"), total.alias("total"))
    return compared.where((F.col("total") - F.col("differing")) * (100 + percent) >= F.col("total") * percent * 2).select("a", "b", "differing")


def _closest(pairs: DataFrame) -> DataFrame:
    """For each ``a`` the ``b`` with the fewest differing bits; other pairs are met again if this one doesn't join them."""
    best = pairs.groupBy("a").agg(F.min(F.struct("differing", "b")).alias("best"))
    return best.select("a", F.col("best.b").alias("b"))


def _verified(docs: DataFrame, described: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs of set ids (``a``, ``b``) whose sets are similar enough."""
    near = stored(pairs.select("a", "b"), "near-pairs")

    # The sets of these pairs, made again from the texts; the sketch only spares most other texts the work.
    needed = stored(near.select(F.col("a").alias("set_id")).union(near.select("b")).distinct(), "needed")
    owners = described.select("doc_id", "set_id").join(needed, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    ids = lambda batch: batch["id_hash"].to_numpy().view(np.uint64)
    wanted = docs.sparkSession.sparkContext.broadcast(count_sketch(owners.select(id_hash), lambda batch: iter([ids(batch)])) > 0)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = batch["text"][wanted.value[ids(batch) >> np.uint64(64 - _SKETCH_BITS)]].tolist()
            for at in range(0, len(chosen), 500):
                found = [shingles(t, words) for t in chosen[at : at + 500]]
                yield pd.DataFrame({"set_id": [set_id(c) for c in found], "codes": [_short(c) for c in found]})

    codes = docs.select(F.col("doc_id").cast("long"), "text").select(id_hash, "text").mapInPandas(read, "set_id long, codes binary")
    codes = stored(codes.join(needed, "set_id", "left_semi").dropDuplicates(["set_id"]), "set-codes")

    @F.pandas_udf("long")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_common(x, y) for x, y in zip(a, b)], dtype="int64")

    full = near.join(codes.select(F.col("set_id").alias("a"), F.col("codes").alias("codes_a")), "a").join(codes.select(F.col("set_id").alias("b"), F.col("codes").alias("codes_b")), "b")
    sizes = full.select("a", "b", common("codes_a", "codes_b").alias("common"), ((F.length("codes_a") + F.length("codes_b")) / _SHORT).cast("long").alias("total"))
    return stored(sizes.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b"), "similar-pairs")
