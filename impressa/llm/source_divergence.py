"""How far the sources of a language are apart in the words they use.

Each (language, source) group gives every frequent term of its language a smoothed
probability, in billionths. Two groups differ by the sum of the absolute differences
over all terms.

A probability depends only on how often the group has the term, so terms of equal count
are kept together: for each group and count, a bitmap tells which terms have it. ANDing
the bitmaps of two groups and counting bits gives the number of terms for each pair of
counts, which is multiplied by the difference of their probabilities. Terms that a group
lacks are the complement of its bitmaps. Terms are numbered by frequency and cut into
blocks, so that blocks of rare terms, the great majority, have few counts; sources are
dealt to parts, and each task compares two parts in one block.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

_SCALE = 1_000_000_000
_SMOOTHING = 5
_BLOCK_TERMS = 64
_SECTION_BLOCKS = 16
_PART_SOURCES = 64
_FLUSH_TERMS = 200_000
_FLUSH_BYTES = 32 << 20
_GROUP = ["lang", "source"]

# Bytes of terms: letters, with A to Z in lower case, and everything outside ASCII. All others part them.
_TO_TERMS = bytes(
    ord(chr(b).lower()) if chr(b) in string.ascii_letters else b if b > 127 else 32
    for b in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_TERMS).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and its ``documents``; null columns count as ''."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        size = 0

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source), (occurrences, documents) in found.items():
                names = [term.decode("utf-8", "surrogatepass") for term in occurrences]
                if names:
                    yield pd.DataFrame({"lang": lang, "source": source, "term": names, "n": [*occurrences.values()], "documents": [documents[t] for t in occurrences]})
            found.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = terms_of(text)
                occurrences, documents = found[lang, source]
                occurrences.update(terms)
                documents.update(set(terms))
                size += len(text)
                if size > _FLUSH_BYTES and (size > 8 * _FLUSH_BYTES or sum(len(o) for o, _ in found.values()) > _FLUSH_TERMS):
                    yield from rows()
                    size = 0
        yield from rows()

    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*_GROUP, "text")))
    parts = filled.mapInPandas(count, "lang string, source string, term string, n long, documents long")
    return parts.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed probability of a term that occurs ``n`` times, in billionths; exact."""
    return F.call_function("div", (n + _SMOOTHING).cast("decimal(28,0)") * F.lit(_SCALE).cast("decimal(10,0)"), (total + terms * _SMOOTHING).cast("decimal(28,0)")) + 1


def _side(rows: pd.DataFrame, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares and bitmaps of one block, and where each source's start; terms a source lacks are those left of the full bitmap."""
    rows = rows.sort_values(["source", "lacking"])
    bits = rows["bits"].to_numpy().view(np.uint64).copy()
    lacking = rows["lacking"].to_numpy()
    starts = np.searchsorted(rows["source"].to_numpy(dtype=object), sources)
    bits[lacking] &= ~np.bitwise_or.reduceat(np.where(lacking, np.uint64(0), bits), starts)
    return rows["p"].to_numpy(), bits, starts


def pair_sums(levels: pd.DataFrame, low: int, high: int) -> pd.DataFrame:
    """``source``, ``item`` and ``value``: the summed differences between the sources of the parts ``low`` and ``high``.

    ``levels`` has a row for each ``block``, ``source`` and share ``p``, with the
    ``bits`` of the block's terms that have this share there. One row more for each
    source, ``lacking``, has the share of terms it lacks and the bits of all terms.
    """
    parts = [levels[levels["part"] == part] for part in ((low,) if low == high else (low, high))]
    names = [np.unique(part["source"].to_numpy(dtype=object)) for part in parts]
    sums = np.zeros((len(names[0]), len(names[-1])), dtype=np.int64)
    blocks = [dict(list(part.groupby("block"))) for part in parts]
    for block in blocks[0]:
        sides = [_side(by_block[block], sources) for by_block, sources in zip(blocks, names)]
        (p, maps, starts), (other_p, other_maps, other_starts) = sides[0], sides[-1]
        for i, (at, end) in enumerate(zip(starts, [*starts[1:], len(p)])):
            terms = np.bitwise_count(maps[at:end, None] & other_maps[None, :]).astype(np.int64)
            sums[i] += np.add.reduceat((terms * np.abs(p[at:end, None] - other_p[None, :])).sum(axis=0), other_starts)
    a, b = np.nonzero(names[0][:, None] != names[-1][None, :])
    found = pd.DataFrame({"source": names[0][a], "item": names[-1][b], "value": sums[a, b]})
    if low == high:
        return found
    return pd.concat([found, found.rename(columns={"source": "item", "item": "source"})])


def audit(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """Each source's distance to the others of its language, and the terms it overuses.

    Terms are runs of ASCII letters and characters outside ASCII; those in at least
    ``least`` documents of a language count. Rows of ``part`` 'pair' have another source
    as ``item`` and the distance as ``value``; rows of ``part`` 'term' have one of the
    ``top`` terms that the source gives more than the whole language does, and by how
    much. Null languages, sources and texts count as ''; each row is a document.
    """
    counts = stored(count_terms(docs), "term-counts")
    frequent = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("everywhere")).where(F.col("documents") >= least)
    ordered = stored(frequent.drop("documents"), "frequent-terms").repartitionByRange("lang", "everywhere", "term").sortWithinPartitions("lang", "everywhere", "term")
    number = F.monotonically_increasing_id()
    numbered = ordered.select("*", F.floor(number / _BLOCK_TERMS).alias("block"), (number % _BLOCK_TERMS).cast("int").alias("bit"))
    terms = stored(numbered, "numbered-terms")
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"))

    uses = stored(counts.drop("documents").join(terms, ["lang", "term"]), "term-uses")
    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in _GROUP)).distinct()
    groups = groups.join(uses.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left").join(languages, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total"]), "term-groups")
    shared = uses.join(groups, _GROUP).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))

    over = (F.col("p") - share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))).alias("value")
    overused = _ranked(shared.select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), over).where("value > 0")).where(F.col("rank") <= top)
    return _ranked(_distances(groups, shared, terms)).unionByName(overused)


def _distances(groups: DataFrame, shared: DataFrame, terms: DataFrame) -> DataFrame:
    """The rows of part 'pair', without ranks."""
    bits = F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    parts = max(1, -(-most // _PART_SOURCES))
    part = F.pmod(F.xxhash64("source"), F.lit(parts)).cast("int").alias("part")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    levels = shared.groupBy(*_GROUP, "block", "p").agg(bits).withColumn("part", part).withColumn("lacking", F.lit(False))
    blocks = terms.groupBy("lang", "block").agg(bits).withColumn("part", every_part)
    none = groups.where("terms > 0").select(*_GROUP, part, share(F.lit(0), F.col("total"), F.col("terms")).alias("p"), F.lit(True).alias("lacking"))
    levels = levels.unionByName(none.join(blocks, ["lang", "part"]))
    compared = levels.withColumn("other", every_part).select(
        "*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), F.floor(F.col("block") / _SECTION_BLOCKS).alias("section")
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = pair_sums(rows, key[2], key[3])
        found.insert(0, "lang", key[0])
        return found

    sums = compared.groupBy("lang", "section", "low", "high").applyInPandas(compare, "lang string, source string, item string, value long")
    # Languages without a frequent term have pairs, too, at distance 0.
    wordless = groups.where("terms = 0")
    others = wordless.select("lang", F.col("source").alias("item"))
    apart = wordless.join(others, "lang").where("source != item").select(*_GROUP, "item", F.lit(0).cast("long").alias("value"))
    summed = sums.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value")).union(apart)
    return summed.select(*_GROUP, F.lit("pair").alias("part"), "item", "value")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))
