"""Fill-in-the-middle samples: texts whose middle is moved behind what surrounds it.

A text is cut into units, runs of ASCII letters or single other characters, and
two cuts between units part it into prefix, middle and suffix. A marker stands
before each part: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle (``psm``) or
``<S>`` suffix ``<P>`` prefix ``<M>`` middle (``spm``). Texts that are empty or
hold a marker stay ``plain``, as does a fixed share of the others.

The rearranging is a secondary sort. Each text leaves its task as pieces of whole
units, keyed by document and place in the output; Spark brings a document's pieces
together in that order, and they stream into a digest one by one. The markers
found in that stream then tell where each piece stood before, and a second sort
within the same partitions restores the text and digests it, too. No text is moved
twice, and a long one never has to fit in memory as one piece after the first step.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

MARKERS = ("<P>", "<M>", "<S>")  # in the order of the parts in the text
_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_PIECE_UNITS = 20_000
_END = 9

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string, output string"


@dataclass(frozen=True)
class Rule:
    """How texts are dealt to forms; ``seed`` starts the text whose hash decides for a document."""

    seed: str = "1"
    moved_percent: int = 90
    suffix_first_percent: int = 20

    def draws(self, doc_id: int | None) -> list[int]:
        """Four numbers below 2**32 that depend on the seed and the id alone."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]


def unit_starts(text: str) -> np.ndarray:
    """Where each unit of a text starts, in code points."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    inside = np.zeros(len(codes), dtype=bool)
    inside[1:] = letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def arrange(doc_id: int | None, text: str, rule: Rule) -> tuple[tuple, list[str]]:
    """``(n, form, prefix_chars, middle_chars)`` and the output's pieces in order; each part's first one starts with its marker."""
    starts = unit_starts(text)
    n = len(starts)
    first, second, moved, order = rule.draws(doc_id)

    def pieces(low: int, high: int) -> list[str]:
        at = [*starts[low:high:_PIECE_UNITS].tolist(), int(starts[high]) if high < n else len(text)]
        return [text[a:b] for a, b in zip(at, at[1:])]

    if not text or moved % 100 >= rule.moved_percent or any(marker in text for marker in MARKERS):
        return (n, "plain", None, None), pieces(0, n) or [""]
    low, high = sorted((first % (n + 1), second % (n + 1)))
    form = "spm" if order % 100 < rule.suffix_first_percent else "psm"
    parts = [pieces(0, low), pieces(low, high), pieces(high, n)]
    chars = [sum(map(len, part)) for part in parts]
    output = []
    for part in _ORDERS[form]:
        head, *rest = parts[part] or [""]
        output += [MARKERS[part] + head, *rest]
    return (n, form, chars[0], chars[1]), output


def _document(key: tuple[bytes, tuple[int, int]]) -> int:
    return int.from_bytes(key[0][:6], "big")


def _restorable(form: str, pieces: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Each output piece without its marker, and the part of the text it belongs to."""
    part = 0
    for piece in pieces:
        if form != "plain" and piece[:3] in MARKERS:
            part, piece = MARKERS.index(piece[:3]), piece[3:]
        yield part, piece


def transform(docs: DataFrame, rule: Rule = Rule(), texts: bool = True, partition_bytes: int = 64 << 20) -> DataFrame:
    """One row per document: its form, its output text, and digests of the output and of the text restored from it.

    ``n`` counts units; ``prefix_chars`` and ``middle_chars`` are null for plain
    texts. ``output`` is null unless ``texts`` is set. A null text counts as
    empty, and a null id draws as an empty one. Repeated rows give repeated
    results; other columns than ``doc_id`` and ``text`` are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    partitions = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / partition_bytes))

    def cut(documents: Iterator) -> Iterator:
        # Equal rows of one task share a key and are counted; those of other tasks have keys of their own.
        task = TaskContext.get().partitionId()
        for doc_id, text in documents:
            key = hashlib.blake2b(f"{task}:{doc_id}:{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
            facts, pieces = arrange(doc_id, text, rule)
            for place, piece in enumerate(pieces):
                yield (key, (0, place)), (piece, None if place else (doc_id, *facts))

    def assemble(pieces: Iterator) -> Iterator:
        for key, document in groupby(pieces, lambda row: row[0][0]):
            digest, output, copies, facts = hashlib.sha256(), [], 0, None

            def in_order() -> Iterator[str]:
                nonlocal copies
                last = -1
                for (_, (_, place)), (piece, _) in document:
                    copies += place == 0
                    if place != last:
                        last = place
                        digest.update(piece.encode("utf-8", "surrogatepass"))
                        if texts:
                            output.append(piece)
                        yield piece

            first = next(document)
            facts = first[1][1]
            document = _put_back(first, document)
            for place, (part, piece) in enumerate(_restorable(facts[2], in_order())):
                yield (key, (part, place)), piece
            yield (key, (_END, 0)), (copies, *facts, digest.hexdigest(), "".join(output) if texts else None)

    def restore(pieces: Iterator) -> Iterator:
        digest = hashlib.sha256()
        for (_, (part, _)), found in pieces:
            if part != _END:
                digest.update(found.encode("utf-8", "surrogatepass"))
                continue
            copies, *facts, output = found
            for _ in range(copies):
                yield (*facts, digest.hexdigest(), output)
            digest = hashlib.sha256()

    outputs = rows.rdd.mapPartitions(cut).repartitionAndSortWithinPartitions(partitions, _document)
    # The keys keep their partitions, so this second sort moves nothing between tasks.
    texts_again = outputs.mapPartitions(assemble, preservesPartitioning=True).repartitionAndSortWithinPartitions(partitions, _document)
    return docs.sparkSession.createDataFrame(texts_again.mapPartitions(restore), SCHEMA, verifySchema=False)


def _put_back(first, rest: Iterator) -> Iterator:
    yield first
    yield from rest
