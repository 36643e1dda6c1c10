"""Token sequences packed full: vector best fit under several capacities.

A training sequence has room for so many tokens, documents and so much
attention cost (the sum of squared lengths of its pieces). Longest pieces are
placed first, each into the open sequence that has room in every respect and
suits it best: the one with the smallest norm of what would be left
(``"norm"``), or with the largest product of what it has left and what the
piece needs (``"dot"``), each dimension in shares of its capacity and weighted.

Pieces are dealt evenly to groups of bounded size that are packed side by
side, so only the last sequence or two of each group can stay partly empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .text_encoder import encoder


@dataclass(frozen=True)
class Capacity:
    """Room of a sequence, and how much tokens, documents and attention count in the choice of one.

    Without limits of their own, documents and attention are measured against the most that the tokens allow.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.3, 0.3)
    choose: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=np.float64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of every piece.

    A piece that exceeds a capacity on its own gets a sequence to itself.
    """
    limits = capacity.limits()
    weights = np.asarray(capacity.weights) / limits
    needs = np.stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=np.float64)], axis=1).astype(np.float64)
    left = np.empty((3, 1024))
    numbers = np.empty(1024, dtype=np.int64)
    used: list[int] = []
    open_bins = 0
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = needs[order[-1]] if len(order) else np.zeros(3)
    for i in order:
        need = needs[i]
        room = left[:, :open_bins]
        fits = (room[0] >= need[0]) & (room[1] >= need[1]) & (room[2] >= need[2])
        at = np.flatnonzero(fits)
        if len(at):
            if capacity.choose == "dot":
                best = at[np.argmax((weights**2 * need) @ room[:, at])]
            else:
                best = at[np.argmin(np.square((room[:, at] - need[:, None]) * weights[:, None]).sum(axis=0))]
        else:
            if open_bins == left.shape[1]:
                left, numbers = np.concatenate([left, np.empty_like(left)], axis=1), np.concatenate([numbers, np.empty_like(numbers)])
            best, open_bins = open_bins, open_bins + 1
            left[:, best], numbers[best] = limits, len(used)
            used.append(0)
        sequence[i] = numbers[best]
        offset[i] = used[numbers[best]]
        used[numbers[best]] += int(lengths[i])
        left[:, best] -= need
        if (left[:, best] < smallest).any():  # nothing else fits: close it
            open_bins -= 1
            left[:, best], numbers[best] = left[:, open_bins], numbers[open_bins]
    return sequence, offset


def cut(docs: DataFrame, tokenizer: str, end_id: int, tokens: int = 2048) -> DataFrame:
    """Encode ``text``, add ``end_id``, and cut documents longer than ``tokens``.

    Only a long document's first piece is shorter than ``tokens``. Null texts
    count as empty. Returns ``doc_id``, ``piece`` (from 0), ``start``,
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], dtype="<u4").tobytes()
        for part in (batch.iloc[at : at + 1000] for batch in batches for at in range(0, len(batch), 1000)):
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                ids = encode(text) + end
                total = len(ids) // 4
                bounds = [0, *range(total % tokens or tokens, total, tokens), total]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    # Ids pass as text, since pandas would make floats of those beside nulls.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(pieces, "doc_id string, piece int, start long, length long, ids binary")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def place(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = 5_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``; columns of these names are replaced.

    Pieces are stored first, since their number sets that of the groups: a task
    holds ``group_pieces`` of them, however many pieces a document has.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            group = pa.Table.from_batches(held)
            sequence, offset = best_fit(group["length"].to_numpy(), capacity)
            numbers = pa.array(sequence + (TaskContext.get().partitionId() << 32))
            yield from group.append_column("sequence_id", numbers).append_column("offset", pa.array(offset)).to_batches()

    return pieces.repartition(groups).mapInArrow(packed, schema)
