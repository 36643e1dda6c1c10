"""Token ids in binary files of patched frame-of-reference blocks.

A block holds 1,024 ids. Its smallest id is subtracted from all; the rest is
packed at the bit width that most of the block's ids fit into, and the few
larger ones go to a list of exceptions. A file is laid out as follows, all
numbers little-endian:

    magic    8 bytes
    blocks   smallest id (4 bytes), bit width (4), exceptions (4), then the
             packed ids, the exceptions' places (2 each) and their values (4 each)
    starts   byte position of each block (8 each)
    index    Arrow stream with a row for each document: doc_id, first, count
    footer   byte positions of starts and index, number of ids (8 each)

Documents stand in ascending order of ``doc_id``, null first. Any range of ids can be read
through the block starts without decoding what stands before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .sharded_files import commit, committed_file, in_key_ranges, read_manifest
from .text_encoder import encoder

MAGIC = b"PFORIDS1"
BLOCK = 1024
_LANES = 32
_FLUSH_IDS = 1 << 20
# A task encodes a whole file's documents, whose rarer words come back often enough to be worth about 50 MB.
_WORDS_REMEMBERED = 200_000


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack blocks x 1,024 unsigned integers below 2**width into blocks x 32*width words."""
    rows = values.reshape(-1, 32, _LANES)
    words = np.zeros((len(rows), width, _LANES), dtype="<u4")
    for k in range(32 if width else 0):
        word, bit = divmod(k * width, 32)
        words[:, word] |= rows[:, k] << np.uint32(bit)
        if bit + width > 32:
            words[:, word + 1] |= rows[:, k] >> np.uint32(32 - bit)
    return words.reshape(len(rows), -1)


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack_bits``."""
    if not width:
        return np.zeros((len(words), BLOCK), dtype="<u4")
    packed = words.reshape(-1, width, _LANES)
    rows = np.empty((len(packed), 32, _LANES), dtype="<u4")
    mask = np.uint32((1 << width) - 1)
    for k in range(32):
        word, bit = divmod(k * width, 32)
        rows[:, k] = packed[:, word] >> np.uint32(bit)
        if bit + width > 32:
            rows[:, k] |= packed[:, word + 1] << np.uint32(32 - bit)
        rows[:, k] &= mask
    return rows.reshape(len(packed), BLOCK)


def encode_blocks(ids: np.ndarray, fitting: float = 0.95) -> list[bytes]:
    """Blocks of the ids, whose number is a multiple of 1,024; at least this share of a block fits its width."""
    values = ids.astype("<u4").reshape(-1, BLOCK)
    smallest = values.min(axis=1)
    rest = values - smallest[:, None]
    typical = np.partition(rest, int(np.ceil(fitting * BLOCK)) - 1, axis=1)[:, int(np.ceil(fitting * BLOCK)) - 1]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(int)
    blocks: list[bytes] = [b""] * len(values)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        chosen = rest[at]
        large = chosen >> np.uint32(width) if width < 32 else np.zeros_like(chosen)
        packed = pack_bits(np.where(large, 0, chosen).astype("<u4"), int(width))
        block, place = np.nonzero(large)
        places, outliers = place.astype("<u2"), chosen[block, place]
        ends = np.searchsorted(block, np.arange(len(at) + 1))
        for i, b in enumerate(at):
            a, z = ends[i], ends[i + 1]
            head = np.array([smallest[b], width, z - a], dtype="<u4")
            blocks[b] = b"".join((head.tobytes(), packed[i].tobytes(), places[a:z].tobytes(), outliers[a:z].tobytes()))
    return blocks


def decode_blocks(data: memoryview, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at these positions."""
    heads = np.stack([np.frombuffer(data, "<u4", 3, s) for s in starts]) if len(starts) else np.zeros((0, 3), "<u4")
    ids = np.empty((len(starts), BLOCK), dtype="<u4")
    for width in np.unique(heads[:, 1]):
        at = np.flatnonzero(heads[:, 1] == width)
        words = np.stack([np.frombuffer(data, "<u4", 32 * int(width), starts[b] + 12) for b in at])
        ids[at] = unpack_bits(words, int(width))
    for b in np.flatnonzero(heads[:, 2]):
        n, at = int(heads[b, 2]), int(starts[b]) + 12 + 128 * int(heads[b, 1])
        ids[b, np.frombuffer(data, "<u2", n, at)] = np.frombuffer(data, "<u4", n, at + 2 * n)
    return (ids + heads[:, :1]).reshape(-1)


class _Writer:
    def __init__(self, out):
        self.out, self.at = out, out.write(MAGIC)
        self.starts: list[int] = []
        self.waiting: list[np.ndarray] = []
        self.unwritten = self.total = 0
        self.docs: list[tuple[int | None, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, self.total, len(ids)))
        self.waiting.append(ids)
        self.total += len(ids)
        self.unwritten += len(ids)
        if self.unwritten >= _FLUSH_IDS:
            self.flush()

    def flush(self, last: bool = False) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        if last and len(ids) % BLOCK:
            ids = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge")
        whole = len(ids) // BLOCK * BLOCK
        for block in encode_blocks(ids[:whole]):
            self.starts.append(self.at)
            self.at += self.out.write(block)
        self.waiting, self.unwritten = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        self.flush(last=True)
        starts = self.at
        index = starts + self.out.write(np.array(self.starts, dtype="<i8").tobytes())
        doc_ids, first, count = zip(*self.docs) if self.docs else ((), (), ())
        table = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "first": pa.array(first, pa.int64()), "count": pa.array(count, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        self.out.write(sink.getvalue())
        self.out.write(np.array([starts, index, self.total], dtype="<i8").tobytes())


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shard_bytes: int = 64 << 20) -> DataFrame:
    """Encode ``text`` of every document, close each with ``end_id``, and write files under ``folder``.

    ``tokenizer`` is the path of a tokenizer file on every executor. Null
    texts count as empty and give the end id alone. Returns the manifest:
    ``shard``, ``name`` and ``ids``, the number of ids in the file.
    """

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        encode, end = encoder(tokenizer, _WORDS_REMEMBERED).encode, np.array([end_id], dtype="<u4").tobytes()
        shard = int(first["shard"].iloc[0])
        name = f"part-{shard:06d}.ids"
        with committed_file(folder, name) as out:
            writer = _Writer(out)
            while first is not None:
                for doc_id, text in zip(first["doc_id"], first["text"]):
                    writer.add(None if doc_id is None else int(doc_id), np.frombuffer(encode(text) + end, dtype="<u4"))
                first = next(batches, None)
            writer.close()
        yield pd.DataFrame({"shard": [shard], "name": [name], "ids": [writer.total]})

    ordered = in_key_ranges(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)) + 8, shard_bytes)
    # As text, since pandas would make floats of ids beside nulls.
    return commit(ordered.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(files, "shard int, name string, ids long"), folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = manifest.select("shard", "name", F.coalesce(before, F.lit(0)).alias("before")).repartitionById(max(1, manifest.count()), "shard")

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch["name"], batch["before"]):
                with store.open_input_file(f"{root}/{name}") as file:
                    yield from _documents(file, before)

    return placed.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def _documents(file: pa.NativeFile, before: int) -> Iterator[pd.DataFrame]:
    """The documents of one file, of which only the blocks at hand are in memory."""
    if file.read_at(len(MAGIC), 0) != MAGIC:
        raise ValueError("not a file of token ids")
    end = file.size() - 24
    starts_at, index_at, _ = (int(x) for x in np.frombuffer(file.read_at(24, end), "<i8"))
    limits = np.append(np.frombuffer(file.read_at(index_at - starts_at, starts_at), "<i8"), starts_at)
    docs = pa.ipc.open_stream(file.read_at(end - index_at, index_at)).read_all()
    first, count = docs["first"].to_numpy(), docs["count"].to_numpy()
    a = 0
    while a < len(first):
        # As many documents as make about one flush of ids, and one at least.
        z = max(a + 1, int(np.searchsorted(first + count, first[a] + _FLUSH_IDS, side="right")))
        block, last = first[a] // BLOCK, -(-(first[z - 1] + count[z - 1]) // BLOCK)
        origin = int(limits[block])
        ids = decode_blocks(memoryview(file.read_at(int(limits[last]) - origin, origin)), limits[block:last] - origin)
        at = first[a:z] - block * BLOCK
        yield pd.DataFrame({
            "doc_id": docs["doc_id"][a:z].to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get),
            "start": first[a:z] + before,
            "n_tokens": count[a:z],
            "ids": [ids[s : s + n].tobytes() for s, n in zip(at, count[a:z])],
        })
        a = z
