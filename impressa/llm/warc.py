"""Web pages as WARC archives: sorted, sharded, and the same bytes on every run.

Pages are brought into key ranges by ``page_id`` and written as one gzip member
per record; a file is closed once it has reached a compressed size. Headers and
digests are made anew from the page. A page whose payload an other page with a
larger id also has is written as a revisit record that refers to that page and
carries no payload. Record ids hold the page ids, so they too are repeatable.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored
from .sharded_files import commit, committed_file, in_key_ranges, read_manifest

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_READ = 1 << 14


def record_id(page_id: int | None) -> str:
    """A version-8 UUID that holds the page id; ``page_id_of`` reads it back."""
    high, low = divmod((page_id or 0) & (1 << 64) - 1, 1 << 48)
    number = high << 80 | 8 << 76 | (page_id is None) << 64 | 2 << 62 | low
    return f"<urn:uuid:{uuid.UUID(int=number)}>"


def page_id_of(record: str) -> int | None:
    number = uuid.UUID(record[10:-1]).int
    if number >> 64 & 1:
        return None
    value = (number >> 80 & 0xFFFF) << 48 | number & (1 << 48) - 1
    return value - (1 << 64) if value >> 63 else value


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, ident: str, date: str, fields: dict[str, str], block: bytes) -> bytes:
    """One gzip member with a WARC record."""
    headers = {"WARC-Type": kind, "WARC-Record-ID": ident, "WARC-Date": date, **fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _page_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, newest: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {"WARC-Target-URI": quote(url or _NO_URL, safe="%/:?#[]@!$&'()*+,;=~"), "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if payload is None:
        fields |= {"WARC-Refers-To": record_id(newest), "WARC-Profile": REVISIT_PROFILE}
        return record("revisit", record_id(page_id), date, fields, http)
    return record("response", record_id(page_id), date, fields, http + payload)


def write(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", revisit_from: int = 0, roll_bytes: int = 32 << 20, shard_bytes: int = 64 << 20) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` of every page under ``folder``.

    The payload is the page's html in UTF-8; null counts as empty. Equal
    payloads of at least ``revisit_from`` bytes are stored once, with the
    largest page id; rows that share this id too are stored each. Returns the
    manifest: ``shard``, ``name``, ``records`` and ``bytes`` of every file.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).alias("size"))
    repeated = known.where(F.col("size") >= revisit_from).groupBy("sha1").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Stored, so that the join may split the many rows of one frequent payload.
    linked = known.join(stored(repeated, "repeated-payloads"), "sha1", "left")
    again = F.col("newest").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") < F.col("newest")))
    linked = linked.withColumns({"html": F.when(~again, F.col("html")), "newest": F.when(again, F.col("newest"))})

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        shard = int(first["shard"].iloc[0])
        rows = (row for batch in chain([first], batches) for row in batch.itertuples(index=False))
        row, part = next(rows), 0
        while row is not None:
            name = f"part-{shard:06d}-{part:04d}.warc.gz"
            with committed_file(folder, name) as out:
                size = out.write(record("warcinfo", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", date, {"WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                count = 0
                while row is not None and (size < roll_bytes or not count):
                    page_id, newest = (None if x is None else int(x) for x in (row.page_id, row.newest))
                    digest = base64.b32encode(bytes.fromhex(row.sha1)).decode()
                    payload = None if row.html is None else row.html.encode()
                    size += out.write(_page_record(page_id, row.url, payload, row.size, digest, newest, date))
                    count += 1
                    row = next(rows, None)
            yield pd.DataFrame({"shard": [shard], "name": [name], "records": [count], "bytes": [size]})
            part += 1

    ordered = in_key_ranges(linked, "page_id", F.octet_length(F.coalesce("html", F.lit(""))) + 500, shard_bytes)
    as_text = {name: F.col(name).cast("string") for name in ("page_id", "newest")}  # pandas would make floats of ids beside nulls
    return commit(ordered.withColumns(as_text).mapInPandas(files, "shard int, name string, records long, bytes long"), folder)


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a gzip archive."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            piece = view[at : at + _READ]
            if not piece:
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(piece))
            at += len(piece)
        at -= len(unpacker.unused_data)
        member = b"".join(parts)
        head, _, rest = member.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the archives that the manifest names.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``html`` (null for revisits).
    Digests of stored payloads are computed from what was read; a difference
    from the record's header is an error.
    """
    names = read_manifest(spark, folder).select("name")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").join(names, "name", "left_semi")

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (c for batch in batches for c in batch["content"]):
            rows = []
            for headers, block in records(content):
                if headers["WARC-Type"] == "warcinfo":
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                refers_to = html = None
                if headers["WARC-Type"] == "revisit":
                    size, refers_to = int(http.rpartition(b"Content-Length: ")[2]), page_id_of(headers["WARC-Refers-To"])
                else:
                    size, html = len(payload), payload.decode()
                    if sha1_base32(payload) != digest:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
                rows.append((page_id_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"], refers_to, digest, size, html))
                if len(rows) == 2000:
                    yield _frame(rows)
                    rows = []
            yield _frame(rows)

    return files.mapInPandas(pages, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, html string")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "html"]
    return pd.DataFrame(rows, columns=columns, dtype=object).astype({"payload_bytes": "int64", "page_id": "Int64", "refers_to": "Int64"})
