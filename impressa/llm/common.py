"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str, *partitions: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, in partitions if columns are named, and read it back.

    Cuts the lineage: lost executors cost no recomputation of earlier steps,
    and the stored rows carry no partitioning that a later join would have to
    keep, so that Spark can split its skewed partitions.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_bucket(key: str | Column, buckets: int) -> Column:
    """crc32 of a key's decimal text modulo ``buckets``; -1 for a null key."""
    column = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(column.cast("string")) % buckets, F.lit(-1))


def about(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """A repeatable sample of about ``rows`` rows, or all if there are no more.

    Only for fitting models: rows are chosen by a hash of ``keys``, so the
    same table gives the same sample however it is partitioned.
    """
    total = df.count()
    if total <= rows:
        return df
    grain = 1 << 30
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(grain)) < int(grain * rows / total))


def text_blocks(texts: list[str | None], most: int) -> Iterator[tuple[list[int], list[str]]]:
    """Cut a batch of texts into blocks of about ``most`` characters.

    Yields row numbers and texts. A text longer than a block comes as several
    pieces, cut after a space where one is near, so memory stays bounded and
    nothing is left out.
    """
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        text = text or ""
        start = 0
        while start < len(text):
            end = min(len(text), start + most)
            if end < len(text):
                cut = text.rfind(" ", start + most // 2, end)
                end = cut + 1 if cut > 0 else end
            piece = text[start:end] if start or end < len(text) else text
            if size + len(piece) > most and parts:
                yield rows, parts
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(piece)
            size += len(piece)
            start = end
    if parts:
        yield rows, parts


def add_by_row(total: np.ndarray, rows: list[int], values: np.ndarray) -> None:
    """Add each value to its row's total; rows may repeat."""
    np.add.at(total, np.asarray(rows), values)
