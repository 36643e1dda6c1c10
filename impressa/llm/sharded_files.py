"""Files written by tasks, in key order, with names and contents that a rerun repeats.

Rows are cut into key ranges of about equal size. The limits come from a sample
chosen by a hash of the keys, so they depend on the data alone, and a task that
runs again writes the same bytes to the same names. A file gets its final name
only when it is complete, and counts only once the manifest names it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import about

MANIFEST = "manifest"
_KEYS_PER_SHARD = 20


def in_key_ranges(df: DataFrame, key: str, size: Column, shard_bytes: int) -> DataFrame:
    """Add ``shard``, the number of the row's key range, and bring each range into one partition, sorted.

    ``size`` gives a row's bytes; a range holds about ``shard_bytes``. Rows
    with a null key come first. Rows of equal keys stay together.
    """
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    shards = max(1, math.ceil(total / shard_bytes))
    keys = about(df.select(key), _KEYS_PER_SHARD * shards, key) if shards > 1 else df.select(key).limit(0)
    sample = np.sort(keys.dropna().toPandas()[key].to_numpy(dtype=np.int64))
    limits = sample[np.linspace(0, len(sample), shards, endpoint=False)[1:].astype(int)] if len(sample) else sample

    @F.pandas_udf("int")
    def shard_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, values, side="right").astype(np.int32))

    # Without nulls, which would turn the whole batch's keys into floats.
    numbered = df.withColumn("shard", shard_of(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))))
    return numbered.repartitionById(len(limits) + 1, "shard").sortWithinPartitions(key, *(c for c in df.columns if c != key))


@contextmanager
def committed_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """A file to write to under a temporary name; it gets its name when all went well."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary) as out:
        yield out
    store.move(temporary, f"{root}/{name}")


def commit(files: DataFrame, folder: str) -> DataFrame:
    """Run the writing tasks, whose rows describe their files, and keep those rows as the manifest."""
    path = f"{folder}/{MANIFEST}"
    files.write.parquet(path)
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each file that belongs to the folder's data."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")
