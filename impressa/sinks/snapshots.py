"""Numbered state files that are added in one step, on any storage that Hadoop can reach."""

from __future__ import annotations

import copy
import json
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

from impressa.sinks.files import child_names, hadoop_path

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Snapshots:
    """A folder of states, of which the one with the greatest number counts.

    A state is written under another name and then renamed, so readers see all
    of it or nothing. One writer at a time is assumed; a second one that adds the
    same number fails.
    """

    def __init__(self, spark: SparkSession, path: str, empty: dict):
        self.spark = spark
        self.path = path
        self.empty = empty
        self.number = 0

    def _names(self) -> list[str]:
        return [name for name in child_names(self.spark, self.path) if name.endswith(".json") and name[0] != "."]

    def exist(self) -> bool:
        return bool(self._names())

    def latest(self) -> dict:
        """The state that counts now, or the empty one; the caller may change it."""
        names = self._names()
        if not names:
            self.number = 0
            return copy.deepcopy(self.empty)
        self.number = int(names[-1].removesuffix(".json"))
        fs, file = hadoop_path(self.spark, f"{self.path}/{names[-1]}")
        stream = fs.open(file)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, state: dict) -> None:
        """Make ``state`` the one that counts, as the successor of the one last read."""
        fs, final = hadoop_path(self.spark, f"{self.path}/{self.number + 1:09d}.json")
        _, temporary = hadoop_path(self.spark, f"{self.path}/.{uuid.uuid4().hex}")
        out = fs.create(temporary, False)
        out.write(json.dumps(state).encode())
        out.close()
        if fs.exists(final) or not fs.rename(temporary, final):
            raise RuntimeError(f"another writer changed {self.path} at the same time")
        self.number += 1

    def partitions(self, path: str) -> set[str]:
        """Values of the partitions that a Spark write left under ``path``; '' for null."""
        values = (unquote(name.split("=", 1)[1]) for name in child_names(self.spark, path) if "=" in name)
        return {"" if value == _NULL_PARTITION else value for value in values}
