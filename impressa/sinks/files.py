"""Small file-system checks through Hadoop, so they work on any cluster storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` was finished; one that stopped leaves the folder without its mark."""
    return path_exists(spark, f"{path}/_SUCCESS")


def refuse_skipped(spark: SparkSession, folder: str) -> None:
    """Fail if ``folder`` holds log files that Spark's readers would skip for a leading underscore or dot."""
    fs, p = hadoop_path(spark, f"{folder}/[_.]*.json.gz")
    names = sorted(str(s.getPath().getName()) for s in fs.globStatus(p) or [])
    if names:
        raise ValueError(f"Spark skips files whose names start with '_' or '.'; rename them first: {', '.join(names[:20])}")


def finished_writes(spark: SparkSession, path: str, key: str) -> list[str]:
    """Values of the folders ``<key>=<value>`` under ``path`` to which a Spark write was finished."""
    fs, p = hadoop_path(spark, f"{path}/{key}=*/_SUCCESS")
    return sorted(str(s.getPath().getParent().getName()).split("=", 1)[1] for s in fs.globStatus(p) or [])


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def has_child(spark: SparkSession, path: str, prefix: str) -> bool:
    """Whether a name directly under ``path`` starts with ``prefix``."""
    fs, p = hadoop_path(spark, path)
    entries = fs.listStatusIterator(p)
    while entries.hasNext():
        if str(entries.next().getPath().getName()).startswith(prefix):
            return True
    return False
