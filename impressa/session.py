"""Session helpers: where jobs keep checkpoints and scratch tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK = "_impressa_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    Uses ``spark.checkpoint.dir`` as the cluster sets it. Only when the session
    has none does it fall back to a folder under the SQL warehouse, which is
    shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/" + _FALLBACK
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per context.

    The vectorised UDFs refer to functions of this package. When the package
    is not installed on the executors, its files are zipped on the driver and
    distributed with ``addPyFile`` (Spark's own file distribution).
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="impressa-pkg-"), "impressa.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
