"""Where jobs keep their tables, models and streaming progress.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent, as in local
tests, is a private temporary folder created and registered instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses ``spark.checkpoint.dir``. When it is unset, a local session (tests,
    single-machine runs) registers a private temporary folder; on a cluster
    that would scatter output over machine-local disks, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on a file system shared by the cluster")
        configured = tempfile.mkdtemp(prefix="clustermart-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """The Parquet path of a named table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
