"""Where jobs keep checkpoints, stream outputs and other files they write.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``. When that is unset and Spark runs in local mode
(tests, a laptop), a private folder is made and registered once per
session; on a cluster an unset checkpoint folder is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get(_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a shared folder before running streaming or merge jobs")
    local = tempfile.mkdtemp(prefix="postflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the cluster's default filesystem if it names none."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop).toString()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path for one run of one job (not yet created)."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
