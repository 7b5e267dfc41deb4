"""Where jobs keep the tables and files they write.

Tables live under a *target* folder passed by the caller. When a named query needs a fresh target of
its own it takes a new sub-folder of the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach. Only a local session without that setting gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set to a temporary folder only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="starload-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def computed(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept below the checkpoint folder, for results that several jobs read."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; any failure to find that out is raised."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def table_path(target: str, table: str) -> str:
    return f"{target.rstrip('/')}/{table}"
