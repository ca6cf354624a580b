"""Scratch space for jobs that write: a fresh folder under the session's checkpoint dir.

Jobs that land files, tables or checkpoints need storage every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; it is read from the
session and never replaced.  Only a local-mode session without that setting
gets a private temporary folder, so a laptop or test run works unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set for local runs only when unset)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="logrefinery-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


# Folders handed out in this run; only these may be removed again.
_made: set[str] = set()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root, one per run."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def remove_fresh_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``fresh_dir`` handed out in this run; any other path is an error."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
    _made.discard(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches ``pattern``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p))
