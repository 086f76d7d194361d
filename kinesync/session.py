"""Session helpers: time zone, checkpoint folder and fresh output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CHECKPOINT_PREFIX = "kinesync-ckpt-"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the library relies on.

    Times are compared as UTC microseconds, so the session zone must be UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext or ``spark.checkpoint.dir``. Only a local
    session without one gets a fresh folder of its own; a cluster session
    must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            configured = tempfile.mkdtemp(prefix=LOCAL_CHECKPOINT_PREFIX)
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir() or configured
    return current


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/outputs/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code running in tasks can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
