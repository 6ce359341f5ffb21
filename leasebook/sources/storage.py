"""Where jobs keep tables they write: under the cluster's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below ``spark.checkpoint.dir``, the shared location the cluster
    names for checkpoints (or the context's checkpoint folder when only that
    was set).  One of them must be present."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return "/".join([root.rstrip("/"), "leasebook", *parts])


def source_tag(source_dir: str) -> str:
    """Short stable name for an input folder, so tables built from different
    inputs never share a location."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder name for one run's stage tables; nothing is ever reused."""
    return work_dir(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's reliable checkpoints at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_dir(spark, "checkpoints"))
