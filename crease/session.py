"""Session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Feed timestamps, fetch-hour buckets and calendar dates of match instants
    are all defined in UTC, so every job runs with a UTC session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh folder of its own, so
    tests and single-machine runs work without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="crease-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Hand rows to Python functions in Arrow batches of about ``size``, for jobs that run inside the block.

    Each task holds its batches several times, in the JVM and in Python, so
    batches of long texts or lists take much of an executor's memory.
    """
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def use_small_batches(spark: SparkSession, size: str = "4m") -> SparkSession:
    """Keep the batches of ``small_batches`` for the rest of the session, for frames that run only when they are written."""
    spark.conf.set(BATCH_BYTES, size)
    return spark


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/{prefix}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to ``os`` calls."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if absent)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, such as a mark that something is done; an existing one stays."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(jpath)


def is_local_dir(path: str) -> bool:
    return os.path.isdir(local_path(path))
