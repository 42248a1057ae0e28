"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from duetide.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="duetide-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, cleaned up when the active scope ends or otherwise on exit."""
    parent = _SCOPE.get() or _session_folder(spark, shared_folder(spark))
    return f"{parent}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given.

    This truncates the lineage, survives executor loss and gives the planner accurate size
    statistics, so that it broadcasts only small results. ``options`` are passed to the writer.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, label)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class DiskCache(ExitStack):
    """Persists DataFrames on executor disks until the ``with`` block exits.

    Unlike a scratch table, a persisted DataFrame keeps its partitioning and sort order. Partitions
    lost with an executor are recomputed.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` lazily, so that it is computed only by the first plan that uses it."""
        self.callback(df.unpersist)
        return df.persist(StorageLevel.DISK_ONLY)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch folder for the block, such as a micro-batch, and delete it afterwards."""
    folder = scratch_path(spark, "scope")
    cleanup = files.create_temporary_folder(spark, folder)
    token = _SCOPE.set(folder)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        cleanup()


@cache
def _session_folder(spark: SparkSession, shared: str) -> str:
    folder = f"{shared}/duetide-{uuid.uuid4().hex}"
    files.create_temporary_folder(spark, folder)
    return folder
