"""Session setup and scratch tables for jobs that hold a full document in each row."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache, partial
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import duetide
from duetide.session import configured
from duetide.sources import files
from duetide.sources.scratch import materialize, scratch_path, scratch_scope

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# By default Parquet checks row group size only every 100 rows, and readers load a whole group.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_contexts_with_library: set[SparkContext] = set()


def prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors and cap Arrow batches for Python workers at 4 MB.

    An existing batch size limit is not overridden. Neither step affects results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "4m")
    if spark.sparkContext not in _contexts_with_library:
        archive_path = scratch_path(spark, "library") + ".zip"
        files.write_bytes(spark, archive_path, _zip_library())
        spark.sparkContext.addPyFile(archive_path)
        _contexts_with_library.add(spark.sparkContext)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a compressed table in the shared scratch directory and return it.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(
            rows, label, options=WIDE_ROW_PARQUET_OPTIONS | {"compression": "zstd"}
        )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scratch scope whose tables are deleted on exit.

    Yields a ``store`` function bound to the outer scope, for tables that must outlive the block.
    """
    outer_context = copy_context()
    with scratch_scope(spark):
        yield partial(outer_context.run, store)


@cache
def _zip_library() -> bytes:
    package_dir = Path(duetide.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()
