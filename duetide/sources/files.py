"""Small-file helpers that work on any file system accessible to the Spark session."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names in ``folder`` that start with ``prefix``. Empty if the folder is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so that readers never see a partial file."""
    temp_path = f"{path}.{uuid.uuid4().hex[:8]}.unfinished"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder, failing if the destination already exists."""
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(dst_path):
        raise FileExistsError(new_path)
    if not fs.mkdirs(dst_path.getParent()) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {path} to {new_path}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Use only on paths that the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new folder and return a callback that deletes it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(path)
    return partial(remove, spark, path)


def create_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Like ``create_folder``, but also mark the folder for deletion on exit."""
    cleanup = create_folder(spark, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return cleanup
