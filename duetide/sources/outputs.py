"""Manage a job's output folder: plain files and tables at fixed paths, replaced on each rerun.

An update writes everything to a staging folder and then moves it into place. A manifest of the
moves is saved first, so an interrupted job leaves either the old outputs or pending moves that the
next run completes. Outputs of earlier runs are never deleted: they are archived under ``_replaced``
for the folder's owner to keep or remove. Only one job may write to a folder at a time.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duetide.sources import files
from duetide.sources.scratch import scratch_path

_log = logging.getLogger(__name__)


class Output:
    """Manages writes to an output folder. Readers only need ``spark.read`` and the path.

    Streams that share a folder must use distinct ``writer`` values.
    """

    def __init__(self, spark: SparkSession, folder: str, writer: str = "job") -> None:
        self.spark = spark
        self.folder = folder
        self.writer = writer
        self._pending = f"_{writer}.pending"
        self._written_here: set[str] = set()
        if manifest_json := self.text(self._pending):
            self._move_into_place(**json.loads(manifest_json))
            self._set_aside(self._pending, json.loads(manifest_json)["label"])

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def text(self, name: str) -> str | None:
        return (
            files.read_text(self.spark, self.path(name)) if self.exists(name) else None
        )

    def read(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Publish everything written in the block, or nothing if the block fails."""
        update = Update(self)
        remove_staging = files.create_folder(self.spark, self.path(update.staging))
        try:
            yield update
        except BaseException:
            remove_staging()
            raise
        self._publish(update)
        remove_staging()

    def _publish(self, update: "Update") -> None:
        manifest = {
            "label": update.label,
            "staging": update.staging,
            "names": update.names,
        }
        files.write_text(self.spark, self.path(self._pending), json.dumps(manifest))
        self._move_into_place(**manifest)
        self._written_here |= {self._pending, *update.names}
        self._set_aside(self._pending, update.label)
        _log.info("Published %s in %s", update.label, self.folder)

    def _move_into_place(
        self, label: str, staging: str, names: dict[str, bool]
    ) -> None:
        for name, has_replacement in names.items():
            if has_replacement and not self.exists(f"{staging}/{name}"):
                continue
            if self.exists(name):
                self._set_aside(name, label)
            if has_replacement:
                files.move(self.spark, self.path(f"{staging}/{name}"), self.path(name))

    def _set_aside(self, name: str, label: str) -> None:
        """Archive ``name``, or delete it if this run wrote it, so streams do not accumulate files."""
        if self._written_here & {name, name.split("/")[0]}:
            files.remove(self.spark, self.path(name))
        else:
            files.move(
                self.spark, self.path(name), self.path(f"_replaced/{label}/{name}")
            )


class Update:
    """Stages writes to be published together. ``names`` records which paths get new content."""

    def __init__(self, output: Output) -> None:
        self.output = output
        self.label = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.staging = f"_staged/{self.label}"
        self.names: dict[str, bool] = {}

    def path(self, name: str) -> str:
        """Mark the file or folder ``name`` for replacement and return its staging path."""
        self.names[name] = True
        return self._staged(name)

    def text(self, name: str, text: str) -> None:
        files.write_text(self.output.spark, self.path(name), text)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table. The returned DataFrame is valid until the update ends."""
        df.write.parquet(self.path(name))
        return self.read(name, df.schema)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the rows that this update has staged for the table ``name``."""
        return self.output.read(f"{self.staging}/{name}", schema)

    def partitions(
        self, name: str, df: DataFrame, by: str, emptied: Iterable = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``emptied``."""
        df.write.partitionBy(by).parquet(self._staged(name))
        if self.output.exists(name):
            self.names |= {f"{name}/{by}={value}": False for value in emptied}
            self.names |= dict.fromkeys(self._listed(name, f"{by}="), True)
        else:
            self.names[name] = True

    def append(self, name: str, df: DataFrame, by: str) -> None:
        """Append the rows of ``df`` to their partitions as new files."""
        df.write.partitionBy(by).parquet(self._staged(name))
        if self.output.exists(name):
            for partition in self._listed(name, f"{by}="):
                self.names |= dict.fromkeys(self._listed(partition, "part-"), True)
        else:
            self.names[name] = True

    def _staged(self, name: str) -> str:
        return self.output.path(f"{self.staging}/{name}")

    def _listed(self, name: str, prefix: str) -> list[str]:
        children = files.list_names(self.output.spark, self._staged(name), prefix)
        return [f"{name}/{child}" for child in children]


def job_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output``, or a scratch path if the caller only needs the job's returned rows."""
    return output or scratch_path(spark, job_name)


def job_output(spark: SparkSession, output: str | None, job_name: str) -> Output:
    return Output(spark, job_folder(spark, output, job_name))
