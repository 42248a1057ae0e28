"""Merge changes into a plain partitioned Parquet table by rewriting the affected partitions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from duetide.operators.joins import lookup_join
from duetide.sources.outputs import Output, Update

BUCKET_COLUMN = "bucket"


class PartitionedTable:
    """An output table partitioned by the column ``by`` or by hash buckets of ``bucket_key``.

    The bucket count is fixed at the session's shuffle partition count when the table is first
    written. ``_<name>.json`` stores that count along with the schema, which cannot be inferred
    while the table is empty.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        by: str = BUCKET_COLUMN,
        bucket_key: Sequence[str] = (),
    ) -> None:
        self.output = output
        self.name = name
        self.by = by
        self.bucket_key = bucket_key

    def exists(self) -> bool:
        return self.output.exists(self.name)

    def read(self) -> DataFrame:
        return self._stored().drop(BUCKET_COLUMN)

    def matching(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return stored rows that match ``df`` on the keys ``on``, using partition pruning."""
        pruned = (
            self._stored()
            .where(col(self.by).isin(self._touched(df)))
            .drop(BUCKET_COLUMN)
        )
        return _null_safe_join(pruned, df, on, "left_semi")

    def merge(
        self, update: Update, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Reduce the union of new and stored rows with ``combine`` and return the updated table."""
        if not self.exists():
            return self.overwrite(update, combine(df))
        return self._rewrite(update, df, lambda stored: combine(stored.unionByName(df)))

    def upsert(
        self,
        update: Update,
        df: DataFrame,
        on: Sequence[str],
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df`` on the keys ``on``, also deleting stored rows whose keys are in ``remove``.

        Return the updated table.
        """
        if not self.exists():
            return self.overwrite(update, df)
        keys = (
            df.select(*on)
            if remove is None
            else df.select(*on).union(remove.select(*on))
        )

        def apply_upsert(stored: DataFrame) -> DataFrame:
            return _null_safe_join(stored, keys, on, "left_anti").unionByName(df)

        return self._rewrite(update, keys, apply_upsert)

    def overwrite(self, update: Update, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the updated table."""
        bucketed = self._placed(df)
        bucketed.hint("rebalance", self.by).write.partitionBy(self.by).parquet(
            update.path(self.name)
        )
        metadata = {"buckets": self._buckets(), "schema": bucketed.schema.jsonValue()}
        update.text(f"_{self.name}.json", json.dumps(metadata))
        return update.read(self.name, bucketed.schema).drop(BUCKET_COLUMN)

    def _rewrite(
        self,
        update: Update,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        partition_values = self._touched(keys)
        stored = self._stored()
        is_affected = col(self.by).isin(partition_values)
        changed = self._placed(transform(stored.where(is_affected).drop(BUCKET_COLUMN)))
        update.partitions(
            self.name, changed.hint("rebalance", self.by), self.by, partition_values
        )
        rewritten = update.read(self.name, stored.schema)
        return stored.where(~is_affected).unionByName(rewritten).drop(BUCKET_COLUMN)

    def _layout(self) -> dict:
        return json.loads(self.output.text(f"_{self.name}.json") or "{}")

    def _buckets(self) -> int:
        shuffle_partitions = self.output.spark.conf.get("spark.sql.shuffle.partitions")
        return self._layout().get("buckets", int(shuffle_partitions))

    def _stored(self) -> DataFrame:
        return self.output.read(
            self.name, StructType.fromJson(self._layout()["schema"])
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        if not self.bucket_key:
            return df
        return df.withColumn(
            BUCKET_COLUMN, pmod(xxhash64(*self.bucket_key), self._buckets())
        )

    def _touched(self, df: DataFrame) -> list:
        """Collect the partition values in ``df``, bounded by the date range or bucket count."""
        return [
            value for (value,) in self._placed(df).select(self.by).distinct().collect()
        ]


def _null_safe_join(
    stored: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on a struct of the key columns, so that nulls compare as equal."""
    key = struct(*on).alias("_key")
    return lookup_join(
        stored.select("*", key), keys.select(key).distinct(), ["_key"], how
    ).drop("_key")
