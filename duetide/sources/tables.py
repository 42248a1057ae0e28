"""Read the source tables, as a batch or as a stream, with their declared schemas.

A job's ``source`` is either a folder that holds ``<table>.parquet`` (a file or a folder of files,
partitioned or not) or ``catalog:<database>`` for tables in the session's catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duetide.sources import files
from duetide.sources.schemas import SCHEMAS, ddl

_CATALOG = "catalog:"


class MissingColumnError(ValueError):
    """A source lacks declared columns. Reading them as nulls would silently change results."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform ``df`` to the declared schema of ``table``, raising if a column is missing."""
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in SCHEMAS[table] if column not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{table} lacks the columns: {', '.join(missing_columns)}"
        )
    return df.to(StructType.fromDDL(ddl(table)))


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table. Predicate pushdown and column pruning still apply."""
    if source.startswith(_CATALOG):
        return conform_to_schema(spark.read.table(_catalog_name(source, table)), table)
    return conform_to_schema(spark.read.parquet(f"{source}/{table}.parquet"), table)


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream."""
    schema = read_table(spark, source, table).schema
    # By default Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.startswith(_CATALOG):
        return conform_to_schema(reader.table(_catalog_name(source, table)), table)
    path = f"{source}/{table}.parquet"
    if not files.is_folder(spark, path):
        # A file stream cannot watch a single file, so use a glob pattern that matches it.
        path = f"{source}/{{{table}.parquet}}"
    return reader.schema(schema).parquet(path)


def _catalog_name(source: str, table: str) -> str:
    return f"{source.removeprefix(_CATALOG)}.{table}"
