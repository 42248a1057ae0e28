"""Export the prepared portfolio as CSV, partitioned by staff group.

A field is quoted only if it contains a comma, a double quote or a line break, and embedded quotes
are doubled. Whitespace is preserved, and nulls and empty strings are both written as empty fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_csv

from duetide.config import Settings
from duetide.plans.portfolio.extract import portfolio_prepared
from duetide.sources.outputs import job_output

_CSV_DIALECT = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
}
# The writer quotes a record that starts with the comment character ("#" by default). Use a carriage
# return instead, since it is quoted anyway.
CSV_WRITER_OPTIONS = {**_CSV_DIALECT, "comment": "\r"}

# Multiline CSV files are not splittable across tasks, so limit the size of each file.
RECORDS_PER_FILE = 1_000_000

EXPORT_FOLDER = "export"


def csv_fields(df: DataFrame) -> list[str]:
    """Return the CSV column names, excluding the ``staff_grouping`` partition column."""
    return [column for column in df.columns if column != "staff_grouping"]


def csv_record(fields: Sequence[str]) -> Column:
    """Serialize a row as it appears in an exported file, without the line ending."""
    return to_csv(struct(*fields), CSV_WRITER_OPTIONS)


def write_group_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV to a new folder, partitioned by staff group."""
    writer = df.write.partitionBy("staff_grouping").options(
        header=True, maxRecordsPerFile=RECORDS_PER_FILE, **CSV_WRITER_OPTIONS
    )
    writer.csv(folder)


def read_group_csv(
    spark: SparkSession, folder: str, fields: Sequence[str]
) -> DataFrame:
    """Read an export with all columns as strings. Fails if a header does not match ``fields``."""
    schema = ", ".join(f"{column} string" for column in [*fields, "staff_grouping"])
    reader = spark.read.schema(schema).options(
        header=True,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_DIALECT,
    )
    return reader.csv(folder)


def group_csv_export(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export each staff group's prepared rows as CSV and return the records as read back."""
    settings = settings or Settings()
    prepared_df = portfolio_prepared(spark, source, settings)
    fields = csv_fields(prepared_df)
    destination = job_output(spark, output, "group_csv_export")
    with destination.update() as update:
        write_group_csv(prepared_df, update.path(EXPORT_FOLDER))
    return read_group_csv(spark, destination.path(EXPORT_FOLDER), fields).select(
        "staff_grouping",
        col("company_id").cast("bigint").alias("company_id"),
        csv_record(fields).alias("csv_record"),
    )
