"""Data quality checks for the source tables' join keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, greatest, lit, when

from duetide.config import Settings
from duetide.functions import terms
from duetide.operators.frequencies import frequent_values
from duetide.plans.portfolio.snapshot import company_id
from duetide.sources.tables import read_table

JOIN_KEYS = {
    "portfolio": ("uen", "a_tl_name"),
    "registry": ("companyid",),
    "subscriptions": ("company",),
}
# Midpoint between the 1% share that must be reported and the 0.5% share that can be ignored.
HOT_KEY_MIN_SHARE = 0.0075


def source_key_audit(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Flag companies that are missing from today's snapshot or fan out in the extract's joins.

    Join cardinality is derived from row counts, without running the joins.
    """
    settings = settings or Settings()
    current_snapshot = read_table(spark, source, "portfolio").where(
        col("day") == settings.as_of
    )
    source_flag = lit(True)
    tagged_sources = [
        current_snapshot.select(
            company_id(), "entity_code", source_flag.alias("snapshot_rows")
        ),
        read_table(spark, source, "registry").select(
            company_id(),
            col("entitycode").alias("entity_code"),
            source_flag.alias("registry_rows"),
        ),
        read_table(spark, source, "subscriptions").select(
            col("company").alias("company_id"),
            source_flag.alias("subscription_rows"),
            terms.is_live_extension().alias("extension_rows"),
        ),
    ]
    count_cols = (
        "snapshot_rows",
        "registry_rows",
        "subscription_rows",
        "extension_rows",
    )
    registry_join_rows = F.sum(col("snapshot_rows") * greatest("registry_rows", lit(1)))
    joined_rows = registry_join_rows * greatest(F.sum("extension_rows"), lit(1))
    finding = (
        when(col("snapshot_rows") == 0, "not_in_snapshot")
        .when(col("joined_rows") > col("snapshot_rows"), "fans_out")
        .when(col("snapshot_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_sources)
        .groupBy("company_id", "entity_code")
        .agg(*[count_if(column).alias(column) for column in count_cols])
        .groupBy("company_id")
        .agg(
            *[F.sum(column).alias(column) for column in count_cols],
            joined_rows.alias("joined_rows"),
        )
        .withColumn("finding", finding)
    )


def hot_join_keys(
    spark: SparkSession, source: str, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find hot keys, such as placeholder and reseller values, that skew joins and aggregations."""
    hot_keys_per_table = [
        frequent_values(read_table(spark, source, table), columns, min_share).select(
            concat(lit(f"{table}."), "column").alias("key_column"),
            col("value").alias("key_value"),
            "approx_rows",
            "table_rows",
        )
        for table, columns in JOIN_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, hot_keys_per_table)
