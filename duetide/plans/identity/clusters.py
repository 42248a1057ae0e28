"""Cluster the ids that refer to the same company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, nullif, posexplode

from duetide.functions.measures import or_zero
from duetide.functions.text import name_key
from duetide.operators.graphs import connected_components
from duetide.operators.joins import lookup_join
from duetide.plans.portfolio.snapshot import company_id
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

# Normalized placeholder used until a company is assigned a real registration number.
PLACEHOLDER_NUMBER = "pending"


def company_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster ids that ever shared a name or registration number, directly or transitively.

    Each id is linked only to the smallest id with the same name or number, so the edge count grows
    linearly with the number of ids sharing a value.
    """
    portfolio = read_table(spark, source, "portfolio")
    match_keys = array(
        name_key("companyname"), nullif(name_key("uen"), lit(PLACEHOLDER_NUMBER))
    )
    key_cols = ["kind", "key"]
    identities = materialize(
        portfolio.select(company_id(), "companyname", "uen")
        .distinct()
        .select("company_id", posexplode(match_keys).alias(*key_cols)),
        "identities",
    )
    shared_keys = (
        identities.groupBy(*key_cols)
        .agg(
            F.min("company_id").alias("first_id"), F.max("company_id").alias("last_id")
        )
        .where(col("first_id") < col("last_id"))
    )
    edges = lookup_join(identities, shared_keys, key_cols, "inner").select(
        "company_id", "first_id"
    )
    components = connected_components(edges).toDF("company_id", "cluster_id")
    non_root_counts = components.groupBy("cluster_id").agg(
        count("*").alias("followers")
    )
    clustered = (
        identities.select("company_id")
        .distinct()
        .join(components, "company_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "company_id"))
    )
    return lookup_join(clustered, non_root_counts, ["cluster_id"]).select(
        "company_id", "cluster_id", (or_zero("followers") + 1).alias("cluster_size")
    )
