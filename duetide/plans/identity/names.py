"""Fuzzy name matching to correct typos in replies and find similarly named companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from duetide.config import Settings
from duetide.functions.text import name_key
from duetide.operators.joins import lookup_join
from duetide.operators.ranking import first_per_group
from duetide.operators.similarity import find_similar_texts
from duetide.operators.skew import repartition_for_parallelism
from duetide.plans.chat.replies import explode_entries, parse_replies, read_raw_replies
from duetide.plans.portfolio.snapshot import companies_on
from duetide.sources.scratch import materialize
from duetide.sources.tables import read_table

MAX_EDITS = 2
# For shorter names, an edit distance of two is too large to count as a typo.
MIN_KEY_LENGTH = 8
# Companies that share a name are hashed into blocks of about this size for pairing.
BLOCK_SIZE = 1000


def reply_name_repair(
    spark: SparkSession, source: str, replies_table: str | None = None
) -> DataFrame:
    """Match each unknown name in the replies to the closest current or former company name."""
    known_names = materialize(
        read_table(spark, source, "portfolio")
        .groupBy("companyname")
        .agg(F.min("companyid").alias("company_id"))
        .groupBy(name_key("companyname").alias("target"))
        .agg(F.min("company_id").alias("company_id")),
        "known",
    ).where(length("target") >= MIN_KEY_LENGTH)
    entries = explode_entries(
        parse_replies(read_raw_replies(spark, source, replies_table)), keep=[]
    )
    reply_names = entries.select(name_key("company_name").alias("target")).distinct()
    unknown_names = materialize(
        reply_names.join(known_names, "target", "left_anti"), "unknown"
    )
    unknown_names = unknown_names.where(length("target") >= MIN_KEY_LENGTH)
    candidates = find_similar_texts(
        unknown_names, known_names.select("target"), MAX_EDITS
    )
    best_matches = first_per_group(candidates, ["probe"], ["distance", "target"])
    matched = lookup_join(best_matches, known_names, ["target"])
    return matched.withColumnsRenamed({"probe": "name_key", "target": "matched_key"})


def similar_company_names(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return pairs of companies with identical or similar names on the as-of date.

    Matching runs on distinct names, which are then expanded into company pairs. The joins are
    salted by block so that the pairs for a common name are spread across many tasks.
    """
    settings = settings or Settings()
    companies, names = _load_current_names(spark, source, settings)
    num_blocks = ceil(col("companies") / BLOCK_SIZE)
    salted_companies = lookup_join(companies, names, ["key"], "inner").select(
        "key", pmod(xxhash64("company_id"), num_blocks).alias("block"), "company_id"
    )
    pairs = _find_similar_name_pairs(names)
    for side in "ab":
        last_block = ceil(col(f"companies_{side}") / BLOCK_SIZE) - 1
        salted_pairs = pairs.withColumn(
            f"block_{side}", explode(sequence(lit(0), last_block))
        )
        join_keys = [f"key_{side}", f"block_{side}"]
        pairs = repartition_for_parallelism(salted_pairs, join_keys).join(
            _suffix_columns(salted_companies, side), join_keys
        )
    id_cols = ("company_id_a", "company_id_b")
    return pairs.where(
        (col("distance") > 0) | (col(id_cols[0]) < col(id_cols[1]))
    ).select(
        least(*id_cols).alias(id_cols[0]),
        greatest(*id_cols).alias(id_cols[1]),
        "distance",
    )


def confusable_names(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return the name pairs used by ``similar_company_names``, with a company count per name.

    A name shared by many companies yields a single row, which scales better to large portfolios.
    """
    settings = settings or Settings()
    _, names = _load_current_names(spark, source, settings)
    return _find_similar_name_pairs(names).withColumnsRenamed(
        {"key_a": "name_key_a", "key_b": "name_key_b"}
    )


def _load_current_names(
    spark: SparkSession, source: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the as-of date's companies with their name ``key``, and the company count per key."""
    portfolio = read_table(spark, source, "portfolio")
    keyed = companies_on(
        portfolio, settings.as_of, name_key("companyname").alias("key")
    )
    companies = materialize(keyed, "companies").where(length("key") >= MIN_KEY_LENGTH)
    names = companies.groupBy("key").agg(count("*").alias("companies"))
    return companies, materialize(names, "names")


def _find_similar_name_pairs(names: DataFrame) -> DataFrame:
    fuzzy_matches = find_similar_texts(names.select("key"), None, MAX_EDITS).select(
        least("probe", "target").alias("key_a"),
        greatest("probe", "target").alias("key_b"),
        "distance",
    )
    exact_matches = names.where(col("companies") > 1).select("key", "key", lit(0))
    pairs = fuzzy_matches.union(exact_matches)
    for side in "ab":
        pairs = lookup_join(
            pairs, _suffix_columns(names, side), [f"key_{side}"], "inner"
        )
    return pairs


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*[f"{column}_{suffix}" for column in df.columns])
