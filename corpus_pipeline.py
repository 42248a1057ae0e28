"""Pipeline from raw documents to token ids: filter, deduplicate, pseudonymize, mix and tokenize.

Each stage takes the Spark session, the previous stage's full output, and the source directory.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from duetide.llm import byte_bpe, queries
from duetide.llm.mixing import mix_sources, prose_quality, word_count
from duetide.llm.near_dedup import drop_near_duplicates
from duetide.llm.pseudonyms import pseudonymize
from duetide.llm.repetition import drop_repetitive
from duetide.llm.runtime import prepare_session, store


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, empty, short or repetitive text. Rows are checked independently."""
    prepare_session(spark)
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Rows with a null id or no words are always kept.
    """
    prepare_session(spark)
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and update ``n_chars`` if present. Preserves all rows and null texts."""
    pseudonymized_df = pseudonymize(docs, queries.get_pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the default source mix.

    A null source is treated as its own source. Documents with no words are dropped.
    """
    return mix_sources(
        docs, queries.DEFAULT_MIX_CONFIG, word_count("text"), prose_quality("text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and a round-trip check for every row.

    Duplicate rows are encoded separately. Null or empty text produces no token ids.
    """
    prepare_session(spark)
    encoded = byte_bpe.round_trip(
        "text", queries.get_vocabulary_path(queries.BYTE_VOCABULARY)
    )
    return docs.select("doc_id", "text", encoded.alias("coded")).select(
        "doc_id",
        byte_bpe.token_count("coded.ids").alias("n_tokens"),
        "coded.ids",
        (col("coded.decoded") == coalesce("text", lit(""))).alias("decodes_exactly"),
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("near_dedup", deduplicate),
    ("pii", hide_personal_data),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
