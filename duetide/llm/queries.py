"""Queries that run each operator with production parameters on a full table under ``source``.

Results contain digests instead of texts and token ids, so runs are cheap to compare.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, lit, sha2, size

from duetide.llm import byte_bpe
from duetide.llm.chats import format_chats
from duetide.llm.language_model import fit_language_model
from duetide.llm.mixing import MixConfig, plan_mix, prose_quality, word_count
from duetide.llm.near_dedup import cluster_near_duplicates
from duetide.llm.pseudonyms import pseudonymize_text
from duetide.llm.repetition import measure_repetition
from duetide.llm.runtime import prepare_session
from duetide.llm.search import quantize, top_k
from duetide.llm.substring_dedup import remove_repeated_substrings
from duetide.llm.token_files import read_token_files, write_token_files
from duetide.llm.word_tokens import encode_token_ids
from duetide.sources.scratch import scratch_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Spark redacts settings with "secret" in their name wherever it lists the configuration.
KEY_SETTING = "spark.duetide.pseudonyms.secret"
_PUBLIC_DEMO_KEY = "public key for trial runs"

_log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Prepare the session for the operators and read a Parquet table from ``source``."""
    prepare_session(spark)
    return spark.read.parquet(f"{source}/{table}.parquet")


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the configured secret key, or log a warning and fall back to the public demo key."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", KEY_SETTING
        )
    return key or _PUBLIC_DEMO_KEY


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(
        vectors.where(col("vec_id") % 100 == 0), vectors, k=10, exclude_own_id=True
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_corpus_table(spark, source, "documents")
    return plan_mix(docs, DEFAULT_MIX_CONFIG, word_count("text"), prose_quality("text"))


def chat_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Format conversations as ChatML, dropping any that are a prefix of another."""
    return format_chats(read_corpus_table(spark, source, "conversations"))


def pseudonymized_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's pseudonymized text and the PII types that were replaced."""
    docs = read_corpus_table(spark, source, "documents")
    result_struct = pseudonymize_text("text", get_pseudonym_key(spark))
    pseudonymized = docs.select("doc_id", inline(array(result_struct)))
    return pseudonymized.withColumn("n_findings", size("findings").cast("bigint"))


def token_file_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files to ``output`` and return an index of their documents."""
    docs = read_corpus_table(spark, source, "documents")
    output_dir = output or scratch_path(spark, "token-files")
    vocabulary_path = get_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    ids = encode_token_ids("text", vocabulary_path, END_OF_DOCUMENT, id_bytes=2)
    write_token_files(docs.select("doc_id", ids.alias("ids")), output_dir, id_bytes=2)
    stored_docs = read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's log10 probability under a model trained on an 80% split."""
    docs = read_corpus_table(spark, source, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = fit_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs = read_corpus_table(spark, source, "documents")
    round_trip = byte_bpe.round_trip(
        "text", get_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return docs.select("doc_id", round_trip.alias("coded")).select(
        "doc_id",
        byte_bpe.token_count("coded.ids").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def repetition_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(read_corpus_table(spark, source, "documents"))


def substring_removals(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and return per-document statistics."""
    docs = read_corpus_table(spark, source, "documents")
    return remove_repeated_substrings(docs, min_length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return cluster_near_duplicates(read_corpus_table(spark, source, "documents"))
