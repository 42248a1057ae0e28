"""A hierarchical Pitman-Yor bigram model (Teh, 2006) with distributed training and scoring.

``ngrams`` handles counts and lookups, ``gibbs`` samples seating arrangements, and this module
averages predictions across samples. No word or bigram is pruned, and neither the vocabulary nor the
model is broadcast.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duetide.llm import arrays, ngrams, packets
from duetide.llm.gibbs import (
    WORD_SEATING_COLUMNS,
    RootRestaurant,
    Sample,
    SamplerConfig,
    draw_samples,
)
from duetide.llm.packets import Inbox, Packet
from duetide.llm.runtime import WIDE_ROW_PARQUET_OPTIONS, store, workspace
from duetide.llm.seating import Prior
from duetide.sources import files

CHUNK_BYTES = 8 << 20

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata needed by every task. ``roots`` has one entry per sample."""

    n_tokens: int
    word_shards: int
    pair_shards: int
    context_prior: Prior
    root_prior: Prior
    roots: list[RootRestaurant]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: counts and sampled seatings per word and per bigram, stored as packets."""

    words: DataFrame
    bigrams: DataFrame
    summary: ModelSummary

    def score(self, docs_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
        """Score the full ``text`` of every row, including duplicate rows and rows with null ids.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score``
        (unigram log10 probability with add-0.5 smoothing), ``score`` (model log10 probability, with
        each token's probability averaged over the samples) and ``perplexity``. Null or empty text
        is a single end-of-text token. Other columns are ignored. Empty input returns no rows.
        """
        summary = self.summary
        with workspace(docs_df.sparkSession) as persist:
            with_stats_df = ngrams.map_chunks_with_word_stats(
                store(ngrams.split_into_chunks(docs_df, chunk_bytes), "chunks"),
                self.words,
                summary.word_shards,
                lambda chunk_id, chunk: [Packet("chunk", chunk_id, chunk)],
            )
            chunks_df = persist(with_stats_df, "chunks")
        bigram_stats_df = ngrams.look_up_bigrams(
            chunks_df, self.bigrams, summary.pair_shards, ("count", "extra")
        )
        scores_df = packets.apply_per_shard(
            [chunks_df, bigram_stats_df],
            lambda _, inbox: _score_chunk(inbox, summary),
            _SCORES_SCHEMA,
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory so it can be loaded in another session."""
        self.words.write.options(**WIDE_ROW_PARQUET_OPTIONS).parquet(f"{path}/words")
        self.bigrams.write.options(**WIDE_ROW_PARQUET_OPTIONS).parquet(
            f"{path}/bigrams"
        )
        summary_json = json.dumps(asdict(self.summary))
        files.write_text(self.words.sparkSession, f"{path}/summary.json", summary_json)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    metadata = json.loads(files.read_text(spark, f"{path}/summary.json"))
    metadata |= {key: Prior(**metadata[key]) for key in ("context_prior", "root_prior")}
    metadata["roots"] = [RootRestaurant(*root) for root in metadata["roots"]]
    reader = spark.read.schema(packets.PACKET_SCHEMA)
    model_dfs = [reader.parquet(f"{path}/{name}") for name in ("words", "bigrams")]
    return LanguageModel(*model_dfs, ModelSummary(**metadata))


def fit_language_model(
    docs_df: DataFrame,
    config: SamplerConfig = SamplerConfig(),
    chunk_bytes: int = CHUNK_BYTES,
    shard_tokens: int = 1 << 20,
) -> LanguageModel:
    """Fit the model on the full ``text`` of every row of ``docs_df``, including duplicates.

    The result is independent of row order and partitioning. Empty input gives an empty vocabulary,
    with probability 1 for the unknown token. There is one pair shard per ``shard_tokens`` tokens
    and one word shard per ``4 * shard_tokens`` tokens.
    """
    with workspace(docs_df.sparkSession) as persist:
        with workspace(docs_df.sparkSession) as persist_counts:
            chunks_df = store(ngrams.split_into_chunks(docs_df, chunk_bytes), "chunks")
            _, n_tokens = packets.collect_totals(
                packets.filter_by_kind(chunks_df, "listed"), "count"
            )
            shard_counts = (
                n_tokens // (4 * shard_tokens) + 1,
                n_tokens // shard_tokens + 1,
            )
            words_df = persist_counts(
                ngrams.count_words(chunks_df, shard_counts[0]), "words"
            )
            bigrams_df = persist_counts(
                ngrams.count_bigrams(chunks_df, words_df, *shard_counts), "bigrams"
            )
        samples = draw_samples(words_df, bigrams_df, shard_counts[0], config)
        roots = [sample.root for sample in samples]
        return LanguageModel(
            persist(_with_seatings(words_df, samples), "words"),
            persist(_with_extra_tables(bigrams_df, samples), "bigrams"),
            ModelSummary(n_tokens, *shard_counts, config.contexts, config.root, roots),
        )


def _with_seatings(words_df: DataFrame, samples: list[Sample]) -> DataFrame:
    """Add each sample's seating counts to the word packets.

    Samples are stored separately because a prediction multiplies the statistics of two words.
    """
    sample_ids = list(map(str, range(len(samples))))

    def merge_seatings(shard: int, inbox: Inbox) -> Iterator[Packet]:
        word_columns = {name: inbox["words"][name] for name in ("hash", "count")}
        seating_columns = {
            name + sample_id: inbox[sample_id][name]
            for sample_id in sample_ids
            for name in WORD_SEATING_COLUMNS
        }
        yield Packet("words", shard, word_columns | seating_columns)

    seating_dfs = [
        sample.seating.withColumn("kind", lit(sample_id))
        for sample_id, sample in zip(sample_ids, samples)
    ]
    return packets.exchange([words_df, *seating_dfs], merge_seatings)


def _with_extra_tables(bigrams_df: DataFrame, samples: list[Sample]) -> DataFrame:
    """Add ``extra``, each bigram's table count minus one, summed over the samples.

    The sum is sufficient because predictions are linear in a bigram's table count.
    """
    n_samples = len(samples)

    def merge_table_counts(shard: int, inbox: Inbox) -> Iterator[Packet]:
        bigram_columns = {
            name: inbox["bigrams"][name] for name in ("context", "word", "count")
        }
        extra_tables = np.zeros_like(bigram_columns["count"])
        is_repeated = bigram_columns["count"] > 1
        tables = inbox["tables"]["tables"].reshape(n_samples, is_repeated.sum())
        extra_tables[is_repeated] = (tables - 1).sum(axis=0)
        yield Packet("bigrams", shard, {**bigram_columns, "extra": extra_tables})

    return packets.exchange(
        [bigrams_df, *[sample.tables for sample in samples]], merge_table_counts
    )


def _score_chunk(inbox: Inbox, summary: ModelSummary) -> pa.Table:
    chunk = inbox["chunk"]
    bigram_stats = inbox["found"]
    prior = summary.context_prior
    bigrams = ngrams.extract_bigrams(chunk)
    word_counts = chunk["count"]
    n_samples = len(summary.roots)

    bigram_probs = np.zeros(len(bigrams.word))
    for sample_id, root in enumerate(summary.roots):
        context_tables, customers, tables = (
            chunk.get(f"{name}{sample_id}", np.zeros_like(word_counts))
            for name in WORD_SEATING_COLUMNS
        )
        # The customer count of a word's context restaurant equals the word's frequency.
        backoff_weights = prior.parent_share(context_tables, word_counts) / n_samples
        root_probs = root.predict(summary.root_prior, customers, tables)
        bigram_probs += backoff_weights[bigrams.context] * root_probs[bigrams.word]

    known_indices, shard_ids, _ = ngrams.known_bigrams(
        chunk, bigrams, summary.pair_shards
    )
    lookup_indices = known_indices[arrays.sort_with_indices(shard_ids)[1]]
    mean_tables = (bigram_stats["count"] > 0) + bigram_stats["extra"] / n_samples
    context_counts = word_counts[bigrams.context[lookup_indices]]
    bigram_probs[lookup_indices] += prior.own_share(
        bigram_stats["count"], mean_tables, context_counts
    )

    unigram_probs = (word_counts + 0.5) / (
        summary.n_tokens + 0.5 * (summary.roots[0].words + 1)
    )
    lengths, tokens = chunk["length"], chunk["token"]
    return pa.table(
        {
            "doc_id": pa.array(chunk["doc_id"], mask=chunk["no_id"] > 0),
            "n_tokens": lengths,
            "n_known": arrays.segment_sums((word_counts > 0)[tokens], lengths),
            "base_score": arrays.segment_sums(np.log10(unigram_probs)[tokens], lengths),
            "score": arrays.segment_sums(
                np.log10(bigram_probs)[bigrams.of_token], lengths
            ),
        }
    )
