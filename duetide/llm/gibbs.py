"""Gibbs sampling for a bigram model's Chinese restaurant process, over sharded corpus counts.

Each context word has a restaurant for the words that follow it, and each of its tables contributes
one customer to a shared root restaurant. A sweep resamples the root in the word shards, then all
contexts in parallel in the pair shards with the root held fixed. This approximates a sequential
sweep, following the distributed sampler of Newman, Asuncion, Smyth and Welling (2009).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from duetide.llm.arrays import group_sums, sort_with_indices
from duetide.llm.packets import (
    Columns,
    Inbox,
    Packet,
    partition_by_shard,
    exchange,
    map_packets,
    filter_by_kind,
    collect_totals,
)
from duetide.llm.runtime import store
from duetide.llm.seating import Prior

# Per-word counts from a sweep: tables in its context restaurant, customers and tables in the root.
WORD_SEATING_COLUMNS = ("own_tables", "customers", "tables")

_BIGRAM_SIDES = ("context", "word")


@dataclass(frozen=True)
class SamplerConfig:
    """Context and root priors, and the number of burn-in sweeps and retained samples."""

    contexts: Prior = Prior(discount=0.85, strength=5.0)
    root: Prior = Prior(discount=0.65, strength=100.0)
    burn_in: int = 4
    samples: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 1 or self.samples < 1:
            raise ValueError("burn_in and samples must be at least 1")


class RootRestaurant(NamedTuple):
    """Total counts for the root restaurant.

    The base distribution is uniform over the vocabulary plus one unknown token.
    """

    words: int
    customers: int
    tables: int

    def predict(
        self, prior: Prior, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return each word's predictive probability given its root customer and table counts."""
        base_prob = prior.parent_share(self.tables, self.customers) / (self.words + 1)
        return prior.own_share(customers, tables, self.customers) + base_prob


class Sample(NamedTuple):
    """The result of one sweep: ``tables`` per repeated bigram and ``seating`` counts per word."""

    tables: DataFrame
    seating: DataFrame
    root: RootRestaurant


def draw_samples(
    words_df: DataFrame, bigrams_df: DataFrame, word_shards: int, config: SamplerConfig
) -> list[Sample]:
    """Run the Gibbs chain and return the samples drawn after burn-in.

    A singleton bigram always has one table, so only repeated bigrams are resampled.
    """
    initial_df = store(
        map_packets(bigrams_df, _GibbsChain(config, word_shards).set_up), "seats"
    )
    repeated_df, requests_df, context_seating_df = (
        filter_by_kind(initial_df, kind) for kind in ("repeated", "wanted", "sums")
    )
    singletons_df = store(
        exchange(
            [words_df, filter_by_kind(initial_df, "single")], _aggregate_singletons
        ),
        "singles",
    )
    (n_words,) = collect_totals(words_df)
    root = RootRestaurant(n_words, n_words, n_words)
    samples = []
    for sweep in range(config.burn_in + config.samples):
        chain = _GibbsChain(config, word_shards, sweep, root)
        if samples:
            rates_df = exchange([samples[-1].seating, requests_df], chain.draw_rates)
            context_seating_df = exchange([repeated_df, rates_df], chain.seat_contexts)
        sweep_df = store(
            exchange([singletons_df, context_seating_df], chain.seat_root), "sweep"
        )
        seating_df = filter_by_kind(sweep_df, "seating")
        root = RootRestaurant(*collect_totals(seating_df, "customers", "tables"))
        samples.append(Sample(filter_by_kind(sweep_df, "tables"), seating_df, root))
    return samples[config.burn_in :]


@dataclass(frozen=True)
class _GibbsChain:
    """Per-shard steps of one Gibbs sweep. ``root`` holds the totals from the previous sweep."""

    sampler: SamplerConfig
    word_shards: int
    sweep: int = 0
    root: RootRestaurant = RootRestaurant(0, 0, 0)

    def set_up(self, shard: int, bigrams: Columns) -> Iterator[Packet]:
        singletons = self._localized(bigrams, bigrams["count"] == 1)
        repeated = self._localized(bigrams, bigrams["count"] > 1)
        initial_tables = np.rint(
            repeated["count"] ** self.sampler.contexts.discount
        ).astype(np.int64)
        yield Packet("repeated", shard, repeated)
        yield from partition_by_shard("wanted", repeated["home"], row=repeated["row"])
        yield from self._sums_by_word("single", singletons, singletons["count"])
        yield from self._sums_by_word("sums", repeated, initial_tables)

    def draw_rates(self, shard: int, inbox: Inbox) -> Iterator[Packet]:
        """Send each requested word's sampled context rate and root probability to pair shards."""
        seating = inbox["seating"]
        requests = inbox["wanted"]
        rates = self.sampler.contexts.draw_rates(
            seating["own_tables"], self._chance(0, shard)
        )
        root_probs = self.root.predict(
            self.sampler.root, seating["customers"], seating["tables"]
        )
        bits = np.array([rates, root_probs], np.float32).view(np.int32)[
            :, requests["row"]
        ]
        return partition_by_shard(
            "rates", requests["sender"], **dict(zip(_BIGRAM_SIDES, bits))
        )

    def seat_contexts(self, shard: int, inbox: Inbox) -> Iterator[Packet]:
        repeated = inbox["repeated"]
        prior = self.sampler.contexts
        weights = np.ones(len(repeated["count"]))
        for side in _BIGRAM_SIDES:
            weights *= (
                inbox["rates"][side].astype(np.int32).view(np.float32)[repeated[side]]
            )
        tables = prior.draw_tables(repeated["count"], weights, self._chance(1, shard))
        # Route the table counts through a word shard so the whole sweep is stored in one step.
        yield Packet("tables", shard % self.word_shards, {"tables": tables})
        yield from self._sums_by_word("sums", repeated, tables)

    def seat_root(self, shard: int, inbox: Inbox) -> Iterator[Packet]:
        singleton_sums = inbox["fixed"]
        repeated_sums = inbox["sums"]
        prior = self.sampler.root
        n_words = len(singleton_sums["context"])
        context_tables, customers = (
            singleton_sums[side]
            + group_sums(repeated_sums["row"], repeated_sums[side], n_words)
            for side in _BIGRAM_SIDES
        )
        # The root has a single rate, so every shard samples it with the same seed.
        weight = prior.draw_rates(self.root.tables, self._chance(2, 0)) / (
            self.root.words + 1
        )
        tables = prior.draw_tables(
            customers, np.full(n_words, weight), self._chance(3, shard)
        )
        yield Packet(
            "seating",
            shard,
            dict(zip(WORD_SEATING_COLUMNS, (context_tables, customers, tables))),
        )
        yield from partition_by_shard(
            "tables", inbox["tables"]["sender"], tables=inbox["tables"]["tables"]
        )

    def _chance(self, step: int, shard: int) -> np.random.Generator:
        """Return a deterministically seeded RNG so that task retries draw the same values."""
        return np.random.default_rng([self.sampler.seed, self.sweep, step, shard])

    def _localized(self, bigrams: Columns, mask: np.ndarray) -> Columns:
        """Encode the selected bigrams as indices into a local vocabulary sorted by word shard."""
        id_pairs = np.stack([bigrams[side][mask] for side in _BIGRAM_SIDES])
        word_ids, inverse_indices = np.unique(id_pairs, return_inverse=True)
        rows, shard_ids = np.divmod(word_ids - 1, self.word_shards)
        shard_ids, order = sort_with_indices(shard_ids)
        sides = dict(
            zip(
                _BIGRAM_SIDES,
                sort_with_indices(order)[1][inverse_indices.reshape(id_pairs.shape)],
            )
        )
        return {
            "count": bigrams["count"][mask],
            **sides,
            "home": shard_ids,
            "row": rows[order],
        }

    @staticmethod
    def _sums_by_word(
        kind: str, bigrams: Columns, tables: np.ndarray
    ) -> Iterator[Packet]:
        sums = {
            side: group_sums(bigrams[side], tables, len(bigrams["row"]))
            for side in _BIGRAM_SIDES
        }
        return partition_by_shard(kind, bigrams["home"], row=bigrams["row"], **sums)


def _aggregate_singletons(shard: int, inbox: Inbox) -> Iterator[Packet]:
    singletons = inbox["single"]
    n_words = len(inbox["words"]["count"])
    sums = {
        side: group_sums(singletons["row"], singletons[side], n_words)
        for side in _BIGRAM_SIDES
    }
    yield Packet("fixed", shard, sums)
