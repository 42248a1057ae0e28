"""Blocked Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

With discount ``d`` and strength ``s``, a restaurant that seats the ``c`` customers of each dish at
``t`` tables, ``T`` in total, has a probability proportional to

    d^T Gamma(s / d + T)  x  product over dishes of  S(c, t) P(dish)^t

where ``P`` is the parent distribution and the generalized Stirling number ``S`` sums over all
ways to seat ``c`` customers at ``t`` tables (Teh, 2006; Buntine and Hutter, 2012). Writing the
Gamma function as an integral introduces an auxiliary rate per restaurant. Dishes are conditionally
independent given that rate, so they can be resampled in separate tasks at any restaurant size.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from duetide.llm.arrays import sort_with_indices, run_start_mask

# Maximum customers per dish for which the table count distribution is computed exactly.
MAX_TABULATED_CUSTOMERS = 128


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def own_share(
        self, customers: np.ndarray, tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the probability that a new customer joins an existing table with this dish."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def parent_share(
        self, total_tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the backoff weight: the probability of a new table with a dish from the parent."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def draw_rates(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary rate given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a new table count for each dish.

        A dish's weight is its restaurant's rate times its parent probability. The cost per dish
        stops growing at ``MAX_TABULATED_CUSTOMERS``, so frequent n-grams do not cause stragglers.
        """
        tables = np.ones(len(customers), np.int64)
        sizes, order = sort_with_indices(
            np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1)
        )
        starts = np.flatnonzero(run_start_mask(sizes))
        for size, dishes in zip(sizes[starts], np.split(order, starts[1:])):
            if size > MAX_TABULATED_CUSTOMERS:
                tables[dishes] += _approximate_extra_tables(
                    customers[dishes], weights[dishes], self.discount, rng
                )
            elif size > 1:
                log_stirling = _log_stirling(self.discount)[size, 1 : size + 1, None]
                logits = log_stirling + np.arange(size)[:, None] * np.log(
                    weights[dishes]
                )
                cdf = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
                tables[dishes] += (cdf < rng.random(len(dishes)) * cdf[-1]).sum(axis=0)
        return tables


@cache
def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate log generalized Stirling numbers, indexed by customer count and table count.

    In the recurrence, a new customer opens a table or joins one with weight ``size - discount``.
    """
    log_s = np.full((MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1), -np.inf)
    log_s[1, 1] = 0
    for customers in range(1, MAX_TABULATED_CUSTOMERS):
        tables = np.arange(1, customers + 1)
        join_term = log_s[customers, tables] + np.log(customers - discount * tables)
        log_s[customers + 1, tables] = np.logaddexp(
            join_term, log_s[customers, tables - 1]
        )
        log_s[customers + 1, customers + 1] = 0
    return log_s


def _approximate_extra_tables(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first from a moment-matched binomial.

    The mean and variance are the first two derivatives of the log normalizer with respect to the
    log weight. The normalizer uses the saddle point of the Stirling numbers' generating function.
    """
    extra_customers, step = customers - 1, 0.05
    perturbed_weights = weights * np.exp([[-step], [0], [step]])
    means, explained_vars, log_vars = _saddle_point(
        extra_customers, perturbed_weights, discount
    )
    lower, center, upper = log_vars
    mean = np.clip(means[1] - (upper - lower) / (4 * step), 1e-12, extra_customers)
    variance = (
        means[1] - explained_vars[1] - (upper - 2 * center + lower) / (2 * step**2)
    )
    trials = np.maximum(
        np.rint(mean / np.clip(1 - variance / mean, 1e-3, 1)), np.ceil(mean)
    )
    return np.minimum(
        rng.binomial(trials.astype(np.int64), mean / trials), extra_customers
    )


def _saddle_point(
    extra_customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bisect for the table size tilt that gives ``extra_customers + 1`` expected customers.

    Returns the expected number of tables beyond the first, the part of its variance explained by
    the customer count, and the log variance of the customer count.
    """
    low, high = -60.0, 60.0
    for _ in range(50):
        mid = (low + high) / 2
        odds = np.exp(mid)
        mean_first = (1 - discount) * odds
        mean_rest = weights * odds / (1 + odds) ** discount
        above_target = mean_first + mean_rest > extra_customers
        low = np.where(above_target, low, mid)
        high = np.where(above_target, mid, high)
    variance = mean_first * (1 + odds) + mean_rest * (1 + mean_first)
    tables = -np.expm1(-discount * np.log1p(odds)) * weights / discount
    return tables, mean_rest**2 / variance, np.log(variance)
