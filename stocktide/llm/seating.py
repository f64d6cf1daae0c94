"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process, represented by table counts per dish.

With discount d and strength s, a restaurant whose dishes each have c customers at t tables has probability
proportional to Gamma(s / d + sum(t)) * product(S(c, t) * (d * parent(dish)) ** t), where S are the generalized
Stirling numbers (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). An auxiliary gamma variable
per restaurant, its new-table rate, replaces the first factor. The dishes are conditionally independent given that
rate, so their table counts can be resampled in parallel on any number of machines.
"""

import math

import numpy as np

# Table counts for dishes with up to this many customers are sampled from the exact conditional distribution.
MAX_EXACT_CUSTOMERS = 256
# Candidate values for the strength parameter, with a uniform prior.
STRENGTH_GRID = 2 ** (np.arange(-8, 81) / 4)


def sample_new_table_rates(
    tables: np.ndarray, strength: float, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's new-table rate given its total table count."""
    return discount * rng.standard_gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray,
    rates: np.ndarray | float,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count. Its rate is the restaurant's new-table rate times its parent probability."""
    rates = np.broadcast_to(np.maximum(rates, 1e-300), customers.shape)
    tables = np.minimum(customers, 1)
    exact_indexes = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    approx_mask = customers > MAX_EXACT_CUSTOMERS
    exact_indexes = exact_indexes[
        np.argsort(customers[exact_indexes].astype(np.int16), kind="stable")
    ]
    counts, group_starts = np.unique(customers[exact_indexes], return_index=True)
    stirling = log_stirling(counts.max(initial=0), discount)
    for count, dishes in zip(counts, np.split(exact_indexes, group_starts[1:])):
        log_weights = stirling[count, 1 : count + 1, None] + np.outer(
            np.arange(1, count + 1), np.log(rates[dishes])
        )
        cum_weights = np.cumsum(
            np.exp(np.maximum(log_weights - log_weights.max(axis=0), -50)), axis=0
        )
        tables[dishes] = 1 + (
            cum_weights < rng.random(len(dishes)) * cum_weights[-1]
        ).sum(axis=0)
    tables[approx_mask] = _sample_table_counts_approx(
        customers[approx_mask], rates[approx_mask], discount, rng
    )
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t) for c up to ``max_customers``. S is the total weight of seating c customers at t tables."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(log_s, 0)
    for count in range(1, max_customers):
        existing_table_term = log_s[count, 1 : count + 1] + np.log(
            count - discount * np.arange(1, count + 1)
        )
        log_s[count + 1, 1 : count + 1] = np.logaddexp(
            existing_table_term, log_s[count, :count]
        )
    return log_s


def strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log-likelihoods over ``STRENGTH_GRID`` from restaurant totals. They are additive across restaurants."""

    def sum_log_rising_factorials(bases: np.ndarray, totals: np.ndarray) -> np.ndarray:
        values, counts = np.unique(totals, return_counts=True)
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        return (log_gamma(bases[:, None] + values) - log_gamma(bases[:, None])) @ counts

    return sum_log_rising_factorials(
        STRENGTH_GRID / discount, tables
    ) - sum_log_rising_factorials(STRENGTH_GRID, customers)


def sample_strength(log_likelihoods: np.ndarray, rng: np.random.Generator) -> float:
    """Sample a value from ``STRENGTH_GRID`` with probability proportional to its likelihood."""
    return float(
        STRENGTH_GRID[np.argmax(log_likelihoods + rng.gumbel(size=len(STRENGTH_GRID)))]
    )


def _sample_table_counts_approx(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts from a binomial matched to the conditional's saddle-point mean and variance.

    The generating function of the seating arrangements is exp(rate * (1 - (1 - z) ** d) / d). Its saddle point is
    found by bisection on the odds z / (1 - z). The cost is independent of the customer count.
    """
    low = np.full(len(customers), -60.0)
    high = np.full(len(customers), 600.0)
    for _ in range(50):
        mid = (low + high) / 2
        exceeds_target = np.log(rates) + mid - discount * np.logaddexp(0, mid) > np.log(
            customers
        )
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    odds = np.exp(low)
    mean = -rates / discount * np.expm1(-discount * np.log1p(odds))
    success_prob = np.clip(customers / (1 + (1 - discount) * odds) / mean, 1e-6, 1)
    trials = np.maximum(np.rint(mean / success_prob), 1).astype(np.int64)
    # The count is at least 1 because the first customer always starts a new table.
    return np.minimum(1 + rng.binomial(trials - 1, success_prob), customers)
