"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through each dish's table count. The arrangements of ``c`` customers
at ``t`` tables have total weight ``S(c, t)``, a generalised Stirling number. Each table contributes a factor
``table_weight``: the restaurant's new-table mass times the dish's parent probability. The conditional distribution
of ``t`` is therefore proportional to ``S(c, t) * table_weight ** t`` (Teh, 2006), and one draw from it replaces
resampling each customer individually.
"""

import numpy as np

from tillcast.llm.arrays import mix64, runs

# Dishes with more customers are sampled in constant time from a saddle-point approximation of the distribution.
MAX_TABULATED_CUSTOMERS = 256


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Tabulate ``log S(c, t)`` up to ``max_customers`` by recurrence: each new customer opens a table or joins one."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for c in range(1, max_customers):
        previous_row = log_stirling[c, 1 : c + 1]
        log_stirling[c + 1, 1 : c + 1] = previous_row + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_stirling[c + 1, 2 : c + 2] = np.logaddexp(
            log_stirling[c + 1, 2 : c + 2], previous_row
        )
    return log_stirling


def _sample_large_table_counts(
    customers: np.ndarray, table_weight: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    The sizes of all tables but one approximately follow a Poisson process, tilted to match the customer count.
    """
    low = np.full(len(table_weight), -60.0)
    high = np.zeros(len(table_weight))
    for _ in range(50):
        mid = (low + high) / 2
        odds = np.expm1(-mid)
        first_occupancy = (1 - discount) * odds
        other_occupancy = table_weight * odds * np.exp(discount * mid)
        exceeds_total = first_occupancy + other_occupancy > customers - 1
        low = np.where(exceeds_total, mid, low)
        high = np.where(exceeds_total, high, mid)
    mean_other_tables = -table_weight * np.expm1(discount * mid) / discount
    # Conditioning on the customer count reduces the Poisson variance by this fraction, as in a binomial distribution.
    success_prob = (
        other_occupancy**2
        / (first_occupancy * (1 + odds) + other_occupancy * (1 + first_occupancy))
        / mean_other_tables
    )
    trials = np.maximum(
        np.rint(mean_other_tables / success_prob), np.ceil(mean_other_tables)
    )
    sampling_args = zip(
        seeds.tolist(),
        trials.astype(np.int64).tolist(),
        (mean_other_tables / trials).tolist(),
    )
    return np.minimum(
        [
            1 + np.random.default_rng(seed).binomial(*params)
            for seed, *params in sampling_args
        ],
        customers,
    )


def sample_table_counts(
    customers: np.ndarray, table_weight: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample a new table count for each dish. Each draw depends only on that dish's parameters and seed."""
    table_counts = np.minimum(customers, 1)
    log_stirling = log_stirling_numbers(discount, MAX_TABULATED_CUSTOMERS)
    small_dishes = np.flatnonzero(
        (customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS)
    )
    small_dishes = small_dishes[
        np.argsort(customers[small_dishes].astype(np.int16), kind="stable")
    ]
    for start, size in zip(*runs(customers[small_dishes])):
        count = customers[small_dishes[start]]
        for dishes in np.array_split(
            small_dishes[start : start + size], 1 + (size * count >> 20)
        ):
            log_weights = log_stirling[count, 1 : count + 1, None] + np.arange(count)[
                :, None
            ] * np.log(table_weight[dishes])
            cumulative = np.cumsum(
                np.exp(log_weights - log_weights.max(axis=0)), axis=0
            )
            uniform = (mix64(seeds[dishes]) >> 11) / 2.0**53
            table_counts[dishes] += np.sum(
                cumulative[:-1] < uniform * cumulative[-1], axis=0
            )
    large_dishes = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    table_counts[large_dishes] = _sample_large_table_counts(
        customers[large_dishes],
        table_weight[large_dishes],
        discount,
        seeds[large_dishes],
    )
    return table_counts
