"""Sampling of per-dish table counts in the Pitman-Yor Chinese restaurant process.

The conditional probability that ``c`` customers occupy ``t`` tables is proportional to
``S(c, t) * (discount * rate) ** t``, where ``S`` is the generalised Stirling number, the total weight of all such
seating arrangements (Teh, 2006).
"""

from __future__ import annotations

import numpy as np

from sightline.llm.arrays import changes

# The distribution is tabulated up to this many customers. Above it, the mean and variance come from a
# saddle-point approximation.
MAX_TABULATED_CUSTOMERS = 256

_BISECTION_STEPS = 40
# Use a normal approximation at or above this standard deviation, and a binomial one below it.
_NORMAL_APPROX_THRESHOLD = 4


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute ``log S(c, t)`` for ``c`` and ``t`` from 0 to ``max_customers``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0.0
    for n_customers in range(max_customers):
        log_stirling[n_customers + 1, 1:] = log_stirling[n_customers, :-1]
        tables = np.arange(1, n_customers + 1)
        log_join_weights = log_stirling[n_customers, tables] + np.log(
            n_customers - discount * tables
        )
        log_stirling[n_customers + 1, tables] = np.logaddexp(
            log_stirling[n_customers + 1, tables], log_join_weights
        )
    return log_stirling


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count for each dish: between 1 and its customer count, or 0 if it has no customers."""
    tables = np.minimum(customers, 1)
    rates = np.maximum(rates.astype(np.float64), np.finfo(np.float32).tiny)
    log_stirling = log_stirling_numbers(
        min(MAX_TABULATED_CUSTOMERS, int(customers.max(initial=0))), discount
    )
    small_dishes = np.flatnonzero(
        (customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS)
    )
    small_dishes = small_dishes[np.argsort(customers[small_dishes], kind="stable")]
    for dishes in np.split(
        small_dishes, np.flatnonzero(changes(customers[small_dishes]))
    )[1:]:
        count = customers[dishes[0]]
        logits = log_stirling[count, 1 : count + 1, None] + np.outer(
            np.arange(count), np.log(discount * rates[dishes])
        )
        cum_weights = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
        tables[dishes] = 1 + (
            cum_weights < rng.random(len(dishes)) * cum_weights[-1]
        ).sum(axis=0)
    if (is_large := customers > MAX_TABULATED_CUSTOMERS).any():
        tables[is_large] = 1 + _sample_additional_tables(
            customers[is_large] - 1, rates[is_large], discount, rng
        )
    return tables


def _sample_additional_tables(
    remaining_customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first customer's, using the saddle-point mean and variance.

    The table count is Poisson with heavy-tailed table sizes, conditioned on these tables and the first seating all
    ``remaining_customers``. The saddle point is the exponential tilt ``odds / (1 + odds)`` of the size distribution
    at which the expected total equals ``remaining_customers``.
    """
    low = np.full(len(remaining_customers), -60.0)
    high = np.full(len(remaining_customers), 60.0)
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        odds = np.exp(middle)
        expected_at_first = (1 - discount) * odds
        expected_at_others = rates * discount * odds * (1 + odds) ** -discount
        exceeds_target = expected_at_first + expected_at_others > remaining_customers
        low = np.where(exceeds_target, low, middle)
        high = np.where(exceeds_target, middle, high)
    mean = -rates * np.expm1(-discount * np.log1p(odds))
    customer_variance = expected_at_others * (
        1 + expected_at_first
    ) + expected_at_first * (1 + odds)
    success_prob = np.clip(expected_at_others**2 / customer_variance / mean, 1e-12, 1)
    trials = np.clip(np.ceil(mean / success_prob), 1, remaining_customers)
    binomial_samples = rng.binomial(
        trials.astype(np.int64), np.minimum(mean / trials, 1)
    )
    std_dev = np.sqrt(mean * (1 - success_prob))
    normal_samples = np.clip(
        np.rint(rng.normal(mean, std_dev)), 0, remaining_customers
    ).astype(np.int64)
    return np.where(
        std_dev < _NORMAL_APPROX_THRESHOLD, binomial_samples, normal_samples
    )
