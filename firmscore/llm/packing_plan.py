"""Sequence packing plans from a histogram of piece lengths, using the configuration linear program.

A configuration is a list of lengths that fit in one sequence. The linear program (LP) chooses how
often to use each one to cover all pieces with the fewest sequences (Gilmore and Gomory, 1961). It
is solved approximately by multiplicative weights (Plotkin, Shmoys and Tardos, 1995). Every length
has a price. Each iteration solves a knapsack problem to find the configuration with the highest
total price, increases its usage by a small step, and decays the prices of its lengths.

Time and memory depend on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# The contents of one sequence, as (length, number of copies) pairs.
Configuration = tuple[tuple[int, int], ...]

# Maximum fraction of the pieces of any length that one step covers.
_STEP_SIZE = 0.25


class PricingSchedule(NamedTuple):
    """Parameters for price initialization and decay.

    The initial price is length ** `premium`, since long pieces are the hardest to place. A price
    decays by a total factor of exp(-`decay`) as its length is covered. Prices only decrease, so a
    stale knapsack table remains an upper bound, and is reused as long as it yields configurations
    within `tolerance` of its optimum (Fleischer, 2000).
    """

    premium: float
    decay: float
    tolerance: float


# Tried in order, fastest first, until a plan reaches the lower bound implied by the token count.
_PRICING_SCHEDULES = (
    PricingSchedule(1.1, 0.2, 0.01),
    PricingSchedule(1.0, 0.02, 0.001),
    PricingSchedule(1.05, 0.02, 0.003),
)


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, with exactly one slot for every piece.

    `histogram[n]` is the number of pieces of length n, for n from 0 to the capacity.
    `histogram[0]` must be 0.
    """
    capacity, plans = len(histogram) - 1, []
    lower_bound = -(-int(histogram @ np.arange(capacity + 1)) // capacity)
    for pricing in _PRICING_SCHEDULES:
        solution = solve_relaxation(histogram, pricing)
        # The final iterations have few lengths to choose from. Their pieces are often better used
        # to fill gaps after rounding, so try both with and without the underfilled configurations.
        full_configs = {
            config: amount
            for config, amount in solution.items()
            if count_configuration_tokens(config) == capacity
        }
        plans += [
            _round_solution(solution, histogram),
            _round_solution(full_configs, histogram),
        ]
        if min(map(Counter.total, plans)) == lower_bound:
            break
    return min(plans, key=Counter.total)


def solve_relaxation(
    histogram: np.ndarray, pricing: PricingSchedule
) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover the histogram (the LP relaxation)."""
    uncovered = histogram.astype(float)
    prices = np.where(histogram > 0, np.arange(len(histogram)) ** pricing.premium, 0.0)
    solution: dict[Configuration, float] = defaultdict(float)
    while prices.any():
        table = build_knapsack_table(prices)
        is_fresh = True
        while prices.any():
            configuration = _find_max_price_configuration(table, prices, histogram)
            total_price = sum(
                prices[length] * copies for length, copies in configuration
            )
            if not is_fresh and total_price < (1 - pricing.tolerance) * table[-1]:
                break
            is_fresh = False
            amount = min(
                min(max(_STEP_SIZE * histogram[length], 1), uncovered[length]) / copies
                for length, copies in configuration
            )
            solution[configuration] += amount
            for length, copies in configuration:
                uncovered[length] -= amount * copies
                prices[length] *= np.exp(
                    -pricing.decay * amount * copies / histogram[length]
                )
                if uncovered[length] <= 1e-9 * histogram[length]:
                    prices[length] = 0
    return solution


def build_knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Build the unbounded knapsack table, holding the maximum total price for each capacity.

    The optimum is either a single piece or the sum of the optima for two smaller capacities.
    """
    table = np.maximum.accumulate(prices)
    for capacity in range(2, len(prices)):
        half = capacity // 2
        split_prices = (
            table[1 : half + 1] + table[capacity - 1 : capacity - half - 1 : -1]
        )
        table[capacity] = max(table[capacity], split_prices.max())
    return table


def _find_max_price_configuration(
    table: np.ndarray, prices: np.ndarray, histogram: np.ndarray
) -> Configuration:
    """Backtrack through the table at current prices, capping each length at its histogram count."""
    free_space, selected = len(table) - 1, Counter()
    prices = np.where(prices > 0, prices, -np.inf)
    while length := int((prices[: free_space + 1] + table[free_space::-1]).argmax()):
        selected[length] += 1
        free_space -= length
        if selected[length] == histogram[length]:
            prices[length] = -np.inf
    return tuple(sorted(selected.items(), reverse=True))


def _round_solution(
    solution: dict[Configuration, float], histogram: np.ndarray
) -> Counter[Configuration]:
    """Round a fractional solution to an integer plan.

    All counts are rounded down, then those with the largest fractional parts are rounded up while
    enough pieces remain. Leftover pieces are packed by best-fit decreasing.
    """
    floor_counts = [
        (configuration, int(amount)) for configuration, amount in solution.items()
    ]
    by_fraction = sorted(
        solution, key=lambda configuration: solution[configuration] % 1, reverse=True
    )
    increments = [
        (configuration, 1)
        for configuration in by_fraction
        if solution[configuration] % 1 >= 0.5
    ]
    plan, remaining = Counter(), histogram.copy()
    for configuration, n_requested in floor_counts + increments:
        if n_allocated := min(
            n_requested,
            *(int(remaining[length]) // copies for length, copies in configuration),
        ):
            plan[configuration] += n_allocated
            for length, copies in configuration:
                remaining[length] -= n_allocated * copies
    return pack_best_fit_decreasing(remaining, plan)


def pack_best_fit_decreasing(
    histogram: np.ndarray, initial_plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Extend `initial_plan` by adding each piece, longest first, to the fullest sequence it fits.

    Sequences with the same configuration are processed as one group, regardless of their number.
    """
    capacity = len(histogram) - 1
    groups = sorted(
        (capacity - count_configuration_tokens(config), config, n)
        for config, n in initial_plan.items()
    )
    groups.append((capacity, (), int(histogram.sum())))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, config, n_sequences = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // copies)
            insort(
                groups,
                (free_space - copies * length, (*config, (length, copies)), n_filled),
            )
            if n_sequences > n_filled:
                insort(groups, (free_space, config, n_sequences - n_filled))
            n_remaining -= n_filled * copies
    plan = Counter()
    for _, config, n_sequences in groups:
        if config:
            plan[config] += n_sequences
    return plan


def count_configuration_tokens(configuration: Configuration) -> int:
    """Return the number of tokens in a sequence with this configuration."""
    return sum(length * copies for length, copies in configuration)
