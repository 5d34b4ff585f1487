"""Choose packing strategies and their repeat counts by non-negative least squares (Krell et al., 2021).

Planning uses only a histogram of lengths, so its cost does not depend on the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import combinations_with_replacement

import numpy as np

PackingStrategy = tuple[int, ...]
"""The piece lengths that make up one sequence, longest first."""


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, max_depth: int = 3
) -> list[tuple[PackingStrategy, int]]:
    """Return strategies that fit within `capacity`, with repeat counts that cover the length `histogram` exactly.

    Least squares selects from all strategies of up to `max_depth` pieces that need no padding. The resulting counts
    are rounded and capped by the available pieces. The rest is packed greedily, longest first, with no depth limit.
    """
    remaining, plan = +Counter(histogram), []

    def add_strategy(strategy: PackingStrategy, max_repeats: float) -> None:
        required = Counter(strategy)
        if repeats := int(
            min(
                max_repeats,
                *(remaining[length] // count for length, count in required.items()),
            )
        ):
            plan.append((strategy, repeats))
            remaining.subtract(
                {length: count * repeats for length, count in required.items()}
            )

    lengths = sorted(remaining)
    if strategies := list(_generate_exact_strategies(lengths, capacity, max_depth)):
        packing_matrix = np.zeros((len(lengths), len(strategies)))
        for column, strategy in enumerate(strategies):
            np.add.at(packing_matrix[:, column], np.searchsorted(lengths, strategy), 1)
        # Weight the residuals by length: a long leftover piece costs more padding than a short one.
        weights = np.sqrt(lengths)
        solution = non_negative_least_squares(
            packing_matrix * weights[:, None],
            weights * [remaining[length] for length in lengths],
        )
        for column in np.argsort(-solution, kind="stable")[
            : np.count_nonzero(solution)
        ]:
            add_strategy(strategies[column], round(solution[column]))

    while remaining := +remaining:
        add_strategy(_build_greedy_strategy(remaining, capacity), np.inf)
    return plan


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes the norm of `matrix @ x - target`, by the Lawson-Hanson active-set method."""
    normal_rhs = matrix.T @ target
    passive_set, values = np.zeros(0, np.int64), np.zeros(0)
    for _ in range(10 * len(target)):
        neg_gradient = normal_rhs - matrix.T @ (matrix[:, passive_set] @ values)
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= 1e-9 * np.abs(normal_rhs).max():
            break
        passive_set, values = np.append(passive_set, neg_gradient.argmax()), np.append(
            values, 0
        )
        while True:
            columns = matrix[:, passive_set]
            unconstrained = np.linalg.solve(
                columns.T @ columns + 1e-10 * np.eye(len(passive_set)),
                normal_rhs[passive_set],
            )
            infeasible = np.flatnonzero(unconstrained < 0)
            if not len(infeasible):
                break
            # Step towards the unconstrained solution until a variable reaches zero, then drop it from the passive set.
            step_sizes = values[infeasible] / (
                values[infeasible] - unconstrained[infeasible]
            )
            values = np.maximum(0, values + step_sizes.min() * (unconstrained - values))
            passive_set, values = (
                np.delete(array, infeasible[step_sizes.argmin()])
                for array in (passive_set, values)
            )
        values = unconstrained
    solution = np.zeros(matrix.shape[1])
    solution[passive_set] = values
    return solution


def _generate_exact_strategies(
    lengths: list[int], capacity: int, max_depth: int
) -> Iterator[PackingStrategy]:
    available_lengths = set(lengths)
    for count in range(max_depth):
        for shorter in combinations_with_replacement(
            lengths[: bisect_right(lengths, capacity // 2)], count
        ):
            longest = capacity - sum(shorter)
            if longest in available_lengths and longest >= max(shorter, default=0):
                yield longest, *reversed(shorter)


def _build_greedy_strategy(
    remaining: Mapping[int, int], capacity: int
) -> PackingStrategy:
    strategy: list[int] = []
    for length in sorted(remaining, reverse=True):
        n_pieces = min(remaining[length], capacity // length)
        strategy += [length] * n_pieces
        capacity -= length * n_pieces
    return tuple(strategy)
