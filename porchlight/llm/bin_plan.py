"""Plan sequence bin packing from a length histogram, whose size depends on the capacity rather than the corpus size.

``counts[n]`` is the number of items of length n, so the last index is the sequence capacity. A plan is a list of
(pattern, number of sequences) pairs. A pattern describes one sequence as (item length, number of items) pairs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[tuple[int, int], ...]
Plan = list[tuple[Pattern, int]]


def plan_sequences(counts: np.ndarray) -> Plan:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_plan, remaining_counts = apply_dominance_reduction(counts)
    return fixed_plan + best_fit_decreasing(remaining_counts)


def apply_dominance_reduction(counts: np.ndarray) -> tuple[Plan, np.ndarray]:
    """Return patterns of up to three items that belong to some optimal packing, and the remaining counts.

    Implements the reduction from Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem",
    1990. A dominant set stays dominant when items are removed, so each is applied as many times as the counts allow.
    """
    counts, plan = counts.copy(), []
    for length in np.flatnonzero(counts)[::-1].tolist():
        while (
            counts[length]
            and (dominant_lengths := _find_dominant_lengths(counts, length)) is not None
        ):
            pattern = tuple(Counter([length, *map(int, dominant_lengths)]).items())
            n_sequences = min(
                int(counts[item_length]) // n_items for item_length, n_items in pattern
            )
            for item_length, n_items in pattern:
                counts[item_length] -= n_items * n_sequences
            plan.append((pattern, n_sequences))
    return plan, counts


def best_fit_decreasing(counts: np.ndarray) -> Plan:
    """Assign each item, longest first, to the fullest sequence it fits in. Identical sequences are filled in bulk."""
    capacity = len(counts) - 1
    groups = [(capacity, (), int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            free_space, pattern, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            n_items = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // n_items)
            insort(
                groups,
                (
                    free_space - n_items * length,
                    (*pattern, (length, n_items)),
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(groups, (free_space, pattern, n_sequences - n_filled))
            n_remaining -= n_items * n_filled
    return [(pattern, n_sequences) for _, pattern, n_sequences in groups if pattern]


def _find_dominant_lengths(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return the item lengths that form a dominant set with an item of ``length``, or None if no such set is found."""
    free_space = len(counts) - 1 - length
    other_counts = counts.copy()
    other_counts[length] -= 1
    # Cap each length at three items; any more would not affect the checks below.
    candidates = np.repeat(
        np.arange(free_space + 1), np.minimum(other_counts[: free_space + 1], 3)
    )
    if not len(candidates):
        return ()
    longest = candidates[-1]
    if longest == free_space:
        return (longest,)
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the longest preceding candidate that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    paired_lengths = np.where(pair_indices >= 0, candidates[pair_indices], 0)
    if (candidates + paired_lengths).max() == longest:
        return (longest,)
    return (
        (longest, paired_lengths[-1])
        if paired_lengths[-1] == paired_lengths.max()
        else None
    )
