"""Bin packing on a histogram of item lengths. Runtime depends on the bin capacity, not the number of items.

A pattern is the tuple of item lengths in one bin, in descending order. A packing maps each pattern to its bin count.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

type Pattern = tuple[int, ...]


def _find_dominant_completion(counts: np.ndarray, free_space: int) -> Pattern | None:
    """Return up to two items that dominate every other way to fill ``free_space``, or None if none provably do.

    Set A dominates set B if B can be partitioned into subsets that are each no longer than a distinct item of A.
    Swapping B for A then never requires an extra bin, so some optimal packing contains A.
    """
    # The checks below need at most three items of each length.
    candidates = np.repeat(
        np.arange(free_space + 1), np.minimum(counts[: free_space + 1], 3)
    )
    if len(candidates) == 0:
        return ()
    longest = int(candidates[-1])
    max_items = np.searchsorted(np.cumsum(candidates[:3]), free_space, "right")
    if max_items == 1 or longest == free_space:
        return (longest,)
    if max_items > 2:
        return None

    # Pair each item with the longest preceding item that still fits.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_idx >= 0]
    shorter = candidates[pair_idx[pair_idx >= 0]]
    if longest >= (longer + shorter).max():
        return (longest,)
    if longer[-1] == longest and shorter[-1] == shorter.max():
        return longest, int(shorter[-1])
    return None


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], dict[int, int]]:
    """Apply the Martello-Toth (1990) reduction. Return bins that belong to an optimal packing, and the remaining items.

    Removing items cannot create a better alternative, so a dominant pattern is repeated until its items run out.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_bins, changed = Counter(), True
    while changed:
        changed = False
        for length in range(capacity, 0, -1):
            while counts[length]:
                counts[length] -= 1
                completion = _find_dominant_completion(counts, capacity - length)
                counts[length] += 1
                if completion is None:
                    break
                pattern = tuple(sorted((length, *completion), reverse=True))
                n_bins = min(
                    int(counts[item]) // per_bin
                    for item, per_bin in Counter(pattern).items()
                )
                np.subtract.at(counts, list(pattern), n_bins)
                fixed_bins[pattern] += n_bins
                changed = True
    return fixed_bins, {
        int(length): int(counts[length]) for length in np.flatnonzero(counts)
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Place each item, longest first, in the fullest bin it fits in. Identical bins are filled as a batch."""
    bin_groups = [(capacity, (), sum(histogram.values()))]
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            free_space, pattern, n_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            per_bin = min(free_space // length, n_remaining)
            n_filled = min(n_bins, n_remaining // per_bin)
            insort(
                bin_groups,
                (
                    free_space - per_bin * length,
                    pattern + (length,) * per_bin,
                    n_filled,
                ),
            )
            if n_filled < n_bins:
                insort(bin_groups, (free_space, pattern, n_bins - n_filled))
            n_remaining -= per_bin * n_filled
    packing = Counter()
    for _, pattern, n_bins in bin_groups:
        if pattern:
            packing[pattern] += n_bins
    return packing


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Fix the dominant bins, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remainder = fix_dominant_bins(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remainder, capacity)
