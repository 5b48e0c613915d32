"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006) for hashed sets.

Similar sets have similar sizes, and within a size band a Jaccard threshold bounds their Hamming distance. The feature
domain is split into enough partitions that at least one contains at most one differing feature, and each partition is
split into ``CELLS_PER_PARTITION`` cells. A set's signatures are its projections onto every leave-one-out subset of a
partition's cells, so two similar sets agree on the subset that excludes the differing feature.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyforge.llm.words import (
    ROLLING_HASH_BASE,
    counts_to_offsets,
    mix64,
    concat_ranges,
)

CELLS_PER_PARTITION = 3
BAND_RATIO = 1.5
MAX_SET_SIZE = 1 << 32


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which two sets with Jaccard similarity >= ``percent`` / 100 always share a signature."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent.")

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """Inclusive upper bound of each size band. Similar sets fall in the same or adjacent bands."""
        upper_bounds = [1]
        while upper_bounds[-1] < MAX_SET_SIZE:
            upper_bounds.append(
                int(upper_bounds[-1] * max(BAND_RATIO, 100 / self.percent)) + 1
            )
        return np.array(upper_bounds)

    def _most_differences(
        self, sizes: np.ndarray, match_sizes: np.ndarray
    ) -> np.ndarray:
        return (100 - self.percent) * (sizes + match_sizes) // (100 + self.percent)

    def sign(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set indices and signatures for the flattened sets. Empty sets have no signatures.

        A pair is matched in the smaller set's band, so a set near a band's lower bound also gets signatures for the
        band below.
        """
        own_bands = np.searchsorted(self._band_tops, sizes)
        lower_bands = np.searchsorted(self._band_tops, -(-sizes * self.percent // 100))
        non_empty = np.flatnonzero(sizes)
        near_boundary = np.flatnonzero(lower_bands < own_bands)
        set_indices = np.append(non_empty, near_boundary)
        bands = np.append(own_bands[non_empty], lower_bands[near_boundary])
        max_match_sizes = np.append(
            sizes[non_empty] * 100 // self.percent,
            self._band_tops[lower_bands[near_boundary]],
        )
        set_features = features[
            concat_ranges(counts_to_offsets(sizes)[set_indices], sizes[set_indices])
        ]
        signature_rows, signatures = self._sign_in_bands(
            set_features, sizes[set_indices], bands, max_match_sizes
        )
        return set_indices[signature_rows], signatures

    def _sign_in_bands(
        self,
        features: np.ndarray,
        sizes: np.ndarray,
        bands: np.ndarray,
        max_match_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        # One partition per two differences is enough; the extra partitions make similar sets share several signatures.
        upper_bounds = self._band_tops[bands]
        num_partitions = (
            self._most_differences(upper_bounds, upper_bounds * 100 // self.percent)
            * 11
            // 20
            + 2
        )
        num_cells = CELLS_PER_PARTITION * num_partitions
        cell_offsets = counts_to_offsets(num_cells)
        cell_indices = (
            (features >> 33).view(np.int64) * np.repeat(num_cells, sizes) >> 31
        ) + np.repeat(cell_offsets[:-1], sizes)
        cell_hashes = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(cell_hashes, cell_indices, features)
        feature_counts = _leave_one_out_sums(
            np.bincount(cell_indices, minlength=cell_offsets[-1])
        )
        set_indices = np.repeat(np.arange(len(sizes)), num_cells)
        salts = (
            concat_ranges(1, num_cells) * len(self._band_tops) + bands[set_indices]
        ).astype(np.uint64)
        signatures = mix64(_leave_one_out_sums(cell_hashes) + salts * ROLLING_HASH_BASE)

        # The first difference in a partition changes all but one of its signatures, and a second can change the last.
        # Sets that share n signatures still share one after each drops the n - 1 that cover the fewest features, which
        # are the most likely to collide with unrelated sets.
        max_distances = self._most_differences(sizes, max_match_sizes)
        min_shared = np.maximum(
            2 * num_partitions - max_distances,
            num_cells - (CELLS_PER_PARTITION - 1) * max_distances,
        )
        by_count_desc = np.argsort(
            set_indices * MAX_SET_SIZE - feature_counts, kind="stable"
        )
        selected = by_count_desc[
            concat_ranges(cell_offsets[:-1], num_cells - min_shared + 1)
        ]
        return set_indices[selected], signatures[selected]


def _leave_one_out_sums(cell_values: np.ndarray) -> np.ndarray:
    """Return, for each cell, the sum of the other cells in its partition."""
    by_partition = cell_values.reshape(-1, CELLS_PER_PARTITION)
    return (by_partition.sum(axis=1, keepdims=True) - by_partition).ravel()
