"""Partition-based signatures for exact set similarity joins (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most H elements. Hash-partition the universe into segments and assign each segment
of the larger set a probe depth of 0, 1 or 2, summing to H + 1. By the pigeonhole principle, some segment has
fewer differences than its depth: the subsets are equal (depth 1 or 2) or differ by one deletion (depth 2).
"""

from dataclasses import dataclass

import numpy as np

from tilth.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
)

EMPTY_SUBSET_COST = 2**32 - 1
MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``width`` words.

    The size filters accept both NumPy arrays and Spark columns.
    """

    percent: int = 75
    width: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and width be at least 1"
            )

    def may_link(self, size, n_shared):
        """Return whether a set can match any other, given that only ``n_shared`` of its elements occur elsewhere."""
        return (size > 0) & (100 * n_shared >= self.percent * size)

    def may_link_upwards(self, size, n_shared):
        """Return whether a set with ``n_shared`` non-unique elements can match a set of equal or larger size."""
        return (100 + self.percent) * n_shared >= 2 * self.percent * size

    def band_limits(self) -> np.ndarray:
        """Return the maximum set size of each band. A smaller similar set is in the same or the previous band."""
        limits = [0]
        while limits[-1] < 2**31:
            limits.append((limits[-1] + 1) * 100 // min(self.percent, 80))
        return np.array(limits)


def generate_signatures(
    similarity: Similarity,
    sizes: np.ndarray,
    elements: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the signatures, their set indices, and flags distinguishing probes from index entries.

    ``elements`` holds the hashes of each set's elements that also occur in other sets, and ``frequencies``
    the number of sets containing each. A set's unique elements count against its allowed differences.
    For any two similar sets, a probe of the larger matches an index entry of the smaller.
    """
    limits = similarity.band_limits()
    percent = similarity.percent
    n_shared = np.diff(offsets)
    size_band = np.searchsorted(limits, sizes)
    cross_band = np.flatnonzero(100 * limits[size_band - 1] >= percent * sizes)
    set_ids = np.append(np.arange(len(sizes)), cross_band)
    bands = np.append(size_band, size_band[cross_band] - 1)
    is_indexed = (bands == size_band[set_ids]) & similarity.may_link_upwards(
        sizes, n_shared
    )[set_ids]
    max_diffs = (
        (100 - percent)
        * (sizes[set_ids] + np.minimum(sizes[set_ids], limits[bands]))
        // (100 + percent)
    )
    n_segments = (100 - percent) * limits[bands] // percent + 1

    element_idx = concat_ranges(offsets[set_ids], n_shared[set_ids])
    slot_offsets = counts_to_offsets(n_segments)
    hashes = elements[element_idx]
    slot_to_row = offsets_to_row_indices(slot_offsets)
    slots = np.repeat(slot_offsets[:-1], n_shared[set_ids])
    slots += (hashes >> np.uint64(33)).astype(np.int64) * np.repeat(
        n_segments, n_shared[set_ids]
    ) >> 31
    subset_hashes = splitmix64(bands[slot_to_row] << 40 | concat_ranges(0, n_segments))
    np.add.at(subset_hashes, slots, hashes)
    deletion_hashes = subset_hashes[slots] - hashes

    depths = allocate_probes(
        slots,
        frequencies[element_idx],
        slot_offsets,
        np.maximum(max_diffs - (sizes - n_shared)[set_ids] + 1, 0),
    )
    # Invert the bits of indexed deletion hashes so they match whole subsets but not other deletions.
    all_slots = np.arange(len(subset_hashes))
    specs = [
        (subset_hashes, all_slots, is_indexed[slot_to_row], False),
        (~deletion_hashes, slots, is_indexed[slot_to_row], False),
        (subset_hashes, all_slots, depths >= 1, True),
        (~subset_hashes, all_slots, depths == 2, True),
        (deletion_hashes, slots, depths == 2, True),
    ]
    parts = [
        (
            keys[mask[idx]],
            set_ids[slot_to_row[idx[mask[idx]]]],
            np.full(mask[idx].sum(), is_probe),
        )
        for keys, idx, mask, is_probe in specs
    ]
    return tuple(np.concatenate(column) for column in zip(*parts))


def allocate_probes(
    slots: np.ndarray,
    frequencies: np.ndarray,
    slot_offsets: np.ndarray,
    total_depths: np.ndarray,
) -> np.ndarray:
    """Assign each segment a probe depth of 0, 1 or 2, summing to ``total_depths`` per set at minimum cost.

    The cost of a probe is the length of its inverted list, bounded by the frequency of the rarest element
    in its subset. A segment's second increment costs more than its first, so greedy selection is optimal.
    """
    counts = np.bincount(slots, minlength=slot_offsets[-1])
    sorted_freqs = (
        np.sort(
            slots << 32 | np.minimum(frequencies.astype(np.int64), EMPTY_SUBSET_COST)
        )
        & 0xFFFFFFFF
    )
    sorted_freqs, starts = (
        np.append(sorted_freqs, [0, 0]),
        counts_to_offsets(counts)[:-1],
    )
    min_freq, second_freq = (
        np.where(counts > rank, sorted_freqs[starts + rank], EMPTY_SUBSET_COST)
        for rank in (0, 1)
    )
    costs = np.minimum(
        np.column_stack([min_freq, np.maximum(counts, 1) * min_freq + second_freq]),
        2**36 - 1,
    )
    cost_order = np.argsort(
        (offsets_to_row_indices(slot_offsets)[:, None] << 36 | costs).ravel(),
        kind="stable",
    )
    return np.bincount(
        cost_order[concat_ranges(2 * slot_offsets[:-1], total_depths)] // 2,
        minlength=len(counts),
    )


def compute_intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute exact pairwise intersection sizes for a small number of sets with zero-based element ids."""
    is_shared = np.bincount(elements) > 1
    rows = offsets_to_row_indices(offsets)[is_shared[elements]]
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    order = np.argsort(columns)
    intersection_sizes = np.zeros((len(offsets) - 1,) * 2, np.int64)
    split_points = np.searchsorted(
        columns[order], np.arange(MATRIX_COLUMNS, is_shared.sum(), MATRIX_COLUMNS)
    )
    for block in np.split(order, split_points):
        incidence = np.zeros((len(intersection_sizes), MATRIX_COLUMNS), np.float32)
        incidence[rows[block], columns[block] % MATRIX_COLUMNS] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, np.diff(offsets))
    return intersection_sizes
