"""Set partitioning and probe budget allocation based on the pigeonhole principle.

Sets are grouped into bands by size, and each band hash-partitions the shingle universe into segments. A set is
indexed in its own band, and probes that band and the one below for matches no larger than itself.

Two matching sets differ in at most ``h`` shingles. Give every segment a budget of 0, 1 or 2, summing to ``h + 1``.
Then in some segment the sets differ in fewer shingles than its budget: their subsets there are equal, or equal once
one shingle is deleted. Any such allocation is valid, so the budget goes to the shortest posting lists.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil
from typing import NamedTuple

import numpy as np

from baytally.llm.batches import (
    get_element_indices,
    mix,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from baytally.llm.jaccard.shingles import ShingleSets

_BAND_RATIO = Fraction(3, 2)
# Use more segments than the pigeonhole bound requires, so that a set can skip those containing only boilerplate.
_SPARE_SEGMENTS = 1.2


class SegmentedSets(NamedTuple):
    """Sets partitioned into segments. Subset ``i`` belongs to text ``text[i]`` and has signature ``signatures[i]``.

    A text is partitioned once for each band that it probes. Partitioning ``c`` covers text ``cut_text[c]`` in band
    ``cut_band[c]`` and spans subsets ``offsets[c]`` to ``offsets[c + 1]``. ``listed`` marks the indexed subsets, which
    are those in the text's own band. ``shingles[j]`` belongs to subset ``holder[j]``.
    """

    signatures: np.ndarray
    text: np.ndarray
    listed: np.ndarray
    offsets: np.ndarray
    cut_text: np.ndarray
    cut_band: np.ndarray
    shingles: np.ndarray
    holder: np.ndarray

    def deletions(self) -> np.ndarray:
        """For each shingle, return the signature of its subset with that shingle removed."""
        return self.signatures[self.holder] - self.shingles


@dataclass(frozen=True)
class JaccardSettings:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard index of ``percent`` or more."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must lie between 1 and 100"
            )

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of these sizes that share ``overlap`` shingles meet the similarity threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def most_differences(
        self, size: np.ndarray, other_size: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the maximum size of the symmetric difference between matching sets of these sizes.

        ``other_size`` defaults to the largest size that can match.
        """
        if other_size is None:
            other_size = size * 100 // self.percent
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size in each band."""
        ratio = max(_BAND_RATIO, Fraction(100, self.percent))
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(ceil(upper_bounds[-1] * ratio))
        return np.array(upper_bounds)

    @cached_property
    def segment_counts(self) -> np.ndarray:
        """The number of segments in each band."""
        return np.ceil(
            _SPARE_SEGMENTS * (self.most_differences(self.band_tops) + 1)
        ).astype(np.int64)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the band of each set size and the band of its smallest possible match."""
        min_match_size = -(-sizes * self.percent // 100)
        return np.searchsorted(self.band_tops, sizes), np.searchsorted(
            self.band_tops, min_match_size
        )

    def least_shared(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the minimum number of subsets that a set shares with any match partitioned for the given band."""
        max_match_size = np.where(
            sizes > self.band_tops[bands],
            self.band_tops[bands],
            sizes * 100 // self.percent,
        )
        return self.segment_counts[bands] - self.most_differences(sizes, max_match_size)

    def cut(self, sets: ShingleSets) -> SegmentedSets:
        """Partition hashed shingle sets into segments.

        A subset's signature is the sum of its shingle hashes plus a hash of its band and segment.
        """
        own_band, lower_band = self.bands(sets.sizes)
        non_empty_idx = np.flatnonzero(sets.sizes)
        lower_probe_idx = np.flatnonzero(lower_band < own_band)
        text_idx = np.concatenate([non_empty_idx, lower_probe_idx])
        band_idx = np.concatenate(
            [own_band[non_empty_idx], lower_band[lower_probe_idx]]
        )
        counts = self.segment_counts[band_idx]
        sizes = sets.sizes[text_idx]
        offsets = lengths_to_offsets(counts)
        parent_idx = offsets_to_parent_indices(offsets)

        shingles = np.concatenate(
            [
                sets.values,
                sets.values[get_element_indices(sets.offsets, lower_probe_idx)],
            ]
        )
        segment_idx = (shingles.view(np.int64) & 0x7FFFFFFF) * np.repeat(
            counts, sizes
        ) >> 31
        subset_idx = np.repeat(offsets[:-1], sizes) + segment_idx
        signatures = mix(
            band_idx[parent_idx] << 40
            | np.arange(len(parent_idx)) - offsets[parent_idx]
        )
        np.add.at(signatures, subset_idx, shingles)
        return SegmentedSets(
            signatures,
            text_idx[parent_idx],
            parent_idx < len(non_empty_idx),
            offsets,
            text_idx,
            band_idx,
            shingles,
            subset_idx,
        )

    def allocate(
        self,
        subsets: SegmentedSets,
        sizes: np.ndarray,
        one_unit_cost: np.ndarray,
        two_unit_cost: np.ndarray,
    ) -> np.ndarray:
        """Return each subset's probe budget, given the total cost of allocating one or two units to it.

        Each (text, band) pair takes the cheapest units until its budget is one more than the maximum number of
        shingles in which it can differ from a match.
        """
        size = sizes[subsets.cut_text]
        total_budget = (
            self.most_differences(
                size, np.minimum(size, self.band_tops[subsets.cut_band])
            )
            + 1
        )
        parent_idx = np.tile(offsets_to_parent_indices(subsets.offsets), 2)
        by_cost = np.lexsort(
            (np.concatenate([one_unit_cost, two_unit_cost]), parent_idx)
        )
        rank = np.arange(len(parent_idx)) - 2 * subsets.offsets[parent_idx[by_cost]]
        return np.bincount(
            by_cost[rank < total_budget[parent_idx[by_cost]]] % len(one_unit_cost),
            minlength=len(one_unit_cost),
        )
