"""Partition shingle sets into segments by size band, and select the segments to probe."""

from dataclasses import dataclass

import numpy as np

from farelake.llm.batches import sizes_to_offsets, positions_in_runs, splitmix64_mix
from farelake.llm.jaccard.shingles import ShingleSets, Similarity

_MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class Placements:
    """Assignments of sets to size bands. A pair is compared in the band of its larger set.

    Each non-empty set, identified by ``row``, is assigned to its own band, and also to the next (flagged by
    ``guest``) if that band could contain a match. A band is identified by its upper size bound, ``largest``.
    ``allowance`` is the maximum size of the symmetric difference between the set and a match in that band.
    """

    row: np.ndarray
    guest: np.ndarray
    largest: np.ndarray
    allowance: np.ndarray

    @staticmethod
    def of(sizes: np.ndarray, similarity: Similarity) -> "Placements":
        limits = _band_limits(similarity)
        max_match_sizes = similarity.largest_partner(sizes)
        bands = np.searchsorted(limits, sizes)
        band_offset, row = np.nonzero([sizes > 0, max_match_sizes > limits[bands]])
        band_max = limits[bands[row] + band_offset]
        return Placements(
            row,
            band_offset,
            band_max,
            similarity.most_differences(
                sizes[row], np.minimum(max_match_sizes[row], band_max)
            ),
        )


@dataclass(frozen=True)
class Segments:
    """The flattened segments of a batch of placements, with the segment index of each shingle.

    A segment's signature is the sum of its shingle hashes and a hash of its band and number. Equal segments
    always have equal signatures, so a collision can cause a false positive but never a false negative.
    """

    placement: np.ndarray
    number: np.ndarray
    signature: np.ndarray
    segment_of_shingle: np.ndarray
    shingle_hashes: np.ndarray

    @staticmethod
    def of(
        sets: ShingleSets, placements: Placements, similarity: Similarity
    ) -> "Segments":
        counts = segment_count(placements.largest, similarity)
        sizes = sets.sizes[placements.row]
        placement = np.repeat(np.arange(len(counts)), counts)
        number = positions_in_runs(counts)
        hashes = sets.hashes[sets.members(placements.row)]
        buckets = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
            counts, sizes
        ) >> 31
        segment_of_shingle = np.repeat(sizes_to_offsets(counts)[:-1], sizes) + buckets
        signature = splitmix64_mix(
            splitmix64_mix(placements.largest.view(np.uint64))[placement]
            + number.view(np.uint64)
        )
        np.add.at(signature, segment_of_shingle, hashes)
        return Segments(
            placement,
            number,
            signature.view(np.int64),
            segment_of_shingle,
            hashes.view(np.int64),
        )

    def filled(self) -> np.ndarray:
        """Return a boolean mask of the non-empty segments."""
        return np.bincount(self.segment_of_shingle, minlength=len(self.signature)) > 0

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle deleted."""
        return self.signature[self.segment_of_shingle] - self.shingle_hashes


def segment_count(band_max: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Return a band's segment count, slightly above a set's probe budget so that frequent segments can be skipped."""
    return similarity.most_differences(band_max, band_max) * 7 // 6 + 3


def allocate_points(costs: np.ndarray, budget: int) -> np.ndarray:
    """Greedily allocate ``budget`` points, giving each segment 0, 1 or 2.

    ``costs`` holds the marginal costs of each segment's first and second point. The second point requires the
    first, so when it is the cheaper one, both are assigned their mean cost.
    """
    mean = costs.mean(axis=1)
    adjusted_costs = np.column_stack(
        [np.minimum(costs[:, 0], mean), np.maximum(costs[:, 1], mean)]
    )
    return np.bincount(
        np.argsort(adjusted_costs.ravel(), kind="stable")[:budget] // 2,
        minlength=len(costs),
    )


def _band_limits(similarity: Similarity) -> np.ndarray:
    """Return the bands' upper bounds, which grow by 1.5x, or more if needed to cover the previous band's matches."""
    limits = [1]
    while limits[-1] < _MAX_SET_SIZE:
        limits.append(
            max(limits[-1] * 3 // 2, similarity.largest_partner(limits[-1])) + 1
        )
    return np.array(limits)
