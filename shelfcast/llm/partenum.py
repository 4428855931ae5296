"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006), which similar sets are guaranteed to share.

Sets that meet a Jaccard threshold have a bounded Hamming distance. For each band of set sizes, the
hash space is split into groups of three partitions, and each pair of partitions in a group yields a
signature: the hash of the set's shingles in that pair. Two sets that differ by d shingles in a group
share at least 2 - d of its signatures, so in total they share at least twice the number of groups
minus their Hamming distance. A pair is matched in the band of its larger set.
"""

from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    hash_integers,
)

PARTS = 3
SUBSETS = np.array(list(combinations(range(PARTS), PARTS - 1)))
# The largest set size of each band.
BAND_UPPER_BOUNDS = np.ceil(4 * 1.5 ** np.arange(52)).astype(np.int64)


class Signatures(NamedTuple):
    """Parallel arrays of signature values, set indices, and the number of same-type signatures a match must share."""

    values: np.ndarray
    holders: np.ndarray
    needed: np.ndarray


def _max_hamming_distance(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum Hamming distance between two sets that meet the threshold, given the sum of their sizes."""
    return (
        size_sums
        * (threshold.denominator - threshold.numerator)
        // (threshold.denominator + threshold.numerator)
    )


def _band_signatures(
    shingles: np.ndarray, sizes: np.ndarray, bands: np.ndarray, threshold: Fraction
) -> tuple[Signatures, np.ndarray]:
    """Return each set's non-empty signatures in one band, and whether they are enough to guarantee a match."""
    upper_bounds = BAND_UPPER_BOUNDS[bands]
    # Use 10% more groups than a match requires, plus two, so that a set can drop its most frequent signatures.
    num_groups = _max_hamming_distance(2 * upper_bounds, threshold) * 11 // 20 + 3
    num_parts = np.repeat(PARTS * num_groups, sizes).astype(np.uint64)
    # Partitions are hash ranges, so each partition's shingles are contiguous in sorted order.
    part_ids = ((shingles >> np.uint64(32)) * num_parts >> np.uint64(32)).astype(
        np.int64
    )
    part_offsets = lengths_to_offsets(PARTS * num_groups)
    part_sizes = np.bincount(
        np.repeat(part_offsets[:-1], sizes) + part_ids, minlength=part_offsets[-1]
    )

    subset_sums = (
        segment_sums(shingles, part_sizes).reshape(-1, PARTS)[:, SUBSETS].sum(axis=2)
    )
    non_empty = part_sizes.reshape(-1, PARTS)[:, SUBSETS].any(axis=2)
    salts = hash_integers(bands[:, None] * len(SUBSETS) + np.arange(len(SUBSETS)))
    values = hash_integers(
        (subset_sums + np.repeat(salts, num_groups, axis=0))[non_empty]
    )
    counts = segment_sums(non_empty.sum(axis=1), num_groups)

    max_match_size = np.minimum(
        upper_bounds, sizes * threshold.denominator // threshold.numerator
    )
    min_shared = (
        2 * num_groups
        - _max_hamming_distance(sizes + max_match_size, threshold)
        - (len(SUBSETS) * num_groups - counts)
    )
    return (
        Signatures(
            values, segment_ids(counts), np.repeat(np.maximum(min_shared, 1), counts)
        ),
        min_shared > 0,
    )


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> Signatures:
    """Compute signatures for the output of ``build_shingle_sets``, in every band where a set could have a match.

    Subsets of empty partitions are skipped because unrelated sets share them. Two sets that could match
    only on those are both very sparse, so sparse sets also emit each individual shingle as a signature.
    """
    first_bands = np.searchsorted(BAND_UPPER_BOUNDS, sizes)
    last_bands = np.searchsorted(
        BAND_UPPER_BOUNDS, sizes * threshold.denominator // threshold.numerator
    )
    signatures = []
    is_sparse = np.zeros(len(sizes), bool)
    for band_offset in range((last_bands - first_bands).max(initial=0) + 1):
        in_band = (first_bands + band_offset <= last_bands) & (sizes > 0)
        set_indices = np.flatnonzero(in_band)
        band_signatures, is_sufficient = _band_signatures(
            shingles[np.repeat(in_band, sizes)],
            sizes[in_band],
            first_bands[in_band] + band_offset,
            threshold,
        )
        signatures.append(
            band_signatures._replace(holders=set_indices[band_signatures.holders])
        )
        is_sparse[set_indices[~is_sufficient]] = True

    sparse_indices = segment_ids(sizes * is_sparse)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    signatures.append(
        Signatures(
            shingles[np.repeat(is_sparse, sizes)],
            sparse_indices,
            min_overlap[sparse_indices],
        )
    )
    return Signatures(*map(np.concatenate, zip(*signatures, strict=True)))
