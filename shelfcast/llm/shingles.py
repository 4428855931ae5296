"""Word shingle sets stored as sorted 64-bit hashes, with exact intersection sizes and Jaccard comparison."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
    hash_integers,
    split_segments,
)
from shelfcast.llm.words import hash_words, split_words

# Any odd multiplier with well-mixed bits makes a shingle's hash depend on the order of its words.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_BLOCK = 4096


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as one flat array, and the size of each set.

    Only A-Z is lower-cased. A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad between texts so that a short text still fills one shingle.
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + width * segment_ids(words.lengths)] = (
        hash_words(words.distinct)[words.codes]
    )
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = np.repeat(
        lengths_to_offsets(words.lengths + width)[:-1], counts
    ) + segment_positions(counts)
    shingles = padded[starts]
    for offset in range(1, width):
        shingles = shingles * _HASH_MULTIPLIER + padded[offset:][starts]
    shingles = hash_integers(shingles)

    for text_shingles in split_segments(shingles, counts):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[lengths_to_offsets(counts)[:-1][counts > 0]] = True
    return shingles[is_first], segment_sums(is_first.astype(np.int64), counts)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left-right pair of sets by multiplying incidence matrices."""
    sets = left if right is left else [*left, *right]
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = segment_ids(sizes)[order]
    starts, counts = find_equal_runs(shingles[order])
    right_start = len(sets) - len(right)
    is_shared = (
        (counts > 1)
        & (set_ids[starts] < len(left))
        & (set_ids[starts + counts - 1] >= right_start)
    )
    set_ids = set_ids[np.repeat(is_shared, counts)]
    columns = segment_ids(counts[is_shared])

    result = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_columns := int(is_shared.sum()), _COLUMNS_PER_BLOCK):
        block = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BLOCK]))
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_BLOCK, num_columns - start)), np.float32
        )
        incidence[set_ids[block], columns[block] - start] = 1
        result += (incidence[: len(left)] @ incidence[right_start:].T).astype(np.int64)
    if right is left:
        np.fill_diagonal(result, sizes)
    return result


def jaccard_at_least(
    threshold: Fraction, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a mask of the pairs whose Jaccard similarity is at least ``threshold``, using exact integer arithmetic."""
    intersection = intersection_sizes(left, right)
    union = (
        np.add.outer(
            [len(left_set) for left_set in left],
            [len(right_set) for right_set in right],
        )
        - intersection
    )
    return intersection * threshold.denominator >= union * threshold.numerator
