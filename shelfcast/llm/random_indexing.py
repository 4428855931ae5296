"""Word embeddings by random indexing (Kanerva et al., 2000), and mean-pooled document features.

Each word has a sparse random *index vector*, and its *context vector* is the sum of the index vectors
of its neighbours throughout the corpus. Words are hashed into a fixed number of buckets, so the
embedding table takes 16 MB regardless of vocabulary size.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.arrays import (
    find_equal_runs,
    segment_ids,
    hash_integers,
    split_segments,
    iter_text_chunks,
)
from shelfcast.llm.frames import sum_over_tasks
from shelfcast.llm.words import hash_words, split_words, utf8_bytes

WORD_BUCKETS = 2**16
SHAPE_BUCKETS = 2**12
DIMENSIONS = 64
# The non-zero entries of an index vector.
SIGNS = (1.0, -1.0, 1.0, -1.0)
# The pooled context and shape vectors, followed by three length and diversity statistics.
NUM_FEATURES = 2 * DIMENSIONS + 3

# Byte classes for word shapes: digits map to "0", upper case to "A", lower case and non-ASCII to "a".
# All other bytes, such as punctuation, map to themselves.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")


class WordVectors(NamedTuple):
    """Embedding tables. A word's vector is its bucket's context vector followed by its shape's index vector.

    The word shape, such as ``Aa,`` or ``A!!``, provides a signal for words too rare to have a useful context.
    """

    contexts: np.ndarray
    shapes: np.ndarray


def index_vector_positions(seed: int) -> np.ndarray:
    """Return the position of each entry of ``SIGNS`` in each bucket's index vector."""
    return np.random.default_rng(seed).integers(
        DIMENSIONS, size=(len(SIGNS), WORD_BUCKETS), dtype=np.uint8
    )


def word_buckets(words: pa.StringArray) -> np.ndarray:
    """Return each word's hash bucket. Case and punctuation are kept because they are strong quality signals."""
    return (hash_words(words) % np.uint64(WORD_BUCKETS)).astype(np.int64)


def _shape_buckets(words: pa.StringArray) -> np.ndarray:
    """Return each word's shape bucket, hashed from the classes of its first byte and last two bytes."""
    data, offsets = utf8_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    classes = [
        _BYTE_CLASSES[data[index]]
        for index in (first, np.maximum(first, last - 1), last)
    ]
    return (
        hash_integers(classes[0] << 16 | classes[1] << 8 | classes[2])
        % np.uint64(SHAPE_BUCKETS)
    ).astype(np.int64)


def _add_contexts(seed: int, batch: pa.RecordBatch, contexts: np.ndarray) -> None:
    positions = index_vector_positions(seed)
    for chunk in iter_text_chunks([batch]):
        words = split_words(chunk["text"])
        buckets = word_buckets(words.distinct)[words.codes]
        doc_indices = segment_ids(words.lengths)
        same_doc = doc_indices[:-1] == doc_indices[1:]
        left = buckets[:-1][same_doc]
        right = buckets[1:][same_doc]
        for row_offsets, neighbours in (
            (left * DIMENSIONS, right),
            (right * DIMENSIONS, left),
        ):
            for sign, position in zip(SIGNS, positions, strict=True):
                np.add.at(contexts, row_offsets + position[neighbours], sign)


def sum_context_vectors(docs: DataFrame, seed: int) -> np.ndarray:
    """Sum the index vectors of neighbouring words for each bucket, across all documents."""
    texts = docs.select(col("text").alias("text"))
    return sum_over_tasks(
        texts, WORD_BUCKETS * DIMENSIONS, partial(_add_contexts, seed)
    ).reshape(WORD_BUCKETS, DIMENSIONS)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def learn_word_vectors(docs: DataFrame, seed: int = 0) -> WordVectors:
    """Learn word vectors from all documents. Context vectors are mean-centred and L2-normalised."""
    contexts = _normalize_rows(sum_context_vectors(docs, seed).astype(np.float32))
    if (seen := contexts.any(axis=1)).any():
        contexts[seen] -= contexts[seen].mean(axis=0, dtype=np.float64)
    shapes = np.zeros((SHAPE_BUCKETS, DIMENSIONS), np.float32)
    for sign, position in zip(SIGNS, index_vector_positions(seed), strict=True):
        shapes[np.arange(SHAPE_BUCKETS), position[:SHAPE_BUCKETS]] += sign
    return WordVectors(_normalize_rows(contexts), shapes)


def extract_pooled_features(vectors: WordVectors, texts: pa.Array) -> np.ndarray:
    """Return the mean-pooled word vector, log word count and log type-token ratio of each text.

    The mean context vector is split into a unit vector and its norm; otherwise a few repeated words
    would make the text an extreme outlier. A text with no words gets all zeros.
    """
    words = split_words(texts)
    buckets = word_buckets(words.distinct)
    shape_buckets = _shape_buckets(words.distinct)
    features = np.zeros((len(texts), NUM_FEATURES))
    for row, codes in zip(
        features, split_segments(words.codes, words.lengths), strict=True
    ):
        if len(codes):
            codes = np.sort(codes)
            starts, counts = find_equal_runs(codes)
            unique_codes = codes[starts]
            weights = counts / len(codes)
            context = weights @ vectors.contexts[buckets[unique_codes]]
            norm = np.linalg.norm(context)
            stats = [norm, np.log1p(len(codes)), np.log(len(unique_codes) / len(codes))]
            np.concatenate(
                [
                    context / (norm or 1),
                    weights @ vectors.shapes[shape_buckets[unique_codes]],
                    stats,
                ],
                out=row,
            )
    return features
