"""Word splitting, counting and hashing. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from shelfcast.llm.arrays import segment_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The seed of Spark's ``xxhash64``.
_HASH_SEED = 42


class Words(NamedTuple):
    """Dictionary-encoded texts: the distinct words, each occurrence's index into them, and the word count per text."""

    distinct: pa.StringArray
    codes: np.ndarray
    lengths: np.ndarray


def word_count(text: Column) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def split_words(texts: pa.Array) -> Words:
    """Split a batch of texts into dictionary-encoded words. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).cast(pa.string()).dictionary_encode()
    lengths = segment_sums(
        is_word.astype(np.int64), pc.list_value_length(token_lists).to_numpy()
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word, bit-identical to Spark's ``xxhash64``."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hash_fn = xxhash.xxh64_intdigest
    return np.array([hash_fn(word, _HASH_SEED) for word in word_bytes], np.uint64)


def utf8_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null strings."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
