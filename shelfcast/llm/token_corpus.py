"""A pre-tokenised corpus for models that make multiple passes over the data.

Documents are stored in dictionary-encoded *chunks* of a few megabytes. A chunk stores its distinct ``words``,
space-separated, and its tokens as ``codes`` that index into that list. A word is therefore shuffled once per
chunk regardless of its frequency, and the vocabulary is never collected or broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    xxhash64,
)

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.arrays import find_equal_runs, iter_text_chunks, to_list_array
from shelfcast.llm.frames import map_batches, materialize_shared
from shelfcast.llm.skew import get_shuffle_partitions
from shelfcast.llm.words import hash_words, split_words

# End-of-document token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

_CHUNK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, training_counts array<long>, "
    "codes binary, words string, n_words long"
)
_WORDS_PER_PARTITION = 2**20
# The high bits of a word's hash select its partition (``route``), so sorting by hash also sorts by partition.
_PARTITION_BITS = 31


class Chunk(NamedTuple):
    """One row of a tokenised corpus. ``trains`` (training flags) and ``lengths`` (token counts) are per document."""

    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    words: pa.StringArray


def _split_on_spaces(strings: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    return pc.split_pattern(strings.cast(pa.string()), " ")


def read_chunk(batch: pa.RecordBatch, row: int) -> Chunk:
    """Deserialise one row of a batch into a ``Chunk``."""
    trains, lengths = (
        batch[name][row].values.to_numpy(zero_copy_only=False)
        for name in ("trains", "lengths")
    )
    codes = np.frombuffer(batch["codes"][row].as_buffer(), "<i4")
    return Chunk(
        batch["doc_ids"][row].values,
        trains,
        lengths,
        codes,
        _split_on_spaces(batch["words"][row : row + 1]).flatten(),
    )


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_chunks(batches):
        tokens = split_words(pc.ascii_lower(docs["text"]))
        words = pa.concat_arrays([tokens.distinct, pa.array([END_TOKEN])])
        hash_order = np.argsort(hash_words(words))
        codes = np.argsort(hash_order)[
            np.insert(tokens.codes, np.cumsum(tokens.lengths), len(words) - 1)
        ]
        lengths = tokens.lengths + 1
        training_mask = np.repeat(
            docs["trains"].to_numpy(zero_copy_only=False), lengths
        )
        list_columns = {
            "doc_ids": docs["doc_id"],
            "trains": docs["trains"],
            "lengths": lengths,
            "training_counts": np.bincount(codes[training_mask], minlength=len(words)),
        }
        yield pa.record_batch(
            {
                name: to_list_array(values, [len(values)])
                for name, values in list_columns.items()
            }
            | {
                "codes": [codes.astype("<i4").tobytes()],
                "words": pc.binary_join(
                    to_list_array(words.take(hash_order), [len(words)]), " "
                ),
                "n_words": [len(words)],
            }
        )


def tokenize_corpus(docs: DataFrame, trains: Column | None = None) -> DataFrame:
    """Tokenise and materialise the corpus. Each document becomes its words, A-Z lower-cased, then ``END_TOKEN``.

    ``trains`` flags the rows used for training and defaults to all rows.
    """
    trains = lit(True) if trains is None else coalesce(trains, lit(False))
    rows = docs.select(
        *alias_columns(
            doc_id=col("doc_id").cast("long"), trains=trains, text=col("text")
        )
    )
    return materialize_shared(
        map_batches(rows, _tokenize_batches, _CHUNK_SCHEMA).withColumn(
            "chunk", monotonically_increasing_id()
        )
    )


def count_vocabulary(corpus: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the training documents, including ``END_TOKEN``."""
    pairs = arrays_zip(
        split("words", " ").alias("word"), col("training_counts").alias("count")
    )
    chunk_counts = corpus.select(inline(pairs)).filter("count > 0")
    return materialize_shared(
        chunk_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _build_lookup_requests(
    num_partitions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each chunk's words into one request row per hash partition."""
    for batch in batches:
        for row, chunk_id in enumerate(batch["chunk"].to_pylist()):
            words = _split_on_spaces(batch["words"][row : row + 1]).flatten()
            partition_ids = (
                hash_words(words) >> np.uint64(64 - _PARTITION_BITS)
            ).astype(np.int64) * num_partitions >> _PARTITION_BITS
            starts, lengths = find_equal_runs(partition_ids)
            requested_words = pc.binary_join(to_list_array(words, lengths), " ")
            yield pa.record_batch(
                {
                    "chunk": np.full(len(starts), chunk_id),
                    "route": partition_ids[starts],
                    "words": requested_words,
                }
            )


def _lookup_counts(requests: pa.Table, vocabulary: pa.Table) -> pa.Table:
    requested_words = _split_on_spaces(requests["words"])
    indices = pc.index_in(
        pc.list_flatten(requested_words),
        vocabulary["word"].cast(pa.string()).combine_chunks(),
    )
    counts = vocabulary["count"].take(indices).fill_null(0).to_numpy()
    count_lists = to_list_array(
        counts, pc.list_value_length(requested_words).to_numpy()
    )
    return requests.select(["chunk", "route"]).append_column("counts", count_lists)


def with_vocabulary_counts(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``counts``: the vocabulary count of each word in a chunk, or 0 for out-of-vocabulary words.

    Equivalent to a join on the word, but shuffles lists of words instead of one row per word.
    """
    total_words = (corpus.agg(F.sum("n_words")).first()[0] or 0) + vocabulary.count()
    num_partitions = max(
        get_shuffle_partitions(corpus), math.ceil(total_words / _WORDS_PER_PARTITION)
    )
    partition_id = shiftright(
        shiftrightunsigned(xxhash64("word"), 64 - _PARTITION_BITS) * num_partitions,
        _PARTITION_BITS,
    )
    chunk_words = corpus.select("chunk", "words")
    requests = map_batches(
        chunk_words,
        partial(_build_lookup_requests, num_partitions),
        "chunk long, route long, words string",
    )
    cogrouped = requests.groupBy("route").cogroup(
        vocabulary.withColumn("route", partition_id).groupBy("route")
    )
    results = cogrouped.applyInArrow(
        _lookup_counts, "chunk long, route long, counts array<long>"
    )
    sorted_results = sort_array(collect_list(struct("route", "counts")))
    counts = materialize_shared(
        results.groupBy("chunk").agg(flatten(sorted_results["counts"]).alias("counts"))
    )
    return corpus.drop("training_counts").join(counts, "chunk")
