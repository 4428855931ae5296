"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegralType, StringType

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    iter_text_chunks,
)
from shelfcast.llm.best_fit import Placement, best_fit_decreasing
from shelfcast.llm.frames import nest_row, map_batches, materialize_shared, unnest_row
from shelfcast.llm.skew import deterministic_uniform, with_rank
from shelfcast.llm.tokenizing import BatchEncoder

# Encode several chunks together, since larger batches contain more repeated words.
_CHUNKS_PER_BATCH = 8
_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // capacity)
    doc_indices = segment_ids(piece_counts)
    piece_indices = segment_positions(piece_counts)
    ends = lengths[doc_indices] - capacity * (
        piece_counts[doc_indices] - 1 - piece_indices
    )
    starts = np.maximum(ends - capacity, 0)
    offsets = pa.array(
        _ID_TYPE.itemsize * lengths_to_offsets(ends - starts), pa.int32()
    )
    token_bytes = pa.Array.from_buffers(
        pa.binary(),
        len(doc_indices),
        [None, offsets.buffers()[1], pa.py_buffer(token_ids)],
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        ends - starts,
        token_bytes,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). Only a document's
    first piece may be shorter than ``capacity``. Null or empty text yields just ``end_id``. Every row is a separate
    document, even if its id is null or duplicated. ``tokenizer_file`` is read on the driver and broadcast.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(broadcast_tokenizer.value)
        chunk_iter = iter_text_chunks(batches)
        while chunks := list(islice(chunk_iter, _CHUNKS_PER_BATCH)):
            for chunk, (ids, lengths) in zip(
                chunks, encoder.encode([chunk["text"] for chunk in chunks]), strict=True
            ):
                ids_with_eos = np.insert(
                    ids.astype(_ID_TYPE, copy=False), np.cumsum(lengths), end_id
                )
                yield _split_into_pieces(
                    chunk["doc_id"], ids_with_eos, lengths + 1, capacity
                )

    texts = docs.select(
        *alias_columns(doc_id=col("doc_id").cast("long"), text=make_valid_utf8("text"))
    )
    return map_batches(texts, tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add each piece's ``sequence_id`` (consecutive from 0) and its ``offset`` in that sequence.

    ``pieces`` must have a ``length`` between 1 and ``capacity``. Sequences come from a single best-fit decreasing
    pass over the whole corpus, which needs only the length histogram. Pieces of equal length are ranked in seeded
    random order and joined to the small placement plan. The random value is derived from all integer, string
    and binary columns, so null or duplicate ids do not cause skew.
    """
    length = when(col("length").between(1, capacity), col("length").cast("long"))
    key_fields = [
        field
        for field in pieces.schema
        if isinstance(field.dataType, IntegralType | StringType | BinaryType)
    ]
    key = xxhash64(*(col("row")[field.name] for field in key_fields))
    rows = materialize_shared(nest_row(pieces, length=length).withColumn("key", key))
    histogram = dict(rows.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = np.array(best_fit_decreasing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), names=Placement._fields)
    )

    ranked = with_rank(rows, ["length"], deterministic_uniform(seed, "key"), ["key"])
    assigned = ranked.join(broadcast(plan), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return unnest_row(
        assigned,
        sequence_id=expr("first_bin + (rank - first_rank) div per_bin"),
        offset=expr("first_offset + (rank - first_rank) % per_bin * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    output_cols = alias_columns(
        ids=ids, doc_ids=col("pieces.doc_id"), offsets=col("pieces.offset")
    )
    return sequences.select("sequence_id", *output_cols)
