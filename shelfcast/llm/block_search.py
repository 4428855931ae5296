"""Exact top-k inner-product search with block-max pruning.

Vector dimensions are called *terms*. Weights may be negative, so each block stores both the minimum
and the maximum weight of each term.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.arrays import (
    flatten_list_array,
    segment_ids,
    segment_positions,
    to_list_array,
)
from shelfcast.llm.frames import materialize_shared
from shelfcast.llm.vectors import is_finite_vector
from shelfcast.operators.ranking import deduplicate_by_key

_BLOCK_SCHEMA = "shard long, ids array<long>, maxima array<long>, minima array<long>, forward array<long>"
_HIT_SCHEMA = "query_id long, vec_id long, score long"
# Each id range spanning this many blocks goes to a single shard, so that blocks contain adjacent ids.
_BLOCKS_PER_RUN = 8


class BlockIndex(NamedTuple):
    """A materialized table with one row per block, and the number of shards it is partitioned into."""

    blocks: DataFrame
    shards: int


class Shard(NamedTuple):
    """One shard's blocks as arrays indexed by block, row and term. ``filled`` is true for non-padding rows."""

    ids: np.ndarray
    filled: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray
    forward: np.ndarray


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and integer ``weights``, quantized as ``floor(component * scale)`` so scores are exact.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The remaining
    rows are deduplicated by id, keeping the one with the smallest weights.
    """
    valid_embeddings = embeddings.filter(
        isnotnull("vec_id") & is_finite_vector(col("embedding"))
    )
    weights = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    vectors = valid_embeddings.select(
        *alias_columns(vec_id=col("vec_id").cast("long"), weights=weights)
    )
    return materialize_shared(deduplicate_by_key(vectors, ["vec_id"], ["weights"]))


def _to_padded_matrix(list_array: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    values, lengths = flatten_list_array(list_array)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[segment_ids(lengths), segment_positions(lengths)] = values
    return matrix


def build_blocks(vectors: pa.Table, block_rows: int) -> pa.Table:
    """Split one shard into blocks by id range, each with per-term minima and maxima and a forward index."""
    vectors = vectors.sort_by("vec_id")
    matrix = _to_padded_matrix(vectors["weights"])
    starts = np.arange(0, len(matrix), block_rows)
    row_counts = np.diff(starts, append=len(matrix))
    term_counts = np.full(len(starts), matrix.shape[1])
    return pa.table(
        {
            "shard": vectors["shard"].take(starts),
            "ids": to_list_array(vectors["vec_id"].to_numpy(), row_counts),
            "maxima": to_list_array(
                np.maximum.reduceat(matrix, starts).ravel(), term_counts
            ),
            "minima": to_list_array(
                np.minimum.reduceat(matrix, starts).ravel(), term_counts
            ),
            "forward": to_list_array(matrix.ravel(), row_counts * term_counts),
        }
    )


def load_shard(blocks: pa.Table) -> Shard:
    """Load the output of ``build_blocks`` into NumPy arrays."""
    ids = _to_padded_matrix(blocks["ids"])
    maxima = _to_padded_matrix(blocks["maxima"])
    valid_mask = np.arange(ids.shape[1]) < flatten_list_array(blocks["ids"])[1][:, None]
    forward = _to_padded_matrix(blocks["forward"]).reshape(*ids.shape, maxima.shape[1])
    return Shard(ids, valid_mask, maxima, _to_padded_matrix(blocks["minima"]), forward)


def search_shard(
    shard: Shard, query: np.ndarray, k: int, skip_id: int | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a query's top-k ids and scores within a shard, and the number of blocks scored.

    Blocks are scored in descending order of upper bound, in batches that double in size. A block whose
    bound equals the k-th score is still scored, since it may contain a tie with a smaller id.
    """
    upper_bounds = shard.maxima @ np.maximum(query, 0) + shard.minima @ np.minimum(
        query, 0
    )
    block_order = np.argsort(-upper_bounds)
    ids = scores = np.empty(0, np.int64)
    kth_score, num_scored = np.iinfo(np.int64).min, 0
    while True:
        block_batch = block_order[num_scored : 2 * num_scored + 1]
        block_batch = block_batch[upper_bounds[block_batch] >= kth_score]
        if not len(block_batch):
            return ids, scores, num_scored
        num_scored += len(block_batch)
        new_ids = shard.ids[block_batch]
        new_scores = shard.forward[block_batch] @ query
        candidate_mask = shard.filled[block_batch] & (new_scores >= kth_score)
        if skip_id is not None:
            candidate_mask &= new_ids != skip_id
        ids = np.append(ids, new_ids[candidate_mask])
        scores = np.append(scores, new_scores[candidate_mask])
        top_indices = np.lexsort((ids, -scores))[:k]
        ids = ids[top_indices]
        scores = scores[top_indices]
        if len(top_indices) == k:
            kth_score = scores[-1]


def _search_tile(
    k: int, skip_own: bool, blocks: pa.Table, queries: pa.Table
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(blocks) and len(queries):
        shard = load_shard(blocks)
        num_terms = shard.maxima.shape[1]
        query_matrix = _to_padded_matrix(queries["weights"], num_terms)[:, :num_terms]
        max_abs_weights = np.maximum(
            shard.maxima.max(axis=0), -shard.minima.min(axis=0).astype(float)
        )
        if (np.abs(query_matrix.astype(float)) @ max_abs_weights).max() >= 2.0**63:
            raise OverflowError("Scores could exceed 64 bits; use a smaller scale")
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), query_matrix, strict=True
        ):
            ids, scores, _ = search_shard(
                shard, query, k, query_id if skip_own else None
            )
            hits.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _hash_bucket(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))


def build_index(
    vectors: DataFrame, block_rows: int = 32, shard_rows: int = 16_384
) -> BlockIndex:
    """Index the output of ``quantize_embeddings`` in shards of about ``shard_rows`` rows, each fitting in one task.

    Pruning is most effective when adjacent ids have similar or sparse vectors; results are exact regardless.
    """
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    sharded = vectors.withColumn(
        "shard",
        _hash_bucket(expr(f"vec_id div {block_rows * _BLOCKS_PER_RUN}"), num_shards),
    )
    blocks = sharded.groupBy("shard").applyInArrow(
        lambda shard: build_blocks(shard, block_rows), _BLOCK_SCHEMA
    )
    return BlockIndex(materialize_shared(blocks), num_shards)


def search(
    index: BlockIndex,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    batch_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries`` must also come from ``quantize_embeddings``. Each task searches one shard for one batch of
    queries and emits only its top ``k`` per query. Ties are broken by smaller id. With ``skip_own``, a
    query's own id is excluded from its results. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_batches = max(1, math.ceil(queries.count() / batch_rows))
    tiled_queries = queries.select(
        "*",
        *alias_columns(
            batch=_hash_bucket(col("vec_id"), num_batches),
            shard=_explode_range(index.shards),
        ),
    )
    tiled_blocks = index.blocks.withColumn("batch", _explode_range(num_batches))
    tiles = tiled_blocks.groupBy("shard", "batch").cogroup(
        tiled_queries.groupBy("shard", "batch")
    )
    hits = tiles.applyInArrow(partial(_search_tile, k, skip_own), _HIT_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
