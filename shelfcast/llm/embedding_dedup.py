"""Near-duplicate detection for embeddings: random-hyperplane LSH (Charikar, 2002) with exact cosine verification."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    exists,
    explode_outer,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.arrays import flatten_list_array, to_list_array
from shelfcast.llm.frames import cleanup_intermediates, materialize_shared
from shelfcast.llm.linking import group_exact_duplicates, cluster_by_links
from shelfcast.llm.vectors import is_finite_vector
from shelfcast.operators.ranking import deduplicate_by_key

MAX_BITS = 40

# Approximate cost of verifying a false-positive collision, relative to one hash table entry.
_COLLISION_COST = 64
_BATCH_ROWS = 1024
# Bound on the angular error, in radians, caused by rounding a cosine near 1.
_ANGLE_TOLERANCE = 1e-6


def choose_lsh_params(
    num_rows: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the cheapest (tables, bits per table) that achieves ``recall`` for pairs exactly at the threshold."""
    bit_match_prob = min(1 - math.acos(threshold) / math.pi, 1 - _ANGLE_TOLERANCE)
    log_miss_prob = math.log1p(-recall)
    candidates = [
        (math.ceil(log_miss_prob / math.log1p(-(bit_match_prob**bits))), bits)
        for bits in range(1, MAX_BITS + 1)
    ]
    return min(
        candidates,
        key=lambda params: params[0]
        * (1 + _COLLISION_COST * num_rows / 2 ** (params[1] + 1)),
    )


def _normalize_rows(vectors: Sequence[np.ndarray] | np.ndarray) -> np.ndarray:
    matrix = np.array(vectors, np.float64)
    # Scale first to avoid overflow and underflow when squaring very large or very small components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_at_least(
    threshold: float, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    return _normalize_rows(left) @ _normalize_rows(right).T >= threshold


def _compute_lsh_keys(
    num_tables: int, bits: int, seed: int, batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    """Yield one LSH key per vector and table: the table index followed by one sign bit per hyperplane."""
    for vectors in batches:
        values, lengths = flatten_list_array(vectors)
        keys = np.tile(np.arange(num_tables) << bits, (len(lengths), 1))
        for length in np.unique(lengths):
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (length, num_tables * bits)
            )
            rows = np.flatnonzero(lengths == length)
            matrix = values[np.repeat(lengths == length, lengths)].reshape(-1, length)
            for start in range(0, len(rows), _BATCH_ROWS):
                sign_bits = (
                    _normalize_rows(matrix[start : start + _BATCH_ROWS]) @ hyperplanes
                    > 0
                )
                keys[rows[start : start + _BATCH_ROWS]] |= sign_bits.reshape(
                    -1, num_tables, bits
                ) @ (1 << np.arange(bits))
        yield to_list_array(keys.ravel(), np.full(len(lengths), num_tables))


@cleanup_intermediates
def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float,
    within: str | None = None,
    recall: float = 0.995,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that vector.
    Two vectors are linked if they collide in any LSH table and their double-precision cosine similarity
    is at least ``threshold``. The tables are sized so that, at any row count, a pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability.
    Bucket sizes are not capped.

    Vectors are compared only if they have the same dimension and, if ``within`` is set, the same non-null
    value in that column. Null vectors, zero vectors and vectors with a null or non-finite component are
    never linked. Rows with a null id are dropped, and the rest are deduplicated by id, preferring valid rows.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    vector = col("embedding")
    label = col(within) if within else lit(0)
    is_valid = (
        label.isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda component: component != 0)
    )
    hashes = alias_columns(
        **{name: xxhash64(lit(name), label, vector) for name in ("high", "low")}
    )
    columns = alias_columns(
        id=col("vec_id").cast("long"),
        space=struct(label.alias("label"), size(vector).alias("length")),
        payload=vector,
        fingerprint=when(is_valid, struct(*hashes)),
    )
    vectors_df = embeddings.select(*columns).filter(isnotnull("id"))
    vectors_df = materialize_shared(
        deduplicate_by_key(vectors_df, ["id"], [asc_nulls_last("fingerprint")])
    )
    exact_groups_df = group_exact_duplicates(vectors_df.select("id", "fingerprint"))

    distinct_df = vectors_df.join(
        exact_groups_df.filter("id = representative"), "id", "semi"
    )
    max_space_rows = (
        distinct_df.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    num_tables, bits = choose_lsh_params(max_space_rows, threshold, recall)

    @arrow_udf("array<long>")
    def lsh_keys_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _compute_lsh_keys(num_tables, bits, seed, batches)

    lsh_keys_df = distinct_df.select(
        "id", "space", explode_outer(lsh_keys_udf("payload")).alias("key")
    )
    clusters_df = cluster_by_links(
        exact_groups_df,
        lsh_keys_df.select("id", struct("key", "space").alias("bucket")),
        lambda candidates_df: candidates_df.join(vectors_df, "id"),
        linked=partial(_cosine_at_least, threshold),
        close=partial(
            _cosine_at_least,
            math.cos(max(0.0, math.acos(threshold) / 2 - _ANGLE_TOLERANCE)),
        ),
    )
    is_canonical = col("id") == col("component_id")
    return clusters_df.select(
        col("id").alias("vec_id"), "n_links", "component_id", is_canonical.alias("kept")
    )
