"""Exact Jaccard similarity self-join of documents on their word shingles."""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, xxhash64

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.arrays import (
    CHUNK_BYTES,
    find_equal_runs,
    flatten_list_array,
    segment_sums,
    hash_integers,
    split_segments,
    iter_text_chunks,
    to_list_array,
)
from shelfcast.llm.frames import (
    nest_row,
    broadcast_if_small,
    cleanup_intermediates,
    map_batches,
    materialize_shared,
    unnest_row,
)
from shelfcast.llm.linking import group_exact_duplicates, cluster_by_links
from shelfcast.llm.partenum import Signatures, compute_signatures
from shelfcast.llm.shingles import jaccard_at_least, build_shingle_sets
from shelfcast.llm.skew import get_shuffle_partitions
from shelfcast.operators.ranking import deduplicate_by_key
from shelfcast.session import override_sql_conf

# A signature found in at least this many documents of one chunk is a hot key, and is salted across tasks to avoid skew.
HOT_SIGNATURE_THRESHOLD = 8

# Shingling allocates temporary arrays many times the size of the text, so it runs on chunks of this size.
_SHINGLE_CHUNK_BYTES = 2**19
_SHINGLES_PER_PARTITION = 2**20
# Arrow batches and vectored read buffers use off-heap memory, which is scarce when the heap is full.
_SMALL_BUFFER_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "128",
    "parquet.hadoop.vectored.io.enabled": "false",
}
_TEXT_KEY = ["id", "text_hash"]
_SIGNATURE_BATCH_SCHEMA = (
    "route long, signatures array<long>, ids array<long>, needed array<int>"
)
_SHARED_SIGNATURE_SCHEMA = "id long, needed int, bucket long, holders long"


def _fingerprints(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _SHINGLE_CHUNK_BYTES):
        shingles, sizes = build_shingle_sets(chunk["text"], width)
        digests = [
            xxhash.xxh3_128_digest(segment) if len(segment) else None
            for segment in split_segments(shingles, sizes)
        ]
        metadata = chunk.drop_columns("text").append_column(
            "n_shingles", pa.array(sizes)
        )
        yield metadata.append_column("fingerprint", pa.array(digests, pa.binary()))


def _build_shingle_payloads(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _SHINGLE_CHUNK_BYTES):
        shingles, sizes = build_shingle_sets(chunk["text"], width)
        yield chunk.drop_columns("text").append_column(
            "payload", to_list_array(shingles.view(np.int64), sizes)
        )


def _flush_signatures(buffer: list[Signatures], num_partitions: int) -> pa.RecordBatch:
    """Flush buffered signatures, whose ``holders`` are document ids, into one row per partition (``route``).

    The lowest bit flags a hot signature. One occurrence stays unsalted so that the flag reaches the
    signature's default partition, where occurrences from other chunks arrive. The rest are salted.
    """
    values, ids, min_overlaps = map(np.concatenate, zip(*buffer, strict=True))
    buffer.clear()
    values = values.view(np.int64) >> 1
    is_hot, is_salted = _hot_value_masks(values)
    partition_ids = values % num_partitions
    partition_ids[is_salted] = (
        values[is_salted] ^ hash_integers(ids[is_salted]).view(np.int64)
    ) % num_partitions
    values <<= 1
    values |= is_hot

    order = np.argsort(partition_ids, kind="stable")
    starts, counts = find_equal_runs(partition_ids[order])
    list_columns = [
        to_list_array(column[order], counts) for column in (values, ids, min_overlaps)
    ]
    return pa.record_batch(
        [partition_ids[order[starts]], *list_columns],
        names=["route", "signatures", "ids", "needed"],
    )


def _hot_value_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of values occurring at least ``HOT_SIGNATURE_THRESHOLD`` times, and a copy excluding one of each."""
    order = np.argsort(values)
    starts, counts = find_equal_runs(values[order])
    is_hot = np.zeros(len(values), bool)
    is_hot[order] = np.repeat(counts >= HOT_SIGNATURE_THRESHOLD, counts)
    is_salted = is_hot.copy()
    is_salted[order[starts]] = False
    return is_hot, is_salted


def _partition_signatures(
    width: int,
    threshold: Fraction,
    num_partitions: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's signatures as one row per partition, which shuffles far less than one row per signature.

    Only signatures are buffered, so a full chunk's texts and shingles are never in memory at once.
    """
    buffer, text_bytes = [], 0
    for texts in iter_text_chunks(batches, _SHINGLE_CHUNK_BYTES):
        signatures = compute_signatures(
            *build_shingle_sets(texts["text"], width), threshold
        )
        buffer.append(
            Signatures(
                signatures.values,
                texts["id"].to_numpy()[signatures.holders],
                signatures.needed.astype(np.int32),
            )
        )
        if (text_bytes := text_bytes + texts.nbytes) >= CHUNK_BYTES:
            text_bytes = 0
            yield _flush_signatures(buffer, num_partitions)
    if buffer:
        yield _flush_signatures(buffer, num_partitions)


def _find_shared_signatures(partition: pa.Table) -> pa.Table:
    """Bucket documents by a partition's shared signatures. Non-hot signatures with the same documents share a bucket."""
    values, ids, min_overlaps = (
        flatten_list_array(partition[name])[0]
        for name in ("signatures", "ids", "needed")
    )
    order = np.argsort(values)
    starts, counts = find_equal_runs(values[order] >> 1)
    tagged_values = values[order[starts + counts - 1]]
    is_shared = (counts > 1) | (tagged_values & 1 == 1)
    order = order[np.repeat(is_shared, counts)]
    tagged_values = tagged_values[is_shared]
    counts = counts[is_shared]

    is_hot = tagged_values & 1 == 1
    buckets = np.where(
        is_hot,
        tagged_values,
        segment_sums(hash_integers(ids[order]), counts).view(np.int64),
    )
    doc_counts = np.where(is_hot, np.iinfo(np.int64).max, counts)
    columns = [
        ids[order],
        min_overlaps[order],
        np.repeat(buckets, counts),
        np.repeat(doc_counts, counts),
    ]
    return pa.table(columns, names=["id", "needed", "bucket", "holders"])


def _find_candidate_buckets(
    texts_df: DataFrame, width: int, threshold: Fraction, num_shingles: int
) -> DataFrame:
    """Return ``id`` and ``bucket`` rows such that every pair meeting the threshold shares a bucket.

    Uses prefix filtering: a set shares at least ``needed`` signatures with any match, so its ``needed`` - 1
    most frequent ones can be dropped and the pair still shares its rarest. This prunes boilerplate buckets.
    """
    num_partitions = max(
        get_shuffle_partitions(texts_df),
        math.ceil(num_shingles / _SHINGLES_PER_PARTITION),
    )
    signatures_df = map_batches(
        texts_df,
        partial(_partition_signatures, width, threshold, num_partitions),
        _SIGNATURE_BATCH_SCHEMA,
    )
    shared_df = signatures_df.groupBy("route").applyInArrow(
        _find_shared_signatures, _SHARED_SIGNATURE_SCHEMA
    )
    frequency_window = Window.partitionBy("id", "needed").orderBy(
        desc("holders"), "bucket"
    )
    cumulative_df = (
        shared_df.groupBy(*shared_df.columns)
        .count()
        .withColumn("passed", F.sum("count").over(frequency_window))
    )
    return cumulative_df.filter("passed >= needed").select("id", "bucket")


@cleanup_intermediates
def cluster_by_jaccard(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``n_shingles`` and ``component_id`` per ``doc_id``.

    ``component_id`` is the smallest id in the connected component. Two documents are linked if their sets
    of ``width``-word shingles (see ``build_shingle_sets``) have a Jaccard similarity of at least ``threshold``.
    PartEnum signatures find every such pair, and candidates are verified on the full sets. ``count_links``
    adds an ``n_links`` column, at the cost of more comparisons in large clusters.

    Null texts and texts without words are never linked. Rows with a null id are dropped, and the rest
    are deduplicated by id, keeping the text with the smallest hash.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    with override_sql_conf(docs.sparkSession, _SMALL_BUFFER_SETTINGS):
        return _build_clusters(
            docs, width, Fraction(threshold).limit_denominator(10**6), count_links
        )


def _build_clusters(
    docs: DataFrame, width: int, threshold: Fraction, count_links: bool
) -> DataFrame:
    keys = alias_columns(id=col("doc_id").cast("long"), text_hash=xxhash64("text"))
    texts_df = docs.filter(isnotnull("doc_id")).select(*keys, col("text").alias("text"))
    fingerprint_schema = "id long, text_hash long, n_shingles long, fingerprint binary"
    fingerprints_df = materialize_shared(
        map_batches(texts_df, partial(_fingerprints, width), fingerprint_schema)
    )
    exact_groups_df = group_exact_duplicates(
        materialize_shared(deduplicate_by_key(fingerprints_df, ["id"], ["text_hash"]))
    )

    representatives_df = exact_groups_df.filter("id = representative")
    duplicate_keys_df = materialize_shared(
        fingerprints_df.select(_TEXT_KEY).subtract(representatives_df.select(_TEXT_KEY))
    )
    num_shingles = representatives_df.agg(F.sum("n_shingles")).first()[0] or 0
    distinct_texts_df = texts_df.join(
        broadcast_if_small(duplicate_keys_df), _TEXT_KEY, "left_anti"
    )
    buckets_df = _find_candidate_buckets(
        distinct_texts_df, width, threshold, num_shingles
    )

    def attach_shingle_sets(candidates_df: DataFrame) -> DataFrame:
        schema = candidates_df.withColumn(
            "payload", lit(None).cast("array<long>")
        ).schema
        candidate_texts_df = texts_df.join(
            broadcast_if_small(candidates_df), _TEXT_KEY
        ).select(*candidates_df.columns, "text")
        return map_batches(
            candidate_texts_df, partial(_build_shingle_payloads, width), schema
        )

    is_linked = partial(jaccard_at_least, threshold)
    is_close = (
        partial(jaccard_at_least, (1 + threshold) / 2) if count_links else is_linked
    )
    clusters_df = cluster_by_links(
        exact_groups_df, buckets_df, attach_shingle_sets, is_linked, is_close
    )
    return clusters_df.select(
        col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_jaccard`` cluster, plus all rows with a null id."""
    canonical_df = (
        cluster_by_jaccard(docs, width, threshold)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    df = nest_row(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    deduped_df = deduplicate_by_key(
        df.filter(isnotnull("doc_id")), ["doc_id"], ["text_hash"]
    ).join(canonical_df, "doc_id", "semi")
    return unnest_row(deduped_df.unionByName(df.filter(isnull("doc_id"))))
