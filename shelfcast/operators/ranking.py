"""Deduplication, ranking and ordinal encoding that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StringType

from shelfcast.functions.columns import alias_columns
from shelfcast.scratch import materialize

MAX_BROADCAST_BYTES = 8 * 2**20
# Estimated size of a code table row, excluding its string value.
_CODE_BYTES = 32

# Size limit for broadcasting join keys to avoid shuffling a much larger table.
MAX_KEY_BYTES = 64 * 2**20
# Estimated overhead per string, and size per non-string value.
_TEXT_BYTES, _VALUE_BYTES = 64, 8


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark plans a filter on rank 1 as a window group limit that also runs before the shuffle, so each task
    emits one row per key regardless of the number of duplicates.
    """
    rank = row_number().over(Window.partitionBy(*key_columns).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def fits_in_broadcast(keys: DataFrame) -> bool:
    """Check whether materialized keys fit in ``MAX_KEY_BYTES``. Keys compress too well for file size to be reliable."""
    string_columns = [
        field.name for field in keys.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = _TEXT_BYTES * len(string_columns) + _VALUE_BYTES * (
        len(keys.columns) - len(string_columns)
    )
    (size_bytes,) = keys.agg(
        F.sum(
            sum(
                (zeroifnull(octet_length(name)) for name in string_columns),
                lit(fixed_bytes),
            )
        )
    ).first()
    return (size_bytes or 0) <= MAX_KEY_BYTES


def apply_join_hint(keys: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized keys fit, otherwise a sort-merge join, regardless of file size."""
    return broadcast(keys) if fits_in_broadcast(keys) else keys.hint("merge")


def deduplicate_by_id(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str],
    ids: DataFrame | None = None,
) -> DataFrame:
    """Like ``deduplicate_by_key``, but sort and shuffle only rows that share an ID. Suits wide rows with few duplicates.

    IDs are counted eagerly, from ``ids`` if that column is stored separately, and ``df`` is scanned
    twice more. Falls back to a full shuffle if there are too many duplicate IDs to broadcast.
    """
    duplicate_ids = materialize(
        (df if ids is None else ids)
        .groupBy(id_column)
        .count()
        .filter("count > 1")
        .select(id_column)
    )
    if not fits_in_broadcast(duplicate_ids):
        return deduplicate_by_key(df, [id_column], order_by)
    flagged = df.join(
        broadcast(duplicate_ids.toDF("_repeated")),
        col(id_column) == col("_repeated"),
        "left",
    )
    is_unique = isnull("_repeated") & isnotnull(id_column)
    return (
        flagged.filter(is_unique)
        .union(deduplicate_by_key(flagged.filter(~is_unique), [id_column], order_by))
        .drop("_repeated")
    )


def get_top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. The limit is applied before the ranking window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_column, row_number().over(Window.orderBy(*order_by)))
    )


def build_ordinal_encodings(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Build a lookup table per string column, mapping each distinct ``value`` to a 0-based ``code`` in sort order.

    Values are range-partitioned, sorted and numbered within each partition. Per-partition statistics
    are then collected to the driver to compute offsets that make the codes consecutive across partitions.
    """
    values = (
        df.unpivot([], list(columns), "attribute", "value")
        .dropna()
        .distinct()
        .orderBy("attribute", "value")
    )
    indexed = materialize(
        values.withColumns(
            {"part": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    aggregates = alias_columns(
        rows=count("*"),
        first_id=F.min("id"),
        bytes=F.sum(octet_length("value") + _CODE_BYTES),
    )
    partition_stats = sorted(
        indexed.groupBy("attribute", "part").agg(*aggregates).collect()
    )
    return {
        name: _build_code_table(
            indexed.filter(col("attribute") == name),
            [stats for stats in partition_stats if stats.attribute == name],
        )
        for name in columns
    }


def _build_code_table(indexed: DataFrame, partition_stats: Sequence[Row]) -> DataFrame:
    offset_entries, next_code = [], 0
    for stats in partition_stats:
        offset_entries += [stats.part, next_code - stats.first_id]
        next_code += stats.rows
    offset = create_map(*map(lit, offset_entries)).cast("map<int, bigint>")[col("part")]
    codes = indexed.select("value", (col("id") + offset).cast("int").alias("code"))
    # Broadcast small code tables, since a shuffle join on a low-cardinality column would be skewed.
    return (
        broadcast(codes)
        if sum(stats.bytes for stats in partition_stats) <= MAX_BROADCAST_BYTES
        else codes
    )


def broadcast_if_small(codes: DataFrame, value_column: str) -> DataFrame:
    """Add a broadcast hint to a code table if its estimated size is at most ``MAX_BROADCAST_BYTES``."""
    (size_bytes,) = codes.agg(
        F.sum(octet_length(col(value_column).cast("string")) + _CODE_BYTES)
    ).first()
    return broadcast(codes) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else codes
