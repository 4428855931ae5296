"""Skew-resistant joins and rankings that stay distributed when a hot key accounts for most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

from shelfcast.llm.frames import nest_row, materialize_shared

# Broadcast threshold for lookup tables, in scalar values (rows times columns).
MAX_LOOKUP_VALUES = 500_000

_SLICES_PER_PARTITION = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which is also the useful number of splits for a hot key."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2.0**53


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per ``key``, salting the join key with a hash of ``salt_by``.

    A lookup row is replicated only for the salts that occur with its key, so rare keys do not fan out.
    """
    salted = rows.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(rows)))
    )
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")


def _values_per_row(kind: DataType) -> int | None:
    """Count the numeric and boolean scalars in a data type, or return None if its size may be unbounded."""
    if not isinstance(kind, StructType):
        return 1 if isinstance(kind, NumericType | BooleanType) else None
    widths = [_values_per_row(field.dataType) for field in kind]
    return None if None in widths else sum(widths)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup table's schema and row count show it is small, else ``salted_join``."""
    if width := _values_per_row(lookup.schema):
        lookup = materialize_shared(lookup)
        if width * lookup.count() <= MAX_LOOKUP_VALUES:
            return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, salt_by, how)


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    tiebreakers: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add ``rank``, the cumulative weight of the preceding rows in the group, and ``group_weight``, the group total.

    The weight defaults to 1. Rows are ordered by ``sort_key``, which must be uniform in [0, 1), and then
    by ``tiebreakers``. Each group is range-partitioned on ``sort_key`` into slices that are ranked independently;
    only the slice totals go through a single task. Nulls form their own group. ``df`` is read twice.
    """
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df)
    rows = df.withColumns(
        {"_place": sort_key, "_weight": lit(1) if weight is None else weight}
    )
    rows = rows.withColumn(
        "_slice",
        struct(*group_cols, floor(col("_place") * num_slices).alias("_number")),
    )
    group_window = Window.partitionBy(*(col("_slice")[name] for name in group_cols))
    slice_weights = rows.groupBy("_slice").agg(F.sum("_weight").alias("held"))
    offsets = slice_weights.select(
        "_slice",
        (
            F.sum("held").over(group_window.orderBy("_slice._number")) - col("held")
        ).alias("_before"),
        F.sum("held").over(group_window).alias("group_weight"),
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_place", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank = col("_before") + F.sum("_weight").over(running_window) - col("_weight")
    return rows.join(offsets, "_slice").select(
        *df.columns, rank.alias("rank"), "group_weight"
    )


def join_plan(df: DataFrame, key: Column, plan: DataFrame) -> DataFrame:
    """Nest the rows with ``nest_row``, join ``plan`` on ``key`` and add ``repeat``, a zero-based row number per key.

    Operators build their plans from keys alone and shuffle the wide rows only here. A struct key is null-safe.
    """
    duplicate_index = row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    # Cast to the plan's exact key type, including nullability, so the window and the join share one shuffle.
    nested = nest_row(df, key=key.cast(plan.schema["key"].dataType))
    return nested.withColumn("repeat", duplicate_index).join(plan, "key")
