"""Sharding by proportional stratified interleaving, so that each shard preserves the corpus' source mixture."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64

from shelfcast.llm.frames import materialize_shared, unnest_row
from shelfcast.llm.skew import join_plan, deterministic_uniform, with_rank


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    stratum: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    The rows of each stratum are ranked in a seeded random order. Sorting all rows by their fractional
    rank within their stratum distributes every stratum evenly across the corpus, which is then split into
    shards whose row counts differ by at most one. Every shard, and any long range within one, therefore
    matches the overall mixture. Only built-in functions are used, and the wide columns are shuffled once.

    The random order is derived from the ``identity`` columns, so different texts with a null or duplicate id
    are still randomised and distributed across tasks. Rows with the same stratum and identity are all kept
    and placed consecutively. Null is a separate stratum. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    key = struct(col(stratum).alias("stratum"), xxhash64(*identity).alias("identity"))
    key_counts = (
        docs.groupBy(key.alias("key"))
        .agg(count("*").alias("rows"))
        .withColumn("stratum", col("key.stratum"))
    )
    ranked = with_rank(
        materialize_shared(key_counts),
        ["stratum"],
        deterministic_uniform(seed, "key"),
        ["key"],
        col("rows"),
    )
    # Give each stratum a random offset; otherwise all small strata would land in the same shards.
    fraction = (
        col("rank") + deterministic_uniform(seed, lit("phase"), "stratum")
    ) / col("group_weight")
    fractional_ranks = materialize_shared(
        ranked.select("key", "rows", fraction.alias("fraction"))
    )
    interleaved = with_rank(fractional_ranks, [], col("fraction"), ["key"], col("rows"))

    assigned = join_plan(
        docs, key, interleaved.select("key", "rank", col("group_weight").alias("total"))
    )
    assigned = assigned.withColumn("position", col("rank") + col("repeat"))
    assigned = assigned.withColumn("shard", expr(f"position * {num_shards} div total"))
    shard_start = expr(f"(shard * total + {num_shards - 1}) div {num_shards}")
    return unnest_row(
        assigned, shard=col("shard").cast("int"), slot=col("position") - shard_start
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Reading the files of a ``shard=N`` partition in name order yields its rows in ``slot`` order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
