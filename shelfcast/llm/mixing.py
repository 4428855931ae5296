"""Mix sources to target weights by sampling whole documents to fit each source's budget."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.frames import materialize_shared, unnest_row
from shelfcast.llm.knapsack import fit_budget
from shelfcast.llm.skew import join_plan, salted_join, deterministic_uniform, with_rank
from shelfcast.llm.words import word_count


def _null_safe_source_key() -> Column:
    """Return the source as a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing any excess until no source exceeds its cap."""
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    cap = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - (capped_size or 0)) / uncapped_weight) <= scale
        ):
            return sources.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            )
        scale = next_scale


def _fit_source_budget(histogram: pa.Table, seed: int) -> pa.Table:
    """Add the number of full ``epochs`` and the per-size ``quota`` of extra documents to a source's histogram."""
    histogram = histogram.sort_by("size")
    source = histogram.slice(0, 1).to_pylist()[0]
    sizes = histogram["size"].to_numpy()
    counts = histogram["documents"].to_numpy()
    epochs, remaining = divmod(round(source["target"]), source["source_size"] or 1)
    quota = np.zeros_like(counts)
    non_empty = sizes > 0
    if remaining:
        rng = np.random.default_rng([seed, source["source_size"]])
        quota[non_empty] = fit_budget(
            sizes[non_empty], counts[non_empty], remaining, rng
        )
    return histogram.append_column(
        "epochs", pa.array(epochs * non_empty)
    ).append_column("quota", pa.array(quota))


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int,
    size: Column | None,
) -> DataFrame:
    """Return rows nested by ``nest_row``, with ``kind`` (source and size), ``source_size``, ``target`` and ``copies``."""
    key = struct("doc_id", "source", xxhash64("text").alias("text"))
    if size is not None:
        size = greatest(size.cast("long"), lit(0))
        key = key.withField("size", size)
    sizes = docs.select(
        _null_safe_source_key(),
        *alias_columns(key=key, size=word_count(col("text")) if size is None else size),
    )
    key_counts = materialize_shared(
        sizes.groupBy("key", "origin", "size").agg(count("*").alias("rows"))
    )

    histogram = key_counts.groupBy("origin", "size").agg(
        F.sum("rows").alias("documents")
    )
    source_sizes = key_counts.groupBy("origin").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize_shared(
        source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )
    histogram = histogram.join(
        _with_targets(sources, budget_share, max_epochs), "origin"
    )
    quota_schema = histogram.withColumns(
        {"epochs": col("documents"), "quota": col("documents")}
    ).schema
    quotas = histogram.groupBy("origin").applyInArrow(
        lambda group: _fit_source_budget(group, seed), quota_schema
    )

    stratum = struct("origin", "size").alias("kind")
    ranked = with_rank(
        key_counts.select("key", "rows", stratum),
        ["kind"],
        deterministic_uniform(seed, "key"),
        ["key"],
        col("rows"),
    )
    plan = salted_join(
        materialize_shared(ranked),
        quotas.select(stratum, "source_size", "target", "epochs", "quota"),
        "kind",
        "key",
    )
    has_extra_copy = col("rank") + col("repeat") < col("quota")
    return join_plan(docs, key, plan).withColumn(
        "copies", col("epochs") + has_extra_copy.cast("long")
    )


def plan_source_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    ``weights`` has ``source`` and ``weight`` columns. The budget is ``budget_share`` of the total size (in
    words by default), and each source is capped at ``max_epochs`` times its own size. A source is repeated
    for as many full epochs as fit. For the remainder, its documents are counted by exact size, a bounded
    knapsack decides how many of each size meet the target, and those are sampled using ``seed``. A source
    deviates from its target by at most half its longest document, and typically by less than one word.

    Null is treated as a regular source. Sources without a positive weight and documents of size 0 are
    never sampled. Duplicate rows and rows with a null ``doc_id`` each count as a separate document.
    """
    plan = _build_mix_plan(docs, weights, budget_share, max_epochs, seed, size)
    plan_cols = {name: col(name) for name in ("source_size", "target", "copies")}
    return unnest_row(plan, size=col("kind.size"), **plan_cols)


def build_mixed_corpus(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return the mixed corpus: each input row, unchanged, repeated as many times as ``plan_source_mix`` specifies."""
    plan = _build_mix_plan(docs, weights, budget_share, max_epochs, seed, size)
    return unnest_row(
        plan.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )
