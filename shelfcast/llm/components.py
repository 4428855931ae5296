"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.frames import materialize_shared
from shelfcast.llm.skew import lookup_join


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low", "high", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high", "low")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(*alias_columns(high=high, low=col("lowest"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        *alias_columns(is_high=F.max("is_high"), degree=count("*"))
    )
    return nodes.filter("is_high = 1 AND degree > 1").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``id`` to ``component_id``, the minimum id in its component. The minimum id itself gets no row.

    ``pairs`` is an edge list with two id columns. The number of iterations grows logarithmically with
    component size. Each step is materialized to shared storage, and the edges of high-degree nodes stay
    distributed across partitions, so no task holds an entire component.
    """
    src, dst = map(col, pairs.columns)
    edges = pairs.filter(src != dst).select(
        *alias_columns(high=greatest(src, dst), low=least(src, dst))
    )
    edges = materialize_shared(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_shared(_large_star(materialize_shared(_small_star(edges))))
    return edges.toDF("id", "component_id")
