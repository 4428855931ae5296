"""Cluster linked items from candidate buckets without enumerating every pair in a bucket.

Exact duplicates are first collapsed into one weighted item. Each item is then assigned a pivot (``home``):
the most frequent minimum id across its buckets. Items close to their pivot form its *core*, which is known
to be connected without pairwise comparison, so large groups of near-duplicates cost one comparison per item.
A pivot's core and non-core items form two *cells*. Cells that share a bucket are compared exactly, in *tiles*
of two size-bounded blocks. Tiles that share their larger block are shuffled as one tile group (``bundle``),
which holds that block once and emits only link counts and a spanning forest. No row ever holds a whole block.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.arrays import flatten_list_array, split_segments
from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import map_batches, materialize_shared
from shelfcast.llm.skew import lookup_join, salted_join
from shelfcast.operators.ranking import deduplicate_by_key

# Compares every left payload with every right payload and returns a boolean match matrix.
PairPredicate = Callable[[Sequence[np.ndarray], Sequence[np.ndarray]], np.ndarray]

# Approximate block size limits, in payload values and in items, whichever is reached first.
BLOCK_VALUES = 2**19
BLOCK_ITEMS = 1024
# Buckets with more cells than this are split into partitions of about this size.
PART_CELLS = 256

_TILE_GROUPS_PER_BATCH = 64


def group_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``representative`` (the smallest ``id``) and ``copies`` (the row count) for each ``fingerprint``.

    ``rows`` must be materialized and have one row per id. Both columns are null if the fingerprint is null.
    """
    duplicate_groups = rows.groupBy("fingerprint").agg(
        *alias_columns(representative=F.min("id"), copies=count("*"))
    )
    return materialize_shared(
        salted_join(rows, duplicate_groups, "fingerprint", "id", "left").drop(
            "fingerprint"
        )
    )


def _assign_blocks(items: DataFrame, close: PairPredicate) -> DataFrame:
    """Assign each item a ``block`` and count the copies in its cell. Cells sort by ``weight``, their total item size."""

    @arrow_udf("boolean")
    def is_close(payloads: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = zip(
            split_segments(*flatten_list_array(payloads)),
            split_segments(*flatten_list_array(pivots)),
            strict=True,
        )
        return pa.array(
            [bool(close([payload], [pivot])[0, 0]) for payload, pivot in pairs],
            pa.bool_(),
        )

    pivots = items.select(*alias_columns(home=col("id"), centre=col("payload")))
    non_pivots = salted_join(items.filter("id != home"), pivots, "home", "id")
    flagged = non_pivots.withColumn("core", is_close("payload", "centre")).drop(
        "centre"
    )
    flagged = flagged.unionByName(
        items.filter("id = home").withColumn("core", lit(True))
    )
    weight = greatest(F.size("payload"), lit(BLOCK_VALUES // BLOCK_ITEMS))
    flagged = materialize_shared(
        flagged.select(
            "id",
            "copies",
            *alias_columns(cell=struct("home", "core"), own_weight=weight),
        )
    )

    sizes = flagged.groupBy("cell").agg(
        *alias_columns(weight=F.sum("own_weight"), cell_copies=F.sum("copies"))
    )
    num_blocks = ceil(col("weight") / BLOCK_VALUES)
    cell = struct(
        "weight",
        *alias_columns(home=col("cell.home"), core=col("cell.core"), blocks=num_blocks),
    )
    block = struct(*alias_columns(cell=cell, number=pmod(xxhash64("id"), num_blocks)))
    return materialize_shared(
        lookup_join(flagged, sizes, "cell", "id").select(
            "id", "copies", "cell_copies", block.alias("block")
        )
    )


def _find_candidate_cell_pairs(bucket_cells: DataFrame) -> DataFrame:
    """Return the cell pairs (``left`` < ``right``) in each bucket of a materialized (``bucket``, ``cell``) table.

    The join key includes a pair of bucket partitions, which spreads skewed buckets across tasks.
    """
    bucket_sizes = bucket_cells.groupBy("bucket").count().filter("count > 1")
    num_parts = ceil(col("count") / PART_CELLS)
    salt_cols = alias_columns(
        own=pmod(xxhash64("cell"), num_parts),
        other=explode(sequence(lit(0), num_parts - 1)),
    )
    salted = lookup_join(bucket_cells, bucket_sizes, "bucket", "cell").select(
        "bucket", "cell", *salt_cols
    )
    left = salted.toDF("bucket", "left", "left_part", "right_part")
    right = salted.toDF("bucket", "right", "right_part", "left_part")
    pairs = left.join(right, ["bucket", "left_part", "right_part"])
    return pairs.filter(col("left") < col("right")).select("left", "right")


def _build_tiles(members: DataFrame, item_blocks: DataFrame) -> DataFrame:
    """Return the (``left``, ``right``) block pairs of cells that share a bucket, skipping pairs within a core."""
    bucket_cells = materialize_shared(
        members.join(item_blocks, "id").select("bucket", "block.cell").distinct()
    )
    self_pairs = item_blocks.filter("NOT block.cell.core").select(
        "block.cell", "block.cell"
    )
    left, right = col("left"), col("right")
    tiles = _find_candidate_cell_pairs(bucket_cells).union(self_pairs).distinct()
    for side in ("left", "right"):
        exploded = tiles.withColumn(
            "number", explode(sequence(lit(0), col(side)["blocks"] - 1))
        )
        tiles = exploded.withColumn(
            side, struct(col(side).alias("cell"), "number")
        ).repartition(left, right)
    return materialize_shared(tiles.filter(left <= right).select(left, right))


def _local_connected_components(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node in its connected component."""
    roots = np.arange(size)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _group_tiles(tiles: DataFrame) -> DataFrame:
    """List the blocks of each tile group: one right block and about a block's worth of left (``guest``) blocks.

    A large cell is paired with many small cells, so it is shuffled once per group instead of once per pair.
    A block that is compared with itself forms a group with no ``guest`` blocks.
    """
    weight = ceil(col("left.cell.weight") / col("left.cell.blocks"))
    preceding_weight = (
        F.sum(weight).over(Window.partitionBy("right").orderBy("left")) - weight
    )
    is_cross_block = col("left") != col("right")
    numbered = tiles.withColumn(
        "number", when(is_cross_block, floor(preceding_weight / BLOCK_VALUES))
    )
    tile_groups = numbered.groupBy("right", "number").agg(
        collect_list(when(is_cross_block, col("left"))).alias("guests")
    )
    blocks = posexplode(concat(array("right"), "guests")).alias("place", "block")
    exploded = tile_groups.withColumn("bundle", monotonically_increasing_id()).select(
        "bundle", blocks
    )
    return materialize_shared(
        exploded.select("bundle", "block", (col("place") > 0).alias("guest"))
    )


def _iter_items(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("bundle", "guest", "id", "copies")
        )
        yield from zip(
            *columns, split_segments(*flatten_list_array(batch["payload"])), strict=True
        )


def _link_tile_group(linked: PairPredicate, items: Iterable[tuple]) -> np.ndarray:
    """Return the ids, roots and link counts of a tile group's linked items. ``guest`` rows must come last."""
    _, is_left, ids, copies, payloads = zip(*items, strict=True)
    ids, copies, num_right = (
        np.array(ids),
        np.array(copies),
        len(ids) - np.count_nonzero(is_left),
    )
    if num_right == len(ids):
        left = right = slice(None)
        adjacency = np.triu(linked(payloads, payloads), 1)
    else:
        left = slice(num_right, None)
        right = slice(num_right)
        adjacency = linked(payloads[left], payloads[right])
    if not adjacency.any():
        return np.empty((3, 0), np.int64)
    ids, nodes = np.unique(np.append(ids[left], ids[right]), return_inverse=True)
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(
        link_counts,
        nodes,
        np.append(adjacency @ copies[right], copies[left] @ adjacency),
    )
    rows, columns = np.nonzero(adjacency)
    roots = ids[
        _local_connected_components(
            len(ids), nodes[rows], nodes[len(adjacency) + columns]
        )
    ]
    return np.stack([ids, roots, link_counts])[:, link_counts > 0]


def _compare_tile_groups(
    linked: PairPredicate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare tile groups, holding one in memory at a time. A group's rows must be contiguous but may span batches."""
    results = (
        _link_tile_group(linked, items)
        for _, items in groupby(_iter_items(batches), itemgetter(0))
    )
    while chunk := list(islice(results, _TILE_GROUPS_PER_BATCH)):
        yield pa.record_batch(
            list(np.ascontiguousarray(np.hstack(chunk))), names=["id", "root", "links"]
        )


def _compute_tile_links(
    items: DataFrame, item_blocks: DataFrame, tiles: DataFrame, linked: PairPredicate
) -> DataFrame:
    """Return the link count (``links``) and local component ``root`` of each linked item, per tile group."""
    tile_groups = _group_tiles(tiles)
    tile_items = items.join(
        item_blocks.join(tile_groups.select("block").distinct(), "block").select(
            "id", "block"
        ),
        "id",
    )
    # Force a sort-merge join: near-duplicates compress so well that their file size could trigger a broadcast.
    joined = tile_groups.join(tile_items.hint("merge"), "block").select(
        "bundle", "guest", "id", "copies", "payload"
    )
    sorted_items = joined.repartition("bundle").sortWithinPartitions(
        "bundle", "guest", "id"
    )
    return map_batches(
        sorted_items,
        partial(_compare_tile_groups, linked),
        "id long, root long, links long",
    )


def cluster_by_links(
    duplicate_groups: DataFrame,
    members: DataFrame,
    with_payloads: Callable[[DataFrame], DataFrame],
    linked: PairPredicate,
    close: PairPredicate,
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` (the smallest reachable id) to the output of ``group_exact_duplicates``.

    ``members`` maps representatives (``id``) to buckets (``bucket``); every link within a bucket is found.
    ``with_payloads`` adds the ``payload`` array, which the predicates compare, to a subset of ``duplicate_groups``.
    ``close`` must imply ``linked``. ``n_links`` is exact if all items close to the same item are pairwise
    linked, which holds for a metric when ``close`` means within half the linking distance.
    """
    members = materialize_shared(members)
    buckets = members.groupBy("bucket").agg(
        *alias_columns(leader=F.min("id"), last=F.max("id"))
    )
    members = materialize_shared(
        lookup_join(
            members, buckets.filter("leader < last").drop("last"), "bucket", "id"
        )
    )
    pivots = members.groupBy("id").agg(mode("leader", deterministic=True).alias("home"))
    items = with_payloads(
        materialize_shared(duplicate_groups.join(pivots, "id"))
    ).select("id", "copies", "home", "payload")
    items = materialize_shared(deduplicate_by_key(items, ["id"], ["home"]))
    item_blocks = _assign_blocks(items, close)

    core_links = item_blocks.filter("block.cell.core").select(
        "id", "block.cell.home", col("cell_copies") - col("copies")
    )
    links = materialize_shared(
        _compute_tile_links(
            items, item_blocks, _build_tiles(members, item_blocks), linked
        ).union(core_links)
    )
    link_counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = link_counts.join(
        connected_components(links.select("id", "root")), "id", "left"
    )
    clustered = lookup_join(
        duplicate_groups,
        components.withColumnRenamed("id", "representative"),
        "representative",
        "id",
        "left",
    )
    n_links = coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    return clustered.withColumns(
        {
            "n_links": n_links,
            "component_id": coalesce("component_id", "representative", "id"),
        }
    )
