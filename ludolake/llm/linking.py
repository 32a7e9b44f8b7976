"""Cluster similar items from hash buckets without materializing candidate pairs as rows.

Exact duplicates are collapsed first. The remaining items that share buckets form groups, which are split into blocks
of bounded load. Two blocks whose groups share a bucket form a tile. Each candidate pair therefore belongs to exactly
one tile, where it is verified by matrix multiplication. A tile returns one row per linked item, and a skewed bucket
is spread across many tiles and tasks.
"""

import math
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import iter_sorted_groups
from ludolake.operators.skew import lookup_join
from ludolake.runtime import checkpointed, get_shuffle_partitions

BLOCK_ITEMS = 1024

_MIN_BLOCK_ITEMS = 32
_TILES_PER_TASK = 2
_TILES_PER_BATCH = 256

# Takes a tile and two arrays of row indices, and returns a boolean matrix marking the linked pairs.
Verifier = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Return one row per `id` with its `fingerprint` and its duplicate group's `representative` and size (`copies`).

    An item with a null fingerprint forms its own group. If several rows share an id, the minimum fingerprint is used.
    """
    members = items.groupBy("id").agg(F.min("fingerprint").alias("fingerprint"))
    groups = members.groupBy("fingerprint").agg(
        F.min("id").alias("representative"), F.count("*").alias("copies")
    )
    singleton_defaults = {
        "representative": F.coalesce("representative", "id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return checkpointed(
        lookup_join(members, groups, "fingerprint", spread_by=["id"]).withColumns(
            singleton_defaults
        )
    )


def select_representatives(members: DataFrame) -> DataFrame:
    """Return `id`, `fingerprint` and `copies` for the representative of each non-null fingerprint."""
    return members.filter("id = representative AND fingerprint IS NOT NULL").drop(
        "representative"
    )


def _choose_block_size(groups: DataFrame, max_items: int) -> int:
    """Choose a block size small enough that within-group pairs yield tiles for every task, but avoid tiny tiles."""
    n_pairs = groups.agg(F.sum(F.pow("group_items", 2)) / 2).first()[0] or 0
    target_tiles = _TILES_PER_TASK * get_shuffle_partitions(groups.sparkSession)
    return min(
        max_items, max(_MIN_BLOCK_ITEMS, math.ceil(math.sqrt(n_pairs / target_tiles)))
    )


def _assign_blocks(
    memberships: DataFrame, loads: DataFrame | None, block_items: int
) -> DataFrame:
    """Assign each id a `group` (the minimum id reached in two bucket hops) and a `block` within that group."""
    bucket_leaders = memberships.groupBy("bucket").agg(F.min("id").alias("leader"))
    item_leaders = (
        lookup_join(memberships, bucket_leaders, "bucket")
        .groupBy("id")
        .agg(F.min("leader").alias("leader"))
    )
    with_loads = (
        item_leaders.withColumn("load", F.lit(0.0))
        if loads is None
        else item_leaders.join(loads, "id")
    )
    leader_groups = item_leaders.select(
        F.col("id").alias("leader"), F.col("leader").alias("group")
    )
    with_groups = checkpointed(lookup_join(with_loads, leader_groups, "leader"))
    groups = with_groups.groupBy("group").agg(
        F.sum("load").alias("group_load"), F.count("*").alias("group_items")
    )
    n_blocks = F.ceil(
        F.greatest(
            "group_load", F.col("group_items") / _choose_block_size(groups, block_items)
        )
    )
    block = F.xxhash64("group", F.pmod(F.xxhash64("id"), n_blocks)).alias("block")
    return lookup_join(with_groups, groups, "group").select(
        "id", block, "group", "group_items", n_blocks.alias("blocks")
    )


def _group_block_ids(group: Column, n_blocks: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0).cast("long"), n_blocks - 1),
        lambda index: F.xxhash64(group, index),
    )


def plan_tiles(
    memberships: DataFrame,
    loads: DataFrame | None = None,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Assign each id in `(id, bucket)` rows a `block` and `partners`, the blocks of all groups in its buckets.

    Buckets are joined to groups rather than blocks, so the planning cost per item stays constant as a group grows.
    A block holds up to roughly `block_items` items. The optional `loads` has one row per id with the fraction of a
    block it occupies. The output also includes each id's `group`, the group size `group_items`, and `siblings`:
    the group's blocks if it was split into several, otherwise an empty array.
    """
    memberships = checkpointed(memberships)
    with_blocks = checkpointed(
        memberships.join(_assign_blocks(memberships, loads, block_items), "id")
    )
    bucket_groups = (
        with_blocks.select("bucket", "group", "blocks")
        .distinct()
        .selectExpr("bucket", "struct(group, blocks) AS met")
    )
    item_columns = ["id", "block", "group", "group_items"]
    return (
        lookup_join(with_blocks, bucket_groups, "bucket")
        .groupBy(*item_columns, "blocks")
        .agg(F.collect_set("met").alias("met"))
        .select(
            *item_columns,
            F.flatten(
                F.transform(
                    "met",
                    lambda partner: _group_block_ids(partner.group, partner.blocks),
                )
            ).alias("partners"),
            F.when(
                F.col("blocks") > 1, _group_block_ids(F.col("group"), F.col("blocks"))
            )
            .otherwise(F.array())
            .alias("siblings"),
        )
    )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _link_tile(tile: pa.RecordBatch, verify: Verifier) -> np.ndarray:
    ids, rows = np.unique(tile["id"].to_numpy(), return_index=True)
    blocks = tile["block"].to_numpy()[rows]
    copies = tile["copies"].to_numpy()[rows]
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    if len(ids) < 2 or not len(left) or not len(right):
        return np.empty((3, 0), np.int64)
    is_linked = verify(tile, rows[left], rows[right])
    src, dst = np.nonzero(
        np.triu(is_linked, 1) if low_block == high_block else is_linked
    )
    src, dst = left[src], right[dst]
    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    return np.stack(
        [
            ids,
            link_counts.astype(np.int64),
            ids[_find_component_roots(len(ids), src, dst)],
        ]
    )[:, link_counts > 0]


def verify_tiles(tile_plan: DataFrame, verify: Verifier) -> DataFrame:
    """Verify candidate pairs, given rows of `id`, `block`, `partners`, `copies` and any columns `verify` reads.

    Returns one row per tile and linked item: its `id`, its link count in the tile (`links`) and the minimum id of
    its connected component within the tile (`root`).
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            _link_tile(tile, verify)
            for tile in iter_sorted_groups(batches, "low", "high")
        )
        for chunk in batched(results, _TILES_PER_BATCH):
            yield pa.record_batch(list(np.hstack(chunk)), ["id", "links", "root"])

    tile_key = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    tiles = (
        tile_plan.withColumn("partner", F.explode("partners"))
        .withColumns(tile_key)
        .drop("partner", "partners")
    )
    partitioned = tiles.repartition(
        get_shuffle_partitions(tile_plan.sparkSession), *tile_key
    ).sortWithinPartitions(*tile_key)
    return checkpointed(
        partitioned.mapInArrow(verify_partition, "id long, links long, root long")
    )


def _follow_parent_pointers(
    df: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    joined = lookup_join(df, parents.toDF(column, "onward"), column)
    return joined.withColumn(column, F.coalesce("onward", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `id` in a two-column edge list with `component`, the minimum id in its connected component.

    Each round contracts every node into its top-ranked neighbour. The first round ranks by id, which resolves star
    graphs immediately; later rounds rank by hash, so even long chains take a logarithmic number of rounds.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        return checkpointed(
            pairs.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    parents_by_round = []
    edges = normalize_edges(edges.toDF("a", "b"))
    while not parents_by_round or not edges.isEmpty():
        rank = (
            F.xxhash64(F.lit(len(parents_by_round)), "near")
            if parents_by_round
            else F.col("near")
        )
        neighbours = edges.withColumn("id", F.explode(F.array("a", "b"))).withColumn(
            "near", F.explode(F.array("a", "b"))
        )
        parents = checkpointed(
            neighbours.groupBy("id").agg(F.min_by("near", rank).alias("parent"))
        )
        edges = normalize_edges(
            _follow_parent_pointers(
                _follow_parent_pointers(edges, "a", parents), "b", parents
            )
        )
        parents_by_round.append(parents)
    labels = parents_by_round.pop()
    while parents_by_round:
        labels = _follow_parent_pointers(parents_by_round.pop(), "parent", labels)
    component_ids = labels.groupBy("parent").agg(F.min("id").alias("component"))
    return lookup_join(labels, component_ids, "parent").select("id", "component")


def assign_clusters(members: DataFrame, verified: DataFrame) -> DataFrame:
    """Return each member's `id`, its direct link count (`n_links`) and its cluster's minimum id (`component`)."""
    link_counts = verified.groupBy("id").agg(F.sum("links").alias("links"))
    clusters = link_counts.join(
        connected_components(verified.select("id", "root")), "id"
    )
    return lookup_join(
        members, clusters.withColumnRenamed("id", "representative"), "representative"
    ).select(
        "id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "representative").alias("component"),
    )
