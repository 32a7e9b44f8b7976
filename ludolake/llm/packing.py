"""Bin-pack token pieces into as few fixed-length training sequences as possible, without splitting them further.

Pieces are hash-partitioned into shards of bounded size, each with the corpus's length distribution. Each shard is
first packed with best-fit decreasing. Local search then moves or swaps pieces between underfull bins whenever that
increases the sum of squared fills, which eventually empties the least-filled bins (Loh, Golden and Wasil, 2008).
The least-filled remaining bins of several shards are merged into a new shard and repacked, until one shard is left.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import split_by_weight
from ludolake.operators.shape import union_all
from ludolake.runtime import materialize_as_parquet

PIECES_PER_SHARD = 16_384

_BIN_BITS = 32
_SHARDS_PER_MERGE = 16
_PLACEMENT_SCHEMA = "row long, length long, tiebreak long, shard long, sequence_id long, offset long, goes_on boolean"


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, placing items longest first in the bin that leaves the least free space."""
    bins = np.empty(len(lengths), np.int64)
    open_bins = []
    n_bins = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        insort(open_bins, (free_space - length, bin_id))
    return bins


def _get_swap_candidates(
    items: Sequence[int], lengths: np.ndarray
) -> dict[int, tuple[int, ...]]:
    """Return subsets of zero, one or two items that can be swapped out of a bin, keyed by total length."""
    by_length: dict[int, list[int]] = {}
    for item in items:
        by_length.setdefault(int(lengths[item]), []).append(item)
    candidates = [item for group in by_length.values() for item in group[:2]]
    pairs = {
        int(lengths[first] + lengths[second]): (first, second)
        for first, second in combinations(candidates, 2)
    }
    return (
        pairs | {length: (group[0],) for length, group in by_length.items()} | {0: ()}
    )


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Apply moves, one-for-one and two-for-one swaps until none helps or the bin count reaches its lower bound.

    Each underfull bin in turn takes the highest-gain item from another bin in exchange for up to two of its own.
    """
    bins, fills = bins.copy(), np.bincount(bins, lengths).astype(np.int64)
    min_bins = math.ceil(lengths.sum() / capacity)
    improved = True
    while improved and np.count_nonzero(fills) > min_bins:
        improved = False
        movable_items = np.flatnonzero(fills[bins] < capacity)
        for target_bin in sorted(
            set(bins[movable_items].tolist()),
            key=lambda bin_id: (-fills[bin_id], bin_id),
        ):
            if fills[target_bin] in (0, capacity):
                continue
            item_bins = bins[movable_items]
            swaps = _get_swap_candidates(
                movable_items[item_bins == target_bin].tolist(), lengths
            )
            other_items = movable_items[item_bins != target_bin]
            other_fills = fills[bins[other_items]]
            fill_deltas = lengths[other_items] - np.fromiter(swaps, np.int64)[:, None]
            swap_indices, other_indices = np.nonzero(
                (fill_deltas <= capacity - fills[target_bin])
                & (fill_deltas >= other_fills - capacity)
            )
            fill_deltas = fill_deltas[swap_indices, other_indices]
            gains = fill_deltas * (
                fill_deltas + fills[target_bin] - other_fills[other_indices]
            )
            if gains.max(initial=0) > 0:
                best, improved = gains.argmax(), True
                item = other_items[other_indices[best]]
                source_bin = bins[item]
                bins[list(list(swaps.values())[swap_indices[best]])], bins[item] = (
                    source_bin,
                    target_bin,
                )
                fills[target_bin] += fill_deltas[best]
                fills[source_bin] -= fill_deltas[best]
    return bins


def _pack_shard(
    shard: pa.Table, capacity: int, shard_offset: int, pieces_to_repack: int
) -> pa.Table:
    """Pack one shard, starting from best-fit decreasing or the existing sequences, whichever uses fewer bins.

    Pieces in the least-filled bins are flagged with `goes_on` for repacking in the next tier.
    """
    shard = shard.sort_by([("tiebreak", "ascending"), ("row", "ascending")])
    lengths = shard["length"].to_numpy()
    existing_bins = np.unique(shard["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = improve_by_swaps(
        lengths,
        min(best_fit_decreasing(lengths, capacity), existing_bins, key=np.max),
        capacity,
    )
    order = np.argsort(bins, kind="stable")
    _, bin_starts, bin_ids, piece_counts = np.unique(
        bins[order], return_index=True, return_inverse=True, return_counts=True
    )
    offsets = np.cumsum(lengths[order]) - lengths[order]
    fills = np.add.reduceat(lengths[order], bin_starts)
    bins_by_fill = np.argsort(fills, kind="stable")
    repack_bins = bins_by_fill[
        next(split_by_weight(piece_counts[bins_by_fill], pieces_to_repack))
    ]
    return pa.table(
        {
            **{
                name: shard[name].take(order)
                for name in ("row", "length", "tiebreak", "shard")
            },
            "sequence_id": ((shard_offset + shard["shard"][0].as_py()) << _BIN_BITS)
            + bin_ids,
            "offset": offsets - offsets[bin_starts][bin_ids],
            "goes_on": np.isin(bin_ids, repack_bins[fills[repack_bins] < capacity]),
        }
    )


def _pack_in_tiers(
    sharded_pieces: DataFrame,
    n_shards: int,
    capacity: int,
    pieces_to_repack: int,
    shard_offset: int = 0,
) -> DataFrame:
    """Return the final `sequence_id` and `offset` of each `row`. `shard_offset` keeps ids unique across tiers."""

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, shard_offset, pieces_to_repack)

    packed = sharded_pieces.groupBy("shard").applyInArrow(pack, _PLACEMENT_SCHEMA)
    output_columns = ["row", "sequence_id", "offset"]
    if n_shards == 1:
        return packed.select(output_columns)
    packed = materialize_as_parquet(packed, "places")
    merged = packed.filter("goes_on").withColumn(
        "shard", F.expr(f"shard div {_SHARDS_PER_MERGE}")
    )
    n_merged_shards = math.ceil(n_shards / _SHARDS_PER_MERGE)
    repacked = _pack_in_tiers(
        merged, n_merged_shards, capacity, pieces_to_repack, shard_offset + n_shards
    )
    return union_all(packed.filter("NOT goes_on").select(output_columns), repacked)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each `(doc_id, piece, length)` row a `sequence_id` and an `offset`, packed contiguously from 0.

    No sequence exceeds `capacity`. Other columns are passed through and never enter the search; existing
    `sequence_id` and `offset` columns are overwritten. Ties are broken by a hash of `doc_id` and `piece`, so packing
    is deterministic. Duplicate rows are packed individually. A row whose length is null, below 1 or above
    `capacity` cannot be packed and gets nulls.
    """
    with_ids = pieces.select(
        F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")
    )
    with_ids = materialize_as_parquet(with_ids, "pieces")
    valid_pieces = with_ids.filter(F.col("piece.length").between(1, capacity)).select(
        "row",
        F.col("piece.length").cast("long").alias("length"),
        F.xxhash64("piece.doc_id", "piece.piece").alias("tiebreak"),
    )
    n_shards = max(1, math.ceil(valid_pieces.count() / pieces_per_shard))
    sharded_pieces = valid_pieces.withColumns(
        {"shard": F.pmod("tiebreak", F.lit(n_shards)), "sequence_id": F.col("row")}
    )
    placements = _pack_in_tiers(
        sharded_pieces,
        n_shards,
        capacity,
        max(1, pieces_per_shard // _SHARDS_PER_MERGE),
    )
    packed_piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        with_ids.join(placements, "row", "left")
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its pieces' `doc_ids` and `offsets` in order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
