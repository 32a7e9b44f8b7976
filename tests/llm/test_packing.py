import math
import random
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ludolake.llm import queries
from ludolake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
)
from tests.llm.samples import with_conflicting_columns

PIECE_SCHEMA = "doc_id long, piece int, length long"


def get_validated_sequence_lengths(rows, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous and fit within the capacity."""
    sequence_lengths = []
    for _, pieces in groupby(
        sorted(rows, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        sequence_lengths.append(0)
        for piece in pieces:
            assert piece.offset == sequence_lengths[-1]
            sequence_lengths[-1] += piece.length
    assert max(sequence_lengths) <= capacity
    return sequence_lengths


def test_swaps_reduce_best_fit_bin_count():
    lengths = np.array([5, 4, 3, 3, 3, 2])
    initial_bins = best_fit_decreasing(lengths, 10)
    assert len(set(initial_bins)) == 3
    assert len(set(improve_by_swaps(lengths, initial_bins, 10))) == 2


def test_swaps_halve_optimality_gap_on_exact_fit_triples():
    rng = random.Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(100)]
    lengths = np.array(
        [
            length
            for first, second in pairs
            for length in (first, second, 1000 - first - second)
        ]
    )
    initial_bins = best_fit_decreasing(lengths, 1000)
    assert (
        len(set(improve_by_swaps(lengths, initial_bins, 1000))) - 100
        <= (len(set(initial_bins)) - 100) / 2
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_swaps_never_exceed_capacity_or_reduce_sum_of_squared_loads(lengths):
    lengths = np.array(lengths)
    initial_bins = best_fit_decreasing(lengths, 30)
    loads_before, loads_after = (
        np.bincount(bins, lengths)
        for bins in (initial_bins, improve_by_swaps(lengths, initial_bins, 30))
    )
    assert loads_after.max() <= 30
    assert (loads_after**2).sum() >= (loads_before**2).sum()


def compute_min_bins(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin's load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        transitions = (
            (*best[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


def test_small_inputs_are_almost_always_packed_optimally():
    rng, extra_bins = random.Random(0), []
    for _ in range(300):
        lengths = np.array([rng.randint(15, 60) for _ in range(10)])
        bins = improve_by_swaps(lengths, best_fit_decreasing(lengths, 100), 100)
        extra_bins.append(len(set(bins)) - compute_min_bins(lengths.tolist(), 100))
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 0.02 * len(extra_bins)


def test_packs_small_pieces_from_all_shards_into_one_sequence(table):
    rows = [(doc_id, 0, 10 if doc_id % 20 == 0 else 4096) for doc_id in range(2060)]
    sequence_lengths = get_validated_sequence_lengths(
        pack_pieces(table(PIECE_SCHEMA, *rows), 4096, pieces_per_shard=50).collect(),
        4096,
    )
    assert sorted(sequence_lengths) == [1030] + [4096] * 1957


def test_full_corpus_packing_is_near_optimal(spark, corpus):
    sequence_lengths = get_validated_sequence_lengths(
        queries.packed_sequences(spark, corpus).collect(), 4096
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1


def test_packs_each_piece_once_regardless_of_partitioning(table):
    rng = random.Random(1)
    rows = [(i // 3, i % 3, rng.randint(1, 60)) for i in range(3000)]
    first, second = (
        pack_pieces(
            table(PIECE_SCHEMA, *rows).repartition(n), 100, pieces_per_shard=500
        ).collect()
        for n in (2, 5)
    )
    assert sorted(row[:3] for row in first) == rows
    assert (
        len(get_validated_sequence_lengths(first, 100))
        <= sum(row[2] for row in rows) / 100 + 6
    )
    assert sorted(first) == sorted(second)


def test_handles_edge_case_pieces(table):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 10), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    packed_rows = pack_pieces(
        with_conflicting_columns(table(PIECE_SCHEMA, *rows)), 10
    ).collect()
    assert sorted(row.doc_id for row in packed_rows if row.sequence_id is None) == [
        2,
        3,
        4,
    ]
    assert get_validated_sequence_lengths(
        [row for row in packed_rows if row.sequence_id is not None], 10
    ) == [10, 10]
    assert {(row.row, row.shard) for row in packed_rows} == {("extra", "extra")}
    assert pack_pieces(table(PIECE_SCHEMA), 10).collect() == []


def test_assembled_sequences_preserve_piece_order(table):
    token_ids = {1: b"aaaabbbb", 2: b"cccc", 3: b"dddd"}
    packed_df = pack_pieces(
        table(
            f"{PIECE_SCHEMA}, ids binary",
            *((doc_id, 0, len(ids) // 4, ids) for doc_id, ids in token_ids.items()),
        ),
        4,
    )
    [sequence] = assemble_sequences(packed_df).collect()
    assert sorted(sequence.doc_ids) == [1, 2, 3]
    assert sequence.ids == b"".join(token_ids[doc_id] for doc_id in sequence.doc_ids)
