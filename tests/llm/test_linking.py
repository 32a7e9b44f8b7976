import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa

from ludolake.llm.arrays import iter_sorted_groups, split_words
from ludolake.llm.linking import connected_components, plan_tiles
from tests.llm.samples import by_id, find_connected_components


def test_connected_components_of_chain_star_and_random_graphs(table):
    rng = random.Random(1)
    edges = [
        *pairwise(range(-40, 40)),
        *((999, leaf) for leaf in range(500, 700)),
        *((rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(180)),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = by_id(
        connected_components(table("one long, other long", *edges, *edges[:5])),
        "component",
    )
    assert actual == {
        node: (component_id,) for node, (_, component_id) in expected.items()
    }


def test_splits_large_bucket_into_tiles_covering_each_pair_once(table):
    memberships = [(item_id, 1) for item_id in range(300)] + [
        (item_id, 2) for item_id in range(290, 320)
    ]
    tile_plan = by_id(
        plan_tiles(table("id long, bucket long", *memberships), block_items=20),
        "block",
        "partners",
    )
    assert max(Counter(block for block, _ in tile_plan.values()).values()) < 40
    for (left, left_bucket), (right, right_bucket) in combinations(memberships, 2):
        if left_bucket == right_bucket:
            assert (
                tile_plan[left][1].count(tile_plan[right][0])
                == tile_plan[right][1].count(tile_plan[left][0])
                == 1
            )


def test_single_large_group_yields_enough_tiles_for_all_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "50"})
    tile_plan = plan_tiles(
        spark.range(1003).selectExpr("id", "id DIV 1000 AS bucket")
    ).collect()
    large_group, small_group = (
        [row for row in tile_plan if row.group == group] for group in (0, 1000)
    )
    assert (
        50
        <= len(
            {
                frozenset((row.block, partner))
                for row in large_group
                for partner in row.partners
            }
        )
        <= 150
    )
    assert all(
        row.group_items == 1000 and sorted(row.siblings) == sorted(row.partners)
        for row in large_group
    )
    assert [(row.partners, row.siblings) for row in small_group] == [
        ([small_group[0].block], [])
    ] * 3


def test_sorted_groups_span_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3, 3])
    ]
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, "key")
    ] == [[1], [2, 2, 2], [3, 3]]


def test_splits_words_of_sliced_array_on_ascii_whitespace_only():
    words = split_words(
        pa.array(["skipped", "", " a\tb\u00a0c\x0b", "\n", "a\x1cb"])[1:]
    )
    assert words.counts.tolist() == [0, 2, 0, 1]
    assert words.vocabulary.take(words.codes).to_pylist() == ["a", "b\u00a0c", "a\x1cb"]
