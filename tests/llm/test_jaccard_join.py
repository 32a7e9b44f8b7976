from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ludolake.llm import queries
from ludolake.llm.jaccard_join import LshForest, encode_consensus_deltas, jaccard_join
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    by_id,
    find_connected_components,
    generate_text,
    perturb_text,
    with_conflicting_columns,
)


def brute_force_clusters(texts: dict[int, str], similarity: float = 0.8) -> dict:
    inverted_index, sizes = defaultdict(list), {}
    for doc_id, text in texts.items():
        words = (text or "").lower().encode().split()
        shingles = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return find_connected_components(
        texts,
        [
            (a, b)
            for (a, b), n in overlaps.items()
            if n / (sizes[a] + sizes[b] - n) >= similarity
        ],
    )


def test_full_corpus_matches_brute_force(spark, corpus, corpus_texts):
    assert by_id(
        queries.similar_documents(spark, corpus), "n_links", "class_id"
    ) == brute_force_clusters(corpus_texts)


def test_link_counts_are_exact_for_large_duplicate_groups(table):
    original = generate_text(0, 150)
    texts = dict(
        enumerate(
            [
                *(perturb_text(original, 1 + seed % 4, seed) for seed in range(200)),
                *[original] * 100,
                *(
                    generate_text(seed, 20) + " " + original[:200]
                    for seed in range(1, 50)
                ),
            ]
        )
    )
    result_df = jaccard_join(table(DOCUMENT_SCHEMA, *texts.items()), block_items=16)
    assert by_id(result_df, "n_links", "class_id") == brute_force_clusters(texts)


def test_links_chain_of_near_duplicates_across_groups(table):
    words = generate_text(3, 700).split()
    texts = {
        doc_id: " ".join(words[2 * doc_id : 2 * doc_id + 100]) for doc_id in range(300)
    }
    result_df = jaccard_join(table(DOCUMENT_SCHEMA, *texts.items()), block_items=4)
    assert by_id(result_df, "n_links", "class_id") == brute_force_clusters(texts)


def test_links_distinct_texts_with_identical_shingles(table):
    texts = {doc_id: generate_text(4, 30) + " " * doc_id for doc_id in range(40)}
    result_df = jaccard_join(table(DOCUMENT_SCHEMA, *texts.items()), block_items=8)
    assert by_id(result_df, "n_links", "class_id") == dict.fromkeys(texts, (39, 0))


def test_encodes_deltas_for_siblings_and_full_sets_for_other_partners(table):
    shingle_sets_df = table(
        "id long, block long, group long, group_items long, partners array<long>, siblings array<long>, "
        "shingles array<long>",
        (1, 10, 1, 3, [10, 11], [10, 11], [1, 2, 3]),
        (2, 10, 1, 3, [10, 11], [10, 11], [1, 2, 3, 4]),
        (3, 11, 1, 3, [10, 11, 12], [10, 11], [1, 2, 5]),
        (4, 12, 4, 1, [11, 12], [], [2, 5]),
        (5, 13, 5, 2, [13, 14], [13, 14], [6]),
        (6, 14, 5, 2, [13, 14], [13, 14], [7]),
    ).selectExpr("*", "1 AS copies", "size(shingles) AS size")
    encoded = [
        (row.id, row.partners, sorted(row.shingles))
        for row in encode_consensus_deltas(shingle_sets_df).collect()
        if row.partners
    ]
    assert sorted(encoded) == [
        (1, [10, 11], []),
        (2, [10, 11], [4]),
        (3, [10, 11], [3, 5]),
        (3, [12], [1, 2, 5]),
        (4, [11, 12], [2, 5]),
        (5, [13, 14], [6]),
        (6, [13, 14], [7]),
    ]


def test_duplicate_id_resolves_to_one_text_regardless_of_row_order(table):
    rows = [
        (1, generate_text(1, 30)),
        (2, generate_text(2, 30)),
        (3, generate_text(1, 30)),
        (3, generate_text(2, 30)),
    ]
    forward, backward = (
        by_id(jaccard_join(table(DOCUMENT_SCHEMA, *ordering)), "n_links", "class_id")
        for ordering in (rows, rows[::-1])
    )
    assert forward == backward
    assert forward in (
        brute_force_clusters(dict(rows)),
        brute_force_clusters(dict(rows[:3])),
    )


def test_similarity_threshold_is_inclusive(table):
    originals = [generate_text(seed, 104).split() for seed in range(150)]
    texts = dict(
        enumerate(
            " ".join(part)
            for words in originals
            for part in (words, words[:84], words[21:])
        )
    )
    expected = brute_force_clusters(texts)
    assert [expected[doc_id][0] for doc_id in range(3)] == [1, 1, 0]
    assert (
        by_id(
            jaccard_join(table(DOCUMENT_SCHEMA, *texts.items())), "n_links", "class_id"
        )
        == expected
    )


def test_handles_edge_case_documents(table):
    long_text = generate_text(1, 150_000)
    texts = {
        1: None,
        2: None,
        3: "",
        4: " \n",
        5: "one two",
        6: "ONE\ttwo ",
        7: "two one",
        8: "one two three",
        -9: long_text,
        2**62: perturb_text(long_text, 50, 1),
        11: long_text[:300_000] + " " + generate_text(2, 100_000),
    }
    docs_df = table(DOCUMENT_SCHEMA, *texts.items(), (5, "one two"), (None, "one two"))
    assert by_id(
        jaccard_join(with_conflicting_columns(docs_df)), "n_links", "class_id"
    ) == brute_force_clusters(texts)


def test_empty_input_returns_no_rows(table):
    assert jaccard_join(table(DOCUMENT_SCHEMA)).collect() == []


def test_selects_longest_prefix_that_meets_target_recall():
    forest = LshForest()
    prefix_lengths = [
        forest.sure_prefix(similarity, 0.9999) for similarity in (0.95, 0.8, 0.5)
    ]
    assert prefix_lengths == [8, 6, 1]
    assert forest.recall(0.8, 7) < 0.9999 <= forest.recall(0.8, 6)
    with pytest.raises(ValueError):
        forest.sure_prefix(0.1, 0.9999)
