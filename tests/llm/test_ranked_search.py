"""Compare ranked search with a brute-force reference that scores every document for every query."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from ludolake.llm.impact_lists import ImpactIndex, Leaders
from ludolake.llm.ranked_search import Bm25Params, rank_documents
from tests.llm.samples import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(
    docs: list[tuple], items: list[tuple], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    term_counts = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None and tokenize(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    query_terms = defaultdict(set)
    rankings = []
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text) if item_id is not None else ())

    def score_document(counts: Counter, terms: set) -> int:
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        top_k = sorted(
            (-score_document(counts, terms), doc_id) for doc_id, counts in term_counts
        )[:k]
        rankings += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(rankings)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def build_impact_lists(impacts: np.ndarray, doc_ids: np.ndarray) -> ImpactIndex:
    terms, rows = np.nonzero(impacts)
    return ImpactIndex(doc_ids, terms, rows, impacts[terms, rows])


@given(
    arrays(np.int64, (4, 60), elements=st.integers(0, 3)),
    st.permutations(range(60)),
    st.integers(1, 9),
)
def test_early_termination_preserves_top_k_with_ties_and_across_shards(impacts, ids, k):
    top_k = Leaders(k)
    ids = np.array(ids)
    terms = np.array([3, 0, 1, 7])
    for shard in (slice(0, 45), slice(45, 60)):
        top_k = build_impact_lists(impacts[:, shard], ids[shard]).search(terms, top_k)
    expected = sorted(zip(-impacts[[0, 1, 3]].sum(0), ids))[:k]
    assert list(zip(-top_k.scores, top_k.doc_ids)) == [
        pair for pair in expected if pair[0]
    ]


def test_best_position_threshold_terminates_before_last_read_threshold():
    # After two reads per list, the last-read impacts still sum to 198, but the top four positions have all been seen.
    impacts = np.hstack(
        [[[100, 99, 98, 97], [97, 98, 99, 100]], np.ones((2, 1000), np.int64)]
    )
    index = build_impact_lists(impacts, np.arange(1004))
    assert index.search(np.array([0, 1]), Leaders(1)).doc_ids.tolist() == [0]
    assert index.documents_scored == 4


@pytest.mark.parametrize("block_bytes", [600, 2**20])
def test_edge_case_rankings_match_brute_force_across_block_sizes(
    table, like_a_cluster, block_bytes
):
    docs = [(n, generate_text(n, 5 + n % 40, 60)) for n in range(200)] + [
        (n, "Same copy, SAME é") for n in range(400, 300, -1)
    ]
    docs += [
        (-1, None),
        (-2, ""),
        (-3, "?!"),
        (None, "same"),
        (5, docs[5][1]),
        (-4, "É_é 😀\0x1"),
    ]
    items = [(n, generate_text(-n, 12, 70)) for n in range(1, 7)] + [
        (7, "same"),
        (7, "É"),
        (8, None),
        (9, "absent"),
    ]
    items += [(None, "wa"), (10, docs[5][1]), (11, "X1 😀 x1")]
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, *docs))
    items_df = with_conflicting_columns(table(ITEM_SCHEMA, *items))
    assert collect_sorted_rows(
        rank_documents(docs_df, items_df, 7, block_bytes=block_bytes)
    ) == brute_force_bm25(docs, items, 7)


def test_ranks_long_texts_across_shards_in_single_partition(table):
    docs = [
        (n, generate_text(n, 900_000 if n % 10 == 0 else 30, 3000)) for n in range(30)
    ]
    items = [("long", generate_text(99, 20_000, 6000)), ("short", docs[29][1])]
    result_df = rank_documents(
        table(DOCUMENT_SCHEMA, *docs).coalesce(1),
        table("item_id string, text string", *items),
        5,
        Bm25Params(12, 75),
        postings_per_shard=1,
    )
    assert collect_sorted_rows(result_df) == brute_force_bm25(docs, items, 5, 12, 75)


def test_term_in_every_document_has_zero_weight(table):
    docs_df = table(
        DOCUMENT_SCHEMA, *((n, "the rare" if n == 3 else "the") for n in range(600))
    )
    assert [
        row[:3]
        for row in collect_sorted_rows(
            rank_documents(docs_df, table(ITEM_SCHEMA, (1, "the"), (2, "the rare")))
        )
    ] == [(2, 1, 3)]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_input_returns_no_rows(table, docs, items):
    result_df = rank_documents(
        table(DOCUMENT_SCHEMA, *docs), table(ITEM_SCHEMA, *items)
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.collect() == []
