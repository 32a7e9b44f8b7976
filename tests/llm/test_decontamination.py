import hashlib
import re
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from ludolake.llm import queries
from ludolake.llm.bloom import FILTER_BYTES, BloomFilter
from ludolake.llm.decontamination import find_contamination
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.test_scale import inject_first_attempt_failures

ITEM_SCHEMA = "item_id long, text string"

parametrize_filter_size = pytest.mark.parametrize(
    "filter_bytes", [FILTER_BYTES, 8], ids=["roomy filter", "full filter"]
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(
    texts: dict[int, str],
    items: list[tuple],
    window: int = 10,
    containment: float = 1.0,
) -> dict:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                str(item_id)
            )

    def find_matching_ngrams(span: tuple) -> list[tuple]:
        if containment == 1:
            return [span] if span in ngram_index else []
        candidates = (ngram for ngram in ngram_index if len(ngram) == len(span))
        return [
            ngram
            for ngram in candidates
            if sum(a == b for a, b in zip(ngram, span)) / len(span) >= containment
        ]

    results = {}
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in texts.items():
        words = tuple(tokenize(text))
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                for ngram in find_matching_ngrams(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        results[doc_id] = (len(words), sorted(hit_positions), sorted(item_ids))
    return results


def test_full_corpus_matches_brute_force(spark, corpus, corpus_texts):
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{corpus}/benchmark.parquet").to_pylist()
    ]
    expected = {
        doc_id: (
            n_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, (n_words, hits, item_ids) in brute_force_decontaminate(
            corpus_texts, items
        ).items()
    }
    result_df = queries.benchmark_contamination(spark, corpus)
    assert any(row[-1] for row in expected.values())
    assert by_id(result_df, *result_df.columns[1:]) == expected


def test_full_corpus_matches_brute_force_after_task_retries(
    spark, corpus, corpus_texts
):
    docs_df, benchmark_df = (
        queries.read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    result_df = find_contamination(inject_first_attempt_failures(docs_df), benchmark_df)
    assert by_id(
        result_df, "n_words", "hit_words", "item_ids"
    ) == brute_force_decontaminate(corpus_texts, benchmark_df.collect())


@parametrize_filter_size
def test_corpus_is_scanned_twice(spark, table, filter_bytes):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(50)]
    docs_df = table(DOCUMENT_SCHEMA, *texts).mapInArrow(count_rows, DOCUMENT_SCHEMA)
    result_df = find_contamination(
        docs_df, table(ITEM_SCHEMA, *texts), filter_bytes=filter_bytes
    )
    assert by_id(result_df, "item_ids") == {
        doc_id: ([str(doc_id)],) for doc_id, _ in texts
    }
    assert rows_read.value == 2 * len(texts)


@pytest.mark.parametrize("most_bytes, false_claims", [(2**20, 0.005), (8, 1.0)])
def test_bloom_filter_respects_bounds_and_has_no_false_negatives(
    spark, most_bytes, false_claims
):
    hashes_df = spark.range(20_000).selectExpr("xxhash64(id)")
    bloom_filter = BloomFilter.of(hashes_df, most_bytes)
    assert bloom_filter.cells.nbytes <= most_bytes
    assert bloom_filter.may_hold(hashes_df.toArrow().column(0).to_numpy()).all()
    assert (
        bloom_filter.may_hold(
            np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
        ).mean()
        <= false_claims
    )


@parametrize_filter_size
@pytest.mark.parametrize("containment", [1.0, 0.8, 0.6, 0.5])
def test_dense_overlaps_match_brute_force(table, containment, filter_bytes):
    items = [
        (item_id, generate_text(item_id, 3 + item_id % 9, vocabulary=5))
        for item_id in range(40)
    ]
    texts = {
        doc_id: generate_text(100 + doc_id, doc_id, vocabulary=6)
        for doc_id in range(60)
    }
    result_df = find_contamination(
        table(DOCUMENT_SCHEMA, *texts.items()),
        table(ITEM_SCHEMA, *items),
        6,
        containment,
        filter_bytes,
    )
    assert by_id(
        result_df, "n_words", "hit_words", "item_ids"
    ) == brute_force_decontaminate(texts, items, 6, containment)


@parametrize_filter_size
def test_edge_case_documents_and_items_match_brute_force(table, filter_bytes):
    question = generate_text(1, 12)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, "Solo"),
        (3, "É b"),
        (4, None),
        (5, "?!"),
    ]
    texts = {
        1: None,
        2: "",
        3: question.upper().replace(" ", "_"),
        4: question[:30],
        5: question[30:],
        6: "é b, É-B solo",
        7: f"{generate_text(2, 200_000)} {question}",
    }
    docs_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, *texts.items(), (6, texts[6]), (None, question))
    )
    benchmark_df = with_conflicting_columns(table(ITEM_SCHEMA, *items, (None, "b")))
    result_df = find_contamination(docs_df, benchmark_df, filter_bytes=filter_bytes)
    assert by_id(
        result_df, "n_words", "hit_words", "item_ids"
    ) == brute_force_decontaminate(texts, items)


@parametrize_filter_size
def test_empty_tables(table, filter_bytes):
    search = partial(find_contamination, filter_bytes=filter_bytes)
    assert (
        search(table(DOCUMENT_SCHEMA), table(ITEM_SCHEMA, (1, "a b"))).collect() == []
    )
    assert search(table(DOCUMENT_SCHEMA, (1, "a b")), table(ITEM_SCHEMA)).collect() == [
        (1, 2, [], [])
    ]
    assert search(
        table(DOCUMENT_SCHEMA, (1, None)), table(ITEM_SCHEMA, (1, "a"))
    ).collect() == [(1, 0, [], [])]
