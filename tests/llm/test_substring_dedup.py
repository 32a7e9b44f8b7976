import hashlib
import random

import pytest

from ludolake.llm import queries
from ludolake.llm.substring_dedup import DIFFERENCE_COVERS, dedupe_substrings
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    by_id,
    generate_text,
    with_conflicting_columns,
)


def brute_force_deduplicate(texts: dict[int, str], window: int = 13) -> dict:
    first_seen, results = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        retained_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id] = (len(words), len(removed_positions), retained_text.decode())
    return results


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_full_corpus_matches_brute_force(spark, corpus, corpus_texts):
    expected = {
        doc_id: (n_words, n_removed, hashlib.sha256(retained_text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, retained_text) in brute_force_deduplicate(
            corpus_texts
        ).items()
    }
    assert (
        by_id(
            queries.deduplicated_passages(spark, corpus),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )


@pytest.mark.parametrize("window", [1, 5, 13, 50])
def test_finds_duplicate_passages_at_any_offset_across_partitions(table, window):
    rng, passages = random.Random(window), [
        generate_text(seed, window + seed % 3 - 1) for seed in range(60)
    ]
    passages += [generate_text(99, 2 * window)] * 30
    texts = {
        doc_id: f"{generate_text(-doc_id, rng.randrange(30))} {rng.choice(passages)} {generate_text(1000 + doc_id, doc_id % 4)}"
        for doc_id in rng.sample(range(100, 10_000), 300)
    }
    result_df = dedupe_substrings(
        table(DOCUMENT_SCHEMA, *texts.items()).repartition(7), window, shard_bytes=4000
    )
    assert by_id(result_df, "n_words", "n_removed", "text") == brute_force_deduplicate(
        texts, window
    )


def test_handles_edge_case_documents(table):
    long_text = generate_text(1, 200_000)
    passage = generate_text(2, 13)
    texts = {
        1: None,
        2: "",
        3: " \x0b",
        4: f"{passage} {passage}",
        5: f"a\u00a0b\n{passage}\tc {passage}",
        6: passage.upper(),
        -(2**63): long_text,
        2**63 - 1: long_text[5000:] + " end",
        9: "x " * 5000,
        10: "x " * 13,
    }
    docs_df = table(
        DOCUMENT_SCHEMA,
        *texts.items(),
        (4, texts[4]),
        (5, "z " + long_text[:900]),
        (None, passage),
    )
    result_df = dedupe_substrings(with_conflicting_columns(docs_df)).cache()
    assert by_id(result_df, "n_words", "n_removed", "text") == brute_force_deduplicate(
        texts
    )
    assert by_id(result_df, "removed")[5] == (
        [{"start": 1, "end": 14}, {"start": 15, "end": 28}],
    )


def test_empty_input_returns_no_rows(table):
    assert dedupe_substrings(table(DOCUMENT_SCHEMA)).collect() == []
