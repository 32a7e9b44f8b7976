import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ludolake.llm import queries
from ludolake.llm.token_counts import MergeTable, count_tokens
from ludolake.llm.token_pieces import tokenize_into_pieces
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    by_id,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x00",
    "\x0b",
    "\x1c",
    "\x85",
    " ",
    " ",
    "▁",
    "the",
    "The",
    "ing",
    "a",
    "aa",
    "'s",
    "'LL",
    ".",
    "...",
    ",",
    "!?",
    "1",
    "2024",
    "é",
    "é",
    "́",
    "ß",
    "ÿ",
    "İ",
    "ΟΔΟΣ",
    "µ",
    "ª",
    "ÀÞ",
    "×",
    "привет",
    "中文",
    "梦",
    "😀",
    "ｆ",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
)


@pytest.fixture(scope="module")
def awkward_rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [
        None,
        "",
        *FRAGMENTS,
        " " * 1000,
        "x" + "a" * 30_001,
        "ab" * 500,
        "=" * 777,
        generate_text(1, 60_000),
        "".join(rng.choices("etaoinsr", k=40_000)),
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)),
    ]
    return [*enumerate(texts), (5, texts[5])]


def test_edge_case_token_counts_match_sentencepiece(table, tokenizer_dir, awkward_rows):
    model_file = tokenizer_dir / queries.COUNTING_TOKENIZER
    model = SentencePieceProcessor(model_file=str(model_file))
    expected = [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in awkward_rows
    ]
    counts_df = count_tokens(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, *awkward_rows, (None, "a"))),
        model_file,
    )
    assert sorted(counts_df.collect()) == sorted(expected)


def test_full_corpus_token_counts_match_sentencepiece(
    spark, tokenizer_dir, corpus, corpus_texts
):
    model = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.COUNTING_TOKENIZER)
    )
    counts = {doc_id: len(model.encode(text)) for doc_id, text in corpus_texts.items()}
    result_df = queries.token_counts(spark, corpus)
    assert by_id(result_df, "n_tokens", "over_limit") == {
        doc_id: (count, count > 4096) for doc_id, count in counts.items()
    }
    assert "Exchange" not in get_executed_plan(result_df)


def test_long_word_token_counts_match_sentencepiece(tokenizer_dir):
    model = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.COUNTING_TOKENIZER)
    )
    rng = random.Random(4)
    words = [
        " " * 500_000,
        "x" + "a" * 500_001,
        "abc" * 5000,
        "-=" * 3000,
        "".join(rng.choices("ACGT", k=9000)),
        "".join(
            rng.choice(["=", "-", "*", "."]) * rng.randint(1, 70) for _ in range(200)
        ),
    ]
    counts = MergeTable.of(model).count(
        pa.array([model.normalize(word) for word in words])
    )
    assert counts.tolist() == [len(model.encode(word)) for word in words]


@pytest.mark.parametrize("length", [300, 301, 302, 303])
def test_windows_expand_when_first_token_depends_on_last_symbol(length):
    # Synthetic vocabulary: symbols merge in pairs from the right, and two pairs merge only at a multiple of four.
    merges = sorted(
        [
            *(
                (left << 32 | left + 1, 1000 - left, 1000 + left)
                for left in range(length)
            ),
            *(
                (1000 + left << 32 | 1002 + left, 2000, 2000 + left)
                for left in range(0, length, 4)
            ),
        ]
    )
    merge_table = MergeTable(
        *np.array(merges).T,
        adjacent=np.empty(0),
        known_characters=np.empty(0),
        longest_piece=4,
    )
    expected = (length + 1) // 2 if length % 2 else (length + 2) // 4
    assert (
        merge_table.count_in_windows(np.arange(length), stride=9, margin=1) == expected
    )


def tokenize_with_reference_library(
    tokenizer_file, rows, max_tokens: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), max_tokens):
            chunk = ids[start : start + max_tokens]
            pieces.append(
                (
                    doc_id,
                    start // max_tokens,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return sorted(pieces)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_pieces_match_reference_tokenizer(
    table, tokenizer_dir, awkward_rows, name
):
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, *awkward_rows)),
        tokenizer_dir / name,
        32,
        1,
    )
    assert sorted(pieces_df.collect()) == tokenize_with_reference_library(
        tokenizer_dir / name, awkward_rows, 32
    )


def test_full_corpus_pieces_match_reference_tokenizer(
    spark, tokenizer_dir, corpus, corpus_texts
):
    expected_pieces = tokenize_with_reference_library(
        tokenizer_dir / queries.PACKING_TOKENIZER, corpus_texts.items(), 4096
    )
    packed_df = queries.packed_sequences(spark, corpus).drop("sequence_id", "offset")
    assert sorted(packed_df.collect()) == [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(table, tokenizer_dir, rows):
    docs_df = table(DOCUMENT_SCHEMA, *rows)
    assert count_tokens(
        docs_df, tokenizer_dir / queries.COUNTING_TOKENIZER
    ).collect() == [(1, 0, 0)] * len(rows)
    pieces_df = tokenize_into_pieces(
        docs_df, tokenizer_dir / queries.PACKING_TOKENIZER, 8, 1
    )
    assert pieces_df.collect() == [(1, 0, 0, 1, b"\x01\0\0\0")] * len(rows)
