"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ludolake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    split_words,
    spread,
    rebatch_by_text_size,
)
from ludolake.llm.corpus import select_texts

TOKEN_DTYPE = np.dtype("<u4")

# Pipeline config for a tokenizer that lowercases, removes whitespace and splits letters from other characters.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_LEVEL_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^[{_LATIN_LETTERS}]+[{_PUNCTUATION}]*$"
_CHUNKS_PER_VOCABULARY = 10

# The flattened token ids of a batch of texts, and the offsets that delimit each text.
Encoded = tuple[np.ndarray, np.ndarray]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _flatten_ids(packed: pa.Array) -> Encoded:
    data, offsets = flatten_bytes(packed)
    return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize


def _is_word_level(config: dict) -> bool:
    """Check that words can be encoded independently and no added token can match within or across plain words."""
    return (
        config["normalizer"]
        == {"type": "Sequence", "normalizers": _WORD_LEVEL_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_LEVEL_PRE_TOKENIZERS}
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def _encode_distinct(
    texts: pa.Array, encode_fn: Callable[[str], list[int]]
) -> pa.Array:
    distinct = texts.dictionary_encode()
    packed = [
        _pack_ids(encode_fn(text))
        for text in distinct.dictionary.to_numpy(zero_copy_only=False)
    ]
    return pa.array(packed, pa.large_binary()).take(distinct.indices)


def _encode_with_tokenizer(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_texts(tokenizer: Tokenizer, chunks: list[pa.Array]) -> Iterator[Encoded]:
    return (
        _flatten_ids(
            _encode_distinct(texts, partial(_encode_with_tokenizer, tokenizer))
        )
        for texts in chunks
    )


def _get_word_token_ids(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the packed token ids of each word.

    A run of Latin letters is a single pre-token, so it is passed directly to the model. Everything else goes through
    the full tokenizer pipeline.
    """
    byte_level_table = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )[0][0]
        for letter in _LATIN_LETTERS
    }
    tokenize = tokenizer.model.tokenize

    def encode_letters(word: str) -> list[int]:
        return [
            token.id
            for token in tokenize(
                word if word.isascii() else word.translate(byte_level_table)
            )
        ]

    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    letter_ids = _encode_distinct(
        pc.if_else(is_plain, pc.ascii_lower(pc.utf8_rtrim(words, _PUNCTUATION)), ""),
        encode_letters,
    )
    remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _LATIN_LETTERS), words)
    remainder_ids = _encode_distinct(
        remainders, partial(_encode_with_tokenizer, tokenizer)
    )
    return pc.binary_join_element_wise(
        letter_ids, remainder_ids, pa.scalar(b"", pa.large_binary())
    )


def _encode_words(tokenizer: Tokenizer, chunks: list[pa.Array]) -> Iterator[Encoded]:
    """Encode texts word by word, tokenizing each distinct word once across all chunks."""
    chunk_words = [split_words(texts) for texts in chunks]
    vocab = pa.concat_arrays(
        [words.vocabulary for words in chunk_words]
    ).dictionary_encode()
    word_token_ids = _get_word_token_ids(tokenizer, vocab.dictionary)
    for words, start in zip(
        chunk_words,
        lengths_to_offsets([len(words.vocabulary) for words in chunk_words]),
    ):
        ids, offsets = _flatten_ids(
            word_token_ids.take(vocab.indices.slice(start, len(words.vocabulary))).take(
                words.codes
            )
        )
        yield ids, offsets[words.bounds]


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    doc_idx, piece_idx = spread(-(-token_counts // max_tokens))
    lengths = np.minimum(token_counts[doc_idx] - piece_idx * max_tokens, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_tokens,
            "length": lengths,
            "ids": to_binary_array(
                ids, TOKEN_DTYPE.itemsize * lengths_to_offsets(lengths)
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each text, append `eos_token_id` and split into pieces of `max_tokens`; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based index), `start` (token offset in the document), `length` and `ids` (packed
    little-endian uint32). `tokenizer_file` is a `tokenizers` JSON file, read on the driver. Automatic special tokens
    and truncation are disabled. A null or empty text yields one piece containing only `eos_token_id`. Duplicate rows
    each produce their own pieces.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encode = (
        _encode_words if _is_word_level(json.loads(tokenizer_json)) else _encode_texts
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for chunks in batched(rebatch_by_text_size(batches), _CHUNKS_PER_VOCABULARY):
            for chunk, (ids, offsets) in zip(
                chunks, encode(tokenizer, [chunk["text"] for chunk in chunks])
            ):
                yield _pieces(
                    chunk["doc_id"],
                    np.insert(ids, offsets[1:], eos_token_id),
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    return select_texts(docs).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
