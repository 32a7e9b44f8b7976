"""Helpers for tasks that process a few megabytes of text at a time as flat NumPy and Arrow arrays.

Ragged data is stored as one flat array plus offsets: item `i` is the slice `offsets[i]:offsets[i + 1]`.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 * 2**20

# An odd 64-bit constant with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given item lengths, return each element's parent item index and its position within that item."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def split_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed `target_weight` by at most the weight of their last item."""
    starts = np.flatnonzero(
        run_starts(lengths_to_offsets(weights)[:-1] // target_weight)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the size of their `text` column. Individual texts are never split."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[row_slice]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of a sorted stream. For many small groups, this is far cheaper than a call per group."""
    group_slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(*key_columns)).tolist(), len(batch)]
        ):
            key = [column[start] for column in key_columns]
            if group_slices and key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch[start:end])
            current_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `codes` index into `vocabulary`, so expensive work runs once per distinct word."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return TokenizedTexts(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        codes[is_word],
        encoded.dictionary,
    )


def split_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = flatten_bytes(texts)
    return split_words(
        to_binary_array(_NORMALIZATION_TABLE[data], offsets).view(pa.string())
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value, seed) for value in values),
        np.uint64,
        len(values),
    )


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash of the n-gram at each start position. The high bits are the best mixed."""
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += hashes[offset:][starts]
        ngram_hashes *= HASH_MULTIPLIER
    return ngram_hashes
