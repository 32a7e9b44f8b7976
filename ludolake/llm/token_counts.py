"""Token counting for SentencePiece BPE models, using vectorized merges over ragged arrays.

Texts are split into pre-tokens at boundaries that no piece can span. The distinct pre-tokens of a batch are
concatenated into one symbol array, and each round merges the lowest-ranked pair in every pre-token. The remaining
symbols give the token count. Very long pre-tokens are split into overlapping windows and merged the same way.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ludolake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    rebatch_by_text_size,
)
from ludolake.llm.corpus import select_texts

WORD_BOUNDARY_MARKER = "▁"

_NO_MERGE_RANK = 2**30
_NUM_CODE_POINTS = 0x110000
_NO_SYMBOL = -1
# Merging is quadratic in sequence length, so longer sequences are processed as strided sliding windows.
_MAX_UNSPLIT_LENGTH = 2048
_STRIDE = 64
_STRIDES_PER_BATCH = 64


@dataclass(frozen=True)
class MergeTable:
    """An array-backed BPE vocabulary. Symbols below `_NUM_CODE_POINTS` are characters; the rest are longer pieces."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    adjacent: np.ndarray
    known_characters: np.ndarray
    longest_piece: int

    @staticmethod
    def of(model: SentencePieceProcessor) -> "MergeTable":
        """Build the table from `model`. Any two symbols that form a piece can merge, highest-scoring piece first."""
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(n): n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        }
        if not model.is_byte(model.piece_to_id("<0x00>")) or any(
            WORD_BOUNDARY_MARKER in p.lstrip(WORD_BOUNDARY_MARKER) for p in pieces
        ):
            raise ValueError(
                "The model must fall back to bytes and have no pieces that span words."
            )

        def to_symbol(text: str) -> int:
            return ord(text) if len(text) == 1 else _NUM_CODE_POINTS + pieces[text]

        merges = sorted(
            (
                to_symbol(piece[:split]) << 32 | to_symbol(piece[split:]),
                -model.get_score(piece_id),
                to_symbol(piece),
            )
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if all(
                len(part) == 1 or part in pieces
                for part in (piece[:split], piece[split:])
            )
        )
        pairs, costs, merged = map(np.array, zip(*merges))
        adjacent = np.unique(
            [
                ord(left) << 32 | ord(right)
                for piece in pieces
                for left, right in pairwise(piece)
            ]
        )
        characters = np.array([ord(piece) for piece in pieces if len(piece) == 1])
        ranks = np.unique(costs, return_inverse=True)[1]
        return MergeTable(
            pairs, ranks, merged, adjacent, characters, max(map(len, pieces))
        )

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = left << 32 | right
        rows = np.searchsorted(self.pairs, pairs) % len(self.pairs)
        return (
            np.where(self.pairs[rows] == pairs, self.ranks[rows], _NO_MERGE_RANK),
            self.merged[rows],
        )

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all sequences and return a mask of token starts. Finished sequences skip later rounds."""
        is_token_start = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols))
        ranks, merged = self._look_up(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            # Pack the position into the low bits to break rank ties in favour of the leftmost pair.
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best >> 32 < _NO_MERGE_RANK
            idx = best[can_merge] & 0xFFFFFFFF
            is_active = np.repeat(can_merge, lengths)
            symbols[idx], is_active[idx + 1], is_token_start[positions[idx + 1]] = (
                merged[idx],
                False,
                False,
            )
            ranks[idx - 1], merged[idx - 1] = self._look_up(
                symbols[idx - 1], symbols[idx]
            )
            ranks[idx], merged[idx] = self._look_up(
                symbols[idx], symbols[(idx + 2) % len(symbols)]
            )
            symbols = symbols[is_active]
            ranks = ranks[is_active]
            merged = merged[is_active]
            positions = positions[is_active]
            lengths = lengths[can_merge] - 1
        return is_token_start

    def count_in_windows(
        self, symbols: np.ndarray, stride: int = _STRIDE, margin: int = 16
    ) -> int:
        """Count the symbols remaining in one sequence after merging, in linear time.

        A token always starts within one piece length of each stride, so a window is merged from every such offset.
        Each window that starts on a true token boundary determines the next window. A tokenization is correct if
        every adjacent token pair is, so the count is exact when consecutive windows agree on the token at their
        boundary. Otherwise, the count is retried with double the margin.
        """
        width = stride + 2 * self.longest_piece + margin
        windows = sliding_window_view(
            np.pad(symbols, (0, 2 * width), constant_values=_NO_SYMBOL), width
        )
        n_tokens, start, token_end = 0, 0, None
        while start < len(symbols):
            stride_starts = np.arange(
                start, min(start + stride * _STRIDES_PER_BATCH, len(symbols)), stride
            )
            starts = stride_starts[:, None] + np.arange(self.longest_piece)
            encoded = to_binary_array(
                windows[starts].ravel(), np.arange(starts.size + 1) * width * 8
            ).dictionary_encode()
            flat_symbols = flatten_bytes(encoded.dictionary)[0].view(np.int64).copy()
            is_token_start = self._merge_in_step(
                flat_symbols, np.full(len(encoded.dictionary), width)
            ).reshape(-1, width)
            for stride_start, window_ids in zip(
                stride_starts, encoded.indices.to_numpy().reshape(starts.shape)
            ):
                token_starts = start + np.flatnonzero(
                    is_token_start[window_ids[start - stride_start]]
                )
                if token_end not in (None, token_starts[1]):
                    return self.count_in_windows(symbols, stride, 2 * margin)
                n_consumed = np.searchsorted(
                    token_starts, min(stride_start + stride, len(symbols))
                )
                n_tokens = n_tokens + n_consumed
                start = token_starts[n_consumed]
                token_end = token_starts[n_consumed + 1]
        return n_tokens

    def count(self, pretokens: pa.Array) -> np.ndarray:
        """Count the tokens in each non-empty string. Out-of-vocabulary characters fall back to one token per byte."""
        utf32_bytes = flatten_bytes(pretokens)[0].tobytes().decode().encode("utf-32-le")
        symbols = np.frombuffer(utf32_bytes, "<u4").astype(np.int64)
        offsets = lengths_to_offsets(pc.utf8_length(pretokens).to_numpy())
        # Characters that are never adjacent in a piece cannot merge. Splitting there segments scripts without spaces.
        is_segment_start = ~np.isin(np.roll(symbols, 1) << 32 | symbols, self.adjacent)
        is_segment_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_segment_start)
        lengths = np.diff(starts, append=len(symbols))
        is_short = lengths <= _MAX_UNSPLIT_LENGTH
        in_short_segment = np.repeat(is_short, lengths)

        continuation_bytes = np.searchsorted([0x80, 0x800, 0x10000], symbols, "right")
        token_counts = np.where(
            np.isin(symbols, self.known_characters), 0, continuation_bytes
        )
        token_counts[in_short_segment] += self._merge_in_step(
            symbols[in_short_segment], lengths[is_short]
        )
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            token_counts[start] += self.count_in_windows(
                symbols[start : start + length]
            )
        return np.diff(lengths_to_offsets(token_counts)[offsets])


def _count_tokens_per_text(normalized: pa.Array, table: MergeTable) -> np.ndarray:
    data, offsets = flatten_bytes(normalized)
    marker = WORD_BOUNDARY_MARKER.encode()
    padded = np.pad(data, (0, len(marker)))
    is_marker = np.logical_and.reduce(
        [padded[i : i + len(data) + 1] == byte for i, byte in enumerate(marker)]
    )
    is_boundary = is_marker.copy()
    is_boundary[len(marker) :] &= ~is_marker[: -len(marker)]
    is_boundary[offsets] = True
    pretoken_offsets = np.flatnonzero(is_boundary)
    pretokens = to_binary_array(data, pretoken_offsets).dictionary_encode()
    token_counts = table.count(pretokens.dictionary.cast(pa.string()))[
        pretokens.indices.to_numpy()
    ]
    return np.diff(
        lengths_to_offsets(token_counts)[np.searchsorted(pretoken_offsets, offsets)]
    )


def count_tokens(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Return `doc_id`, `n_bytes` and the SentencePiece token count `n_tokens` for each row, without a shuffle.

    `model_file` is read on the driver and must be a BPE model with byte fallback and no user-defined symbols.
    BOS and EOS tokens are not counted, and special token strings are treated as ordinary text. Null or empty
    text has zero tokens, long text is never truncated, and duplicate rows are counted separately.
    """
    model_proto = Path(model_file).read_bytes()
    table = MergeTable.of(SentencePieceProcessor(model_proto=model_proto))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=model_proto)
        for chunk in rebatch_by_text_size(batches):
            normalized = pa.array(
                [model.normalize(text) for text in chunk["text"].to_pylist()],
                pa.large_string(),
            )
            yield chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(_count_tokens_per_text(normalized, table))
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return select_texts(docs, n_bytes).mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
