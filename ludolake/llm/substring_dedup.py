"""Substring deduplication: remove passages found in an earlier document, using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into the set by a common offset
smaller than the period (Burkhardt and Kärkkäinen, 2003). Two identical windows therefore always share an
anchor at the same offset, even though anchors are hashed at only a fraction of the positions. Anchors that occur in
multiple documents are extended to all windows containing them, and only those windows are compared across the corpus.

Hashes are shuffled as messages, one row of parallel arrays per destination, which is far smaller than a row per hash.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import (
    CHUNK_BYTES,
    TokenizedTexts,
    lengths_to_offsets,
    span_coverage_mask,
    hash_ngrams,
    hash_strings,
    run_starts,
    split_words,
    spread,
    rebatch_by_text_size,
)
from ludolake.llm.corpus import select_texts
from ludolake.runtime import checkpointed, shuffle_cleanup

# Perfect difference sets by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# A prime modulus and a multiplier that hash IDs identically in SQL and NumPy, without overflow.
_ID_MODULUS, _ID_FACTOR = 2**31 - 1, 950_706_376

_POSITIONS_SCHEMA = "address long, doc_id array<long>, position array<int>"
_ANCHORS_SCHEMA = f"{_POSITIONS_SCHEMA}, key array<int>"
_WINDOWS_SCHEMA = f"{_ANCHORS_SCHEMA}, proof array<long>"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"

ColumnArrays = dict[str, np.ndarray]
# Takes document IDs grouped by hash and each group's start offset, and returns a mask of duplicate occurrences.
DuplicateRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _in_multiple_documents(documents: np.ndarray, starts: np.ndarray) -> np.ndarray:
    is_shared = np.minimum.reduceat(documents, starts) < np.maximum.reduceat(
        documents, starts
    )
    return np.repeat(is_shared, np.diff(starts, append=len(documents)))


def _after_first_document(documents: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return documents > np.repeat(
        np.minimum.reduceat(documents, starts), np.diff(starts, append=len(documents))
    )


def _apply_duplicate_rule(
    hashes: list[np.ndarray], documents: np.ndarray, rule: DuplicateRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: occurrences flagged by `rule`, and one representative of each hash that is fully flagged."""
    order = np.lexsort(hashes)
    starts = np.flatnonzero(run_starts(*(part[order] for part in hashes)))
    is_duplicate, is_representative = np.zeros((2, len(order)), bool)
    is_duplicate[order] = rule(documents[order], starts)
    is_representative[order[starts]] = np.logical_and.reduceat(
        is_duplicate[order], starts
    )
    return is_duplicate, is_representative


def _pack_messages(
    addresses: np.ndarray, columns: ColumnArrays, mask: np.ndarray
) -> pa.RecordBatch:
    rows = np.flatnonzero(mask)
    rows = rows[np.argsort(addresses[rows], kind="stable")]
    starts = np.flatnonzero(run_starts(addresses[rows]))
    offsets = np.append(starts, len(rows))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[rows])
        for name, values in columns.items()
    }
    return pa.record_batch({"address": addresses[rows[starts]], **list_columns})


def _unpack_messages(messages: pa.Table) -> ColumnArrays:
    return {
        name: pc.list_flatten(messages[name]).to_numpy()
        for name in messages.column_names
        if name != "address"
    }


def _load_shard(
    docs: pa.Table, messages: pa.Table
) -> tuple[np.ndarray, TokenizedTexts, np.ndarray, np.ndarray]:
    """Return a shard's document IDs and words, plus the document index and position of each occurrence in `messages`."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    docs = docs.filter(run_starts(docs["doc_id"].to_numpy()))
    ids = docs["doc_id"].to_numpy()
    occurrences = _unpack_messages(messages)
    return (
        ids,
        split_words(docs["text"].combine_chunks()),
        np.searchsorted(ids, occurrences["doc_id"]),
        occurrences["position"],
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side deduplication steps. Hash buckets use non-negative addresses and document shards use negative ones."""

    window: int
    addresses: int

    @property
    def _period(self) -> int:
        return max(
            period for period in DIFFERENCE_COVERS if 2 * period <= self.window + 1
        )

    def _shards(self, ids: np.ndarray) -> np.ndarray:
        return -1 - ids % _ID_MODULUS * _ID_FACTOR % _ID_MODULUS % self.addresses

    @property
    def shard_sql(self) -> str:
        """SQL expression for a document's shard address, equivalent to `_shards`."""
        return f"-1 - pmod(doc_id, {_ID_MODULUS}) * {_ID_FACTOR} % {_ID_MODULUS} % {self.addresses}"

    def _send(
        self,
        occurrences: ColumnArrays,
        hashes: np.ndarray,
        rule: DuplicateRule,
        **extra_hashes: np.ndarray,
    ) -> list[pa.RecordBatch]:
        """Build shuffle messages, applying `rule` map-side so a hot hash reaches its bucket only once per chunk.

        The high 32 bits of a hash select its bucket and the low 32 bits are its key. Occurrences already known to be
        duplicates are routed directly to their document's shard, with zeroed hashes.
        """
        is_duplicate, is_representative = _apply_duplicate_rule(
            [*extra_hashes.values(), hashes], occurrences["doc_id"], rule
        )
        keys = {"key": hashes.astype(np.int32), **extra_hashes}
        zero_keys = {name: np.zeros_like(values) for name, values in keys.items()}
        return [
            _pack_messages(
                (hashes >> 32).astype(np.int64) % self.addresses,
                occurrences | keys,
                ~is_duplicate | is_representative,
            ),
            _pack_messages(
                self._shards(occurrences["doc_id"]),
                occurrences | zero_keys,
                is_duplicate,
            ),
        ]

    def _answer(self, messages: pa.Table, rule: DuplicateRule) -> pa.Table:
        if messages["address"][0].as_py() < 0:
            return messages.select(["address", "doc_id", "position"])
        hashes = _unpack_messages(messages)
        occurrences = {name: hashes.pop(name) for name in ("doc_id", "position")}
        is_duplicate, _ = _apply_duplicate_rule(
            list(hashes.values()), occurrences["doc_id"], rule
        )
        return pa.table(
            _pack_messages(
                self._shards(occurrences["doc_id"]), occurrences, is_duplicate
            )
        )

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Step 1: at each cover position, hash the longest n-gram that fits in a window after any shift."""
        length = self.window - self._period + 1
        in_cover = np.isin(range(self._period), DIFFERENCE_COVERS[self._period])
        for chunk in rebatch_by_text_size(batches):
            words = split_words(chunk["text"])
            doc_indices, positions = spread(
                np.where(words.counts >= self.window, words.counts - length + 1, 0)
            )
            is_anchor = in_cover[positions % self._period]
            doc_indices = doc_indices[is_anchor]
            positions = positions[is_anchor]
            hashes = hash_ngrams(
                hash_strings(words.vocabulary)[words.codes],
                words.bounds[doc_indices] + positions,
                length,
            )
            occurrences = {
                "doc_id": chunk["doc_id"].to_numpy()[doc_indices],
                "position": positions.astype(np.int32),
            }
            yield from self._send(occurrences, hashes, _in_multiple_documents)

    def shared_anchors(self, messages: pa.Table) -> pa.Table:
        """Step 2: find anchors that occur in multiple documents and route them to their document shards."""
        return self._answer(messages, _in_multiple_documents)

    def extended(self, docs: pa.Table, anchors: pa.Table) -> pa.Table:
        """Step 3: hash every window that contains a shared anchor."""
        ids, words, doc_indices, positions = _load_shard(docs, anchors)
        first = np.maximum(positions - self._period + 1, 0)
        last = np.minimum(positions, words.counts[doc_indices] - self.window)
        in_bounds = first <= last
        offsets = words.bounds[doc_indices]
        starts = np.flatnonzero(
            span_coverage_mask(
                (offsets + first)[in_bounds],
                (offsets + last + 1)[in_bounds],
                len(words.codes),
            )
        )
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        hashes, secondary_hashes = (
            hash_ngrams(
                hash_strings(words.vocabulary, seed)[words.codes], starts, self.window
            )
            for seed in (1, 2)
        )
        occurrences = {
            "doc_id": ids[doc_indices],
            "position": (starts - words.bounds[doc_indices]).astype(np.int32),
        }
        return pa.Table.from_batches(
            self._send(
                occurrences,
                hashes,
                _after_first_document,
                proof=secondary_hashes.view(np.int64),
            )
        )

    def repeated_windows(self, messages: pa.Table) -> pa.Table:
        """Step 4: find windows that also occur in an earlier document and route them to their document shards."""
        return self._answer(messages, _after_first_document)

    def trimmed(self, docs: pa.Table, windows: pa.Table) -> pa.Table:
        """Step 5: remove the duplicate windows from each document."""
        ids, words, doc_indices, positions = _load_shard(docs, windows)
        starts = words.bounds[doc_indices] + positions
        is_removed = span_coverage_mask(starts, starts + self.window, len(words.codes))
        retained_offsets = lengths_to_offsets(~is_removed)[words.bounds]
        retained_words = pa.ListArray.from_arrays(
            retained_offsets, words.vocabulary.take(words.codes[~is_removed])
        )

        doc_indices, positions = spread(words.counts)
        span_starts = np.flatnonzero(run_starts(doc_indices, is_removed))
        lengths = np.diff(span_starts, append=len(is_removed))[is_removed[span_starts]]
        span_starts = span_starts[is_removed[span_starts]]
        spans = pa.StructArray.from_arrays(
            [positions[span_starts], positions[span_starts] + lengths], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": ids,
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(retained_offsets),
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(span_starts, words.bounds), spans
                ),
                "text": pc.binary_join(retained_words, " "),
            }
        )


def dedupe_substrings(
    docs: DataFrame, window_words: int = 13, shard_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every word in a window of `window_words` words that also occurs in a document with a smaller ID.

    Returns per `doc_id`: `n_words`, `n_removed`, the `removed` spans of word positions (end-exclusive) and the
    remaining words, joined by single spaces, as `text`. Words are split on ASCII whitespace and compared without
    normalization, using hashes of over 96 bits. Windows are matched against the original input, and passages
    repeated only within one document are retained.

    Null or empty text has no words, and nothing is removed from text shorter than the window. Rows that share an ID
    are deduplicated to the one whose text sorts first. Each task holds about `shard_bytes` of text at a time, or one
    larger document.
    """
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    search = _DuplicateSearch(window_words, math.ceil(total_bytes / shard_bytes))

    def cogroup_with_documents(
        occurrences: DataFrame,
        step: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        shards = texts.selectExpr(
            f"{search.shard_sql} AS address", "doc_id AS doc_id", "text AS text"
        )
        return (
            shards.groupBy("address")
            .cogroup(occurrences.groupBy("address"))
            .applyInArrow(lambda shard, messages: step(shard, messages), schema)
        )

    anchors = texts.mapInArrow(search.anchors, _ANCHORS_SCHEMA)
    with shuffle_cleanup(docs.sparkSession):
        shared_anchors = anchors.groupBy("address").applyInArrow(
            lambda messages: search.shared_anchors(messages), _POSITIONS_SCHEMA
        )
        windows = cogroup_with_documents(
            checkpointed(shared_anchors), search.extended, _WINDOWS_SCHEMA
        )
    duplicates = windows.groupBy("address").applyInArrow(
        lambda messages: search.repeated_windows(messages), _POSITIONS_SCHEMA
    )
    return cogroup_with_documents(duplicates, search.trimmed, _RESULT_SCHEMA)
