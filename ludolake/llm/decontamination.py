"""Benchmark contamination detection using a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each benchmark window is a set of shingles with offsets. Shingles are sorted by ascending corpus frequency, and only
the shortest prefix guaranteed to overlap every match is joined. A document shingle that matches a prefix determines
the window's candidate start position; if the window fits in the document there, the span is verified word by word.

Windows, shingles and frequencies stay distributed, so the benchmark can be any size. The corpus is scanned twice:
once to count the benchmark's shingles, and once to fetch the context around prefix shingles. A Bloom filter drops
nearly all other shingles before the shuffles, with no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    hash_ngrams,
    hash_strings,
    split_by_weight,
    split_alphanumeric,
    spread,
    rebatch_by_text_size,
)
from ludolake.llm.bloom import FILTER_BYTES, BloomFilter
from ludolake.llm.corpus import (
    fingerprint,
    sanitize_text,
    limit_arrow_batch_size,
    select_texts,
)
from ludolake.operators.shape import union_all
from ludolake.operators.skew import broadcast_if_small, lookup_join
from ludolake.runtime import materialize_as_parquet

# Each window uses the largest size that guarantees at least one intact shingle in every match.
_SHINGLE_SIZES = np.array([1, 2, 3, 5])
_WORDS_PER_BATCH = 2**20

_WINDOWS_SCHEMA = "item_id string, words string, length long, slack long, shingle_words long, shingles array<long>"
_PROBES_SCHEMA = "doc_id long, n_words long, shingle long, position long, context_start long, context string"


def _max_missing_words(lengths: np.ndarray, min_containment: float) -> np.ndarray:
    """Return the number of mismatched words allowed for each window length."""
    return lengths - np.maximum(
        np.ceil(np.round(lengths * min_containment, 9)).astype(np.int64), 1
    )


def _concat_word_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Join the words of each span into a space-separated string."""
    span_indices, offsets = spread(lengths)
    tokens = words.vocabulary.take(words.codes[starts[span_indices] + offsets])
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), tokens), " "
    )


def _extract_windows(
    batches: Iterator[pa.RecordBatch], window_words: int, min_containment: float
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches):
        words = split_alphanumeric(chunk["text"])
        hashes = hash_strings(words.vocabulary)[words.codes]
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]):
            max_missing = _max_missing_words(length, min_containment)
            shingle_size = _SHINGLE_SIZES[
                _SHINGLE_SIZES * (max_missing + 1) <= length
            ].max()
            offsets = np.arange(length - shingle_size + 1)
            item_indices, positions = spread(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            for rows in split_by_weight(
                np.full(len(item_indices), length), _WORDS_PER_BATCH
            ):
                starts = words.bounds[item_indices[rows]] + positions[rows]
                shingles = hash_ngrams(
                    hashes, (starts[:, None] + offsets).ravel(), shingle_size
                ).view(np.int64)
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"].take(item_indices[rows]),
                        "words": _concat_word_spans(
                            words, starts, np.full_like(starts, length)
                        ),
                        "length": np.full_like(starts, length),
                        "slack": np.full_like(starts, max_missing),
                        "shingle_words": np.full_like(starts, shingle_size),
                        "shingles": pa.ListArray.from_arrays(
                            np.arange(0, len(shingles) + 1, len(offsets)), shingles
                        ),
                    }
                )


@dataclass(frozen=True)
class _ShingleScanner:
    """Scans the corpus for shingles of the given `sizes` that pass the `wanted` Bloom filter."""

    wanted: BloomFilter
    sizes: list[int]
    window_words: int

    def _passing(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each size with the document indices, positions and hashes of the shingles that pass the filter."""
        hashes = hash_strings(words.vocabulary)[words.codes]
        for size in self.sizes:
            doc_indices, positions = spread(np.maximum(words.counts - size + 1, 0))
            shingles = hash_ngrams(
                hashes, words.bounds[doc_indices] + positions, size
            ).view(np.int64)
            mask = self.wanted.may_hold(shingles)
            yield size, doc_indices[mask], positions[mask], shingles[mask]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each candidate shingle per chunk."""
        for chunk in rebatch_by_text_size(batches):
            for *_, shingles in self._passing(split_alphanumeric(chunk["text"])):
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)),
                    ["shingle", "occurrences"],
                )

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each occurrence with enough context for any enclosing window, plus a word-count row per document."""
        names = [column.split()[0] for column in _PROBES_SCHEMA.split(",")]
        for chunk in rebatch_by_text_size(batches):
            words = split_alphanumeric(chunk["text"])
            null_columns = [
                pa.nulls(len(chunk), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.int64(), pa.string())
            ]
            yield pa.record_batch([chunk["doc_id"], words.counts, *null_columns], names)
            for size, doc_indices, positions, shingles in self._passing(words):
                ids, n_words = (
                    chunk["doc_id"].take(doc_indices),
                    words.counts[doc_indices],
                )
                context_starts = np.maximum(positions + size - self.window_words, 0)
                lengths = (
                    np.minimum(positions + self.window_words, n_words) - context_starts
                )
                for rows in split_by_weight(lengths, _WORDS_PER_BATCH):
                    context = _concat_word_spans(
                        words,
                        words.bounds[doc_indices[rows]] + context_starts[rows],
                        lengths[rows],
                    )
                    columns = [
                        column[rows]
                        for column in (
                            ids,
                            n_words,
                            shingles,
                            positions,
                            context_starts,
                        )
                    ]
                    yield pa.record_batch([*columns, context], names)


def _build_prefix_index(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each distinct window with every prefix `shingle` that occurs in the corpus, and its `offset`.

    One mismatched word invalidates up to `shingle_words` shingles, so the prefix length is `shingle_words * slack + 1`.
    Shingles absent from the corpus would sort first, so it is enough to sort those present and drop the suffix.
    """
    suffix_length = F.expr("int(size(shingles) - shingle_words * slack - 1) AS suffix")
    exploded = windows.select(
        "window", suffix_length, F.posexplode("shingles").alias("offset", "shingle")
    )
    sorted_shingles = F.sort_array(
        F.collect_set(F.struct("frequency", "shingle", "offset"))
    ).alias("present")
    grouped = (
        lookup_join(exploded, frequencies, "shingle", "inner")
        .groupBy("window", "suffix")
        .agg(sorted_shingles)
    )
    distinct_windows = windows.select("window", "words", "length", "slack").distinct()
    return (
        grouped.filter("size(present) > suffix")
        .join(distinct_windows, "window")
        .selectExpr(
            *distinct_windows.columns,
            "inline(slice(present, 1, size(present) - suffix))"
        )
    )


def _find_window_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return `doc_id`, `window`, `start` and `length` for each in-bounds candidate that meets the containment threshold."""
    candidates = lookup_join(probes, prefixes, "shingle", "inner").withColumn(
        "start", F.col("position") - F.col("offset")
    )
    span = F.expr(
        "slice(split(context, ' '), int(start - context_start + 1), int(length))"
    )
    word_matches = F.zip_with(
        span, F.split("words", " "), lambda actual, expected: actual == expected
    )
    is_match = F.size(F.array_remove(word_matches, True)) <= F.col("slack")
    in_bounds = F.expr("start >= 0 AND start + length <= n_words")
    return (
        candidates.filter(F.when(in_bounds, is_match))
        .select("doc_id", "window", "start", "length")
        .distinct()
    )


def _join_windows(
    texts: DataFrame,
    items: DataFrame,
    window_words: int,
    min_containment: float,
    filter_bytes: int,
) -> DataFrame:
    """Join `(doc_id, text)` with the windows of `(item_id, text)`. Neither input may contain nulls.

    Returns unaggregated rows per `doc_id`, each holding `n_words`, partial `hit_words` or partial `item_ids`.
    """
    with limit_arrow_batch_size(texts.sparkSession):
        extract_fn = partial(
            _extract_windows, window_words=window_words, min_containment=min_containment
        )
        windows = materialize_as_parquet(
            items.mapInArrow(extract_fn, _WINDOWS_SCHEMA).withColumn(
                "window", fingerprint("words")
            ),
            "windows",
        )
        sizes = windows.agg(F.collect_set("shingle_words")).first()[0]

        def build_scanner(shingles: DataFrame) -> _ShingleScanner:
            return _ShingleScanner(
                BloomFilter.of(shingles, filter_bytes), sizes, window_words
            )

        count_fn = build_scanner(windows.select(F.explode("shingles"))).count
        counts = texts.mapInArrow(count_fn, "shingle long, occurrences long")
        frequencies = materialize_as_parquet(
            counts.groupBy("shingle").agg(F.sum("occurrences").alias("frequency")),
            "frequencies",
        )
        prefixes = materialize_as_parquet(
            _build_prefix_index(windows, broadcast_if_small(frequencies)),
            "window-prefixes",
        )
        probes = materialize_as_parquet(
            texts.mapInArrow(
                build_scanner(prefixes.select("shingle")).probe, _PROBES_SCHEMA
            ),
            "window-probes",
        )

    matches = materialize_as_parquet(
        _find_window_matches(probes, prefixes), "window-occurrences"
    )
    window_items = windows.select("window", "item_id").distinct()
    matched_items = lookup_join(
        matches.select("doc_id", "window").distinct(), window_items, "window", "inner"
    )
    return union_all(
        probes.filter("shingle IS NULL").select("doc_id", "n_words"),
        matches.selectExpr(
            "doc_id", "sequence(int(start), int(start + length - 1)) AS hit_words"
        ),
        matched_items.select("doc_id", F.array("item_id").alias("item_ids")),
    )


def _collect_array_union(array_col: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col)))).alias(
        array_col
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Find document spans that match `window_words` consecutive words of a benchmark's `(item_id, text)` rows.

    Returns per `doc_id`: `n_words`, `hit_words` (sorted positions of the words in matching spans) and the matched
    `item_ids`, sorted as strings. A span matches if at least a `min_containment` fraction of the window's words match
    by position. Shorter items form a single window. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased. Only the two Bloom filters are collected to the driver. Each uses at most
    `filter_bytes`; smaller filters increase shuffle volume but do not change the result.

    Null and empty texts have no words in either input, and long texts are never truncated. Items with a null id
    are dropped. Duplicate items count once, and rows that share a `doc_id` are aggregated together.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must lie in (0, 1].")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    hits = _join_windows(
        select_texts(docs), items, window_words, min_containment, filter_bytes
    )
    return hits.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        _collect_array_union("hit_words"),
        _collect_array_union("item_ids"),
    )
