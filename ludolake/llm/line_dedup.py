"""Exact and near-duplicate line removal using a partition-based edit distance join (Li et al., 2011).

If a line is split into k + 1 segments, at least one is unchanged after k edits. Each distinct line therefore
indexes its segments by length class and probes the index with the few substrings that could match a segment of a
similar line. Only hashes are shuffled during candidate generation; candidates are then fetched and verified.

Lines generated from the same template create hot keys. Since any non-overlapping segments work, each such line is
reindexed under the short segments that are least frequent among the lines sharing its key.
This module uses only built-in Spark functions.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.nesting import let
from ludolake.llm.corpus import fingerprint
from ludolake.llm.edit_distance import (
    bigram_parity,
    bounded_edit_distance,
    utf32_substring,
    may_be_within_distance,
)
from ludolake.operators.shape import with_pushdown_barrier
from ludolake.operators.skew import lookup_join
from ludolake.runtime import checkpointed, shuffle_cleanup, materialize_as_parquet

LINES_PER_SLICE = 2000

_WHITESPACE_CHARS = " \t\r"
# The version distinguishes different texts that share an id.
_DOCUMENT_KEY = ["doc_id", "version"]
_LINE_POSITION_KEY = [*_DOCUMENT_KEY, "line_no"]
_KEYED_LINE_COLUMNS = ["key", "line_id", "entry"]
_MAX_LINE_LENGTH = 2**31 - 1
# Assumed alphabet size, used to make short segments long enough to distinguish the lines under a hot key.
_ALPHABET_SIZE = 16.0


@dataclass(frozen=True)
class SegmentScheme:
    """Segmentation of lines of `shortest` to `longest` characters, for finding pairs at most `edits` edits apart.

    Lengths are rounded down to a length class, and lines in the same class are segmented identically. The first half
    of the segments is anchored to the start of the line and the rest to its end. At least one unchanged segment has
    no more edits than segments before it, and likewise after it, which bounds its shift.
    """

    edits: int
    shortest: int
    longest: int

    def covers(self, length: Column) -> Column:
        """Return whether this scheme applies to lines of the given length."""
        return length.between(self.shortest, self.longest)

    def _length_class(self, length: Column) -> Column:
        return F.greatest(
            length - F.pmod(length, F.lit(max(16, 2 * self.edits))),
            F.lit(self.shortest),
        )

    def _keys(
        self, line: Column, length: Column, length_class: Column, shifted: bool
    ) -> list[Column]:
        size = F.floor(length_class / (self.edits + 1)).cast("int")
        keys = []
        for n_before in range(self.edits + 1):
            n_after = self.edits - n_before
            start, max_shift = (
                (size * n_before, n_before)
                if n_before <= n_after
                else (length - size * (n_after + 1), n_after)
            )
            for shift in range(-max_shift, max_shift + 1):
                if bool(shift) == shifted:
                    keys.append(
                        F.xxhash64(
                            length_class,
                            F.lit(n_before),
                            F.substring(line, start + shift + 1, size),
                        )
                    )
        return keys

    def own_keys(self, line: Column, length: Column) -> Column:
        """Return the line's index keys, one per segment."""
        keys = self._keys(line, length, self._length_class(length), shifted=False)
        return F.when(self.covers(length), F.array(*keys)).otherwise(F.array())

    def other_keys(self, line: Column, length: Column) -> Column:
        """Return the additional keys to probe for lines within the edit threshold."""
        own_class, min_class, max_class = (
            self._length_class(length + delta) for delta in (0, -self.edits, self.edits)
        )
        adjacent_class = min_class + max_class - own_class
        own_class_keys = F.array(*self._keys(line, length, own_class, shifted=True))
        adjacent_class_keys = F.array(
            *(
                key
                for shifted in (False, True)
                for key in self._keys(line, length, adjacent_class, shifted)
            )
        )
        keys = F.concat(
            own_class_keys,
            F.when(min_class < max_class, adjacent_class_keys).otherwise(F.array()),
        )
        return F.when(self.covers(length), keys).otherwise(F.array())


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold: `max_edits` once the longer line reaches `full_length`, proportionally less below."""

    max_edits: int
    full_length: int

    def __post_init__(self):
        if self.full_length <= self.max_edits:
            raise ValueError(
                "full_length must exceed max_edits, or any two short lines would repeat each other."
            )

    def edits(self, longer_length: Column) -> Column:
        """Return the number of edits allowed, given the length of the longer line."""
        return F.floor(
            F.least(longer_length, F.lit(self.full_length))
            * self.max_edits
            / self.full_length
        ).cast("int")

    def probes(self, line: Column, length: Column) -> list[Column]:
        """Return the line's `probes` for every applicable threshold, and `n_own`, the count of leading index keys."""
        starts = [
            math.ceil(edits * self.full_length / self.max_edits)
            for edits in range(1, self.max_edits + 1)
        ]
        length_ranges = enumerate(pairwise([*starts, _MAX_LINE_LENGTH + 1]), 1)
        schemes = [
            SegmentScheme(edits, start - edits, end - 1)
            for edits, (start, end) in length_ranges
        ]
        index_keys = [scheme.own_keys(line, length) for scheme in schemes]
        probe_only_keys = [scheme.other_keys(line, length) for scheme in schemes]
        n_index_keys = sum(
            (
                scheme.covers(length).cast("int") * (scheme.edits + 1)
                for scheme in schemes
            ),
            F.lit(0),
        )
        return [
            F.concat(
                F.array().cast("array<long>"), *index_keys, *probe_only_keys
            ).alias("probes"),
            n_index_keys.alias("n_own"),
        ]

    def repeats(self, entry: Column, earlier: Column) -> Column:
        """Return whether `entry` is a later near-duplicate of `earlier`, running the cheap filters first.

        Both are `(place, length, parity, line)` structs.
        """
        allowed_edits = self.edits(F.greatest(earlier.length, entry.length))
        is_candidate = (
            may_be_within_distance(earlier.parity, entry.parity, self.max_edits)
            & (F.abs(earlier.length - entry.length) <= allowed_edits)
            & (earlier.place < entry.place)
        )
        return F.when(
            is_candidate,
            bounded_edit_distance(earlier.line, entry.line, self.max_edits)
            <= allowed_edits,
        )


def _split_lines(text: Column | str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _content(line: Column) -> Column:
    """Trim surrounding whitespace. Trimming scans the whole line, so skip it for the many lines that have none."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE_CHARS)
    )
    return F.when(is_padded, F.btrim(line, F.lit(_WHITESPACE_CHARS))).otherwise(line)


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        *_DOCUMENT_KEY, F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    nonblank_lines = lines.withColumn("line", _content(F.col("line"))).filter(
        "line != ''"
    )
    return nonblank_lines.withColumn("content", fingerprint("line")).select(
        *nonblank_lines.columns, "content.*"
    )


def _aggregate_distinct_lines(texts: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return each distinct line's fingerprint, first position, `occurrences` count, `probes` and `line_id`."""
    lines = _explode_lines(texts).withColumn("length", F.length("line"))
    first_occurrence = F.min(
        F.struct(*_LINE_POSITION_KEY, *tolerance.probes(F.col("line"), F.col("length")))
    )
    grouped = lines.groupBy("high", "low").agg(
        first_occurrence.alias("first"), F.count("*").alias("occurrences")
    )
    with_ids = grouped.select(
        "high",
        "low",
        "occurrences",
        "first.*",
        F.monotonically_increasing_id().alias("line_id"),
    )
    return materialize_as_parquet(with_ids, "distinct-lines")


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return one row per line and `key` matching another line, with its text and whether it is indexed (`filed`)."""
    probes = distinct_lines.select(
        "line_id", "n_own", F.posexplode("probes").alias("number", "key")
    )
    probes = probes.select(
        "key", "line_id", (F.col("number") < F.col("n_own")).alias("filed")
    )
    index = (
        probes.filter("filed").groupBy("key").agg(F.min("line_id").alias("resident"))
    )
    matches = lookup_join(probes, index, "key", "inner").filter("line_id != resident")
    matched_lines = matches.selectExpr(
        "key",
        "inline(array(struct(line_id, filed), struct(resident AS line_id, true AS filed)))",
    )
    keys_by_line = matched_lines.groupBy("line_id").agg(
        F.collect_set(F.struct("key", "filed")).alias("keys")
    )

    with_positions = keys_by_line.join(
        distinct_lines.select("line_id", *_LINE_POSITION_KEY), "line_id"
    )
    candidates_by_doc = with_positions.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list(F.struct("line_id", "line_no", "keys")).alias("wanted")
    )
    candidate_docs = texts.join(checkpointed(candidates_by_doc), _DOCUMENT_KEY)
    split_docs = with_pushdown_barrier(
        candidate_docs.withColumn("text", _split_lines("text")), ["text"]
    )
    with_lines = F.transform(
        "wanted",
        lambda candidate: candidate.withField(
            "line", _content(F.get("text", candidate.line_no))
        ),
    )
    candidates = (
        split_docs.select(*_DOCUMENT_KEY, F.inline(with_lines))
        .withColumn("place", F.struct(*_LINE_POSITION_KEY))
        .drop(*_LINE_POSITION_KEY)
    )
    with_sketches = candidates.withColumns(
        {"length": F.length("line"), "parity": bigram_parity(F.col("line"))}
    )
    entry = F.struct("place", "length", "parity", "line").alias("entry")
    return materialize_as_parquet(with_sketches, "meeting-lines").select(
        "line_id", entry, F.inline("keys")
    )


def _short_segment_keys(max_shift: int) -> Column:
    """Hash a line's short segments at every shift up to `max_shift`, sized by the line `count` of its `key`."""
    size = F.ceil(F.log(_ALPHABET_SIZE, "count")).cast("int")
    starts = F.sequence(F.lit(0), F.col("entry.length") - 1 + max_shift, size)

    def hash_segments(utf32_line: Column, size: Column) -> Column:
        def hash_shifts(start: Column) -> Column:
            segments = (
                utf32_substring(utf32_line, start + shift, size)
                for shift in range(-max_shift, max_shift + 1)
            )
            return F.array(*(F.xxhash64("key", start, segment) for segment in segments))

        return F.flatten(F.transform(starts, hash_shifts))

    return let(
        F.encode("entry.line", "UTF-32"),
        lambda utf32_line: let(
            size, lambda bound_size: hash_segments(utf32_line, bound_size)
        ),
    )


def _split_hot_keys(
    indexed_lines: DataFrame, probe_lines: DataFrame, tolerance: EditTolerance
) -> tuple[DataFrame, ...]:
    """Rekey lines under hot keys. Return the indexed lines, the probe lines and the indexed `count` per new key.

    An indexed line that allows k edits is reindexed under its k + 1 rarest short segments if that at least halves
    its candidates. The rest share a fallback key. Probe lines look up both kinds of key using hashes only.
    """
    fallback_key = F.xxhash64("key")
    n_segments = tolerance.edits(F.col("entry.length") + tolerance.max_edits) + 1
    segments = indexed_lines.select(
        "key", "line_id", F.explode(_short_segment_keys(0)).alias("segment")
    )
    shared_segments = checkpointed(
        segments.groupBy("segment").agg(F.count("*").alias("lines")).filter("lines > 1")
    )
    rarest_by_line = (
        lookup_join(segments, shared_segments, "segment")
        .fillna({"lines": 1})
        .groupBy("key", "line_id")
        .agg(
            F.slice(
                F.sort_array(F.collect_list(F.struct("lines", "segment"))),
                1,
                tolerance.max_edits + 1,
            ).alias("rarest")
        )
    )
    rarest = F.slice("rarest", 1, n_segments)
    n_candidates = F.aggregate(
        rarest.lines, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    keys = F.when(
        (F.size(rarest) == n_segments) & (2 * n_candidates <= F.col("count")),
        rarest.segment,
    ).otherwise(F.array(fallback_key))
    rekeyed = indexed_lines.join(rarest_by_line, ["key", "line_id"]).withColumn(
        "key", F.explode(keys)
    )
    reindexed_lines = materialize_as_parquet(
        rekeyed.select(_KEYED_LINE_COLUMNS), "refiled-lines"
    )

    key_counts = checkpointed(reindexed_lines.groupBy("key").count())
    probes = probe_lines.select(
        "line_id",
        F.explode(
            F.array_append(_short_segment_keys(tolerance.max_edits), fallback_key)
        ),
    )
    hits = lookup_join(
        probes.toDF("line_id", "key"), key_counts.select("key"), "key", "inner"
    )
    keys_by_line = hits.groupBy("line_id").agg(F.collect_set("key").alias("keys"))
    rekeyed_probes = (
        probe_lines.dropDuplicates(["line_id"])
        .join(keys_by_line, "line_id")
        .withColumn("key", F.explode("keys"))
    )
    return reindexed_lines, rekeyed_probes.select(_KEYED_LINE_COLUMNS), key_counts


def _find_near_duplicates(
    candidates: DataFrame, tolerance: EditTolerance, lines_per_slice: int
) -> DataFrame:
    """Return the `line_id` of each line within the edit threshold of an earlier line.

    Most are resolved by comparing with the earliest line for a key. The rest probe that key's other lines in salted
    slices and stop at the first match, so pairs are never materialized. Keys needing multiple slices are split first.
    """
    earlier = F.col("earlier")
    is_duplicate = tolerance.repeats(F.col("entry"), earlier)
    indexed_lines = candidates.filter("filed").select(_KEYED_LINE_COLUMNS)
    earliest_by_key = indexed_lines.groupBy("key").agg(F.min("entry").alias("earlier"))
    resolved = checkpointed(
        lookup_join(candidates, earliest_by_key, "key", "inner")
        .filter(is_duplicate)
        .select("line_id")
        .distinct()
    )
    unresolved = candidates.join(resolved, "line_id", "anti").select(
        _KEYED_LINE_COLUMNS
    )

    key_counts = checkpointed(indexed_lines.groupBy("key").count().filter("count > 1"))
    is_hot_key = F.col("count") > lines_per_slice
    if not key_counts.filter(is_hot_key).isEmpty():
        hot_key_lines = materialize_as_parquet(
            lookup_join(candidates, key_counts.filter(is_hot_key), "key", "inner"),
            "crowded-lines",
        )
        reindexed_lines, rekeyed_probes, new_counts = _split_hot_keys(
            hot_key_lines.filter("filed"),
            hot_key_lines.join(resolved, "line_id", "anti"),
            tolerance,
        )
        indexed_lines = indexed_lines.union(reindexed_lines)
        unresolved = unresolved.union(rekeyed_probes)
        key_counts = key_counts.filter(~is_hot_key).union(new_counts)

    slice_counts = key_counts.select(
        "key", F.ceil(F.col("count") / lines_per_slice).alias("slices")
    )
    salted_index = lookup_join(
        indexed_lines.selectExpr("key", "entry AS earlier"),
        slice_counts,
        "key",
        "inner",
    ).select(
        F.xxhash64("key", F.pmod(F.xxhash64(earlier.place), F.col("slices"))).alias(
            "shelf"
        ),
        "earlier",
    )
    salted_probes = (
        lookup_join(unresolved, slice_counts, "key", "inner")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(F.xxhash64("key", "slice").alias("searched"), "line_id", "entry")
    )
    matches = salted_probes.join(
        salted_index, (F.col("searched") == F.col("shelf")) & is_duplicate, "semi"
    )
    return resolved.union(matches.select("line_id").distinct())


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    full_length: int = 24,
    lines_per_slice: int = LINES_PER_SLICE,
) -> DataFrame:
    """Return the lines that `dedupe_lines` removes: `doc_id`, `version` (text hash), `line_no` and `is_exact`."""
    tolerance = EditTolerance(max_edits, full_length)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.hash("text").alias("version"), "text"
    )
    with shuffle_cleanup(docs.sparkSession):
        distinct_lines = _aggregate_distinct_lines(texts, tolerance)
        near_duplicates = _find_near_duplicates(
            _find_candidate_lines(texts, distinct_lines), tolerance, lines_per_slice
        )

    content_hash = F.struct("high", "low").alias("content")
    first_occurrences = distinct_lines.filter("occurrences > 1").select(
        content_hash, F.struct(*_LINE_POSITION_KEY).alias("first")
    )
    repeated_lines = lookup_join(
        _explode_lines(texts).select(content_hash, *_LINE_POSITION_KEY),
        first_occurrences,
        "content",
        "inner",
    )
    exact_duplicates = repeated_lines.filter(
        F.struct(*_LINE_POSITION_KEY) != F.col("first")
    ).select(*_LINE_POSITION_KEY, F.lit(True).alias("is_exact"))
    return exact_duplicates.union(
        distinct_lines.join(near_duplicates, "line_id", "semi").select(
            *_LINE_POSITION_KEY, F.lit(False)
        )
    )


def dedupe_lines(
    docs: DataFrame,
    max_edits: int = 2,
    full_length: int = 24,
    lines_per_slice: int = LINES_PER_SLICE,
) -> DataFrame:
    """Remove every line that equals an earlier line in the corpus or is within `max_edits` edits of one.

    Returns, for each row, `doc` (a struct of all its columns, with the deduplicated `text`), `n_lines`, `n_exact`
    and `n_near`. Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    A line is earlier if it has a smaller `doc_id` or comes first in the same text, even if it is itself removed.
    If the longer of two lines has fewer than `full_length` characters, the edit threshold scales proportionally,
    rounded down: by default one edit from 12 characters and two from 24. Blank lines are always kept and not counted.

    Texts with no duplicate lines, including null and empty ones, are returned unchanged. Lines and texts may be of
    any length. Identical rows get the same result; different texts that share an id are ordered by their hash.
    """
    duplicates_by_doc = (
        find_duplicate_lines(docs, max_edits, full_length, lines_per_slice)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.collect_set(F.when(F.col("is_exact"), F.col("line_no"))).alias("exact"),
            F.collect_set(F.when(~F.col("is_exact"), F.col("line_no"))).alias("near"),
        )
    )
    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.hash("text").alias("version"), F.struct("*").alias("doc")
    )
    split_docs = with_pushdown_barrier(
        keyed_docs.join(duplicates_by_doc, _DOCUMENT_KEY, "left").withColumn(
            "lines", _split_lines("doc.text")
        ),
        ["lines"],
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), F.concat("exact", "near")
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return split_docs.select(
        F.col("doc")
        .withField("text", F.coalesce(deduped_text, "doc.text"))
        .alias("doc"),
        F.size(F.filter("lines", lambda line: _content(line) != ""))
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size("exact"), F.lit(0)).cast("long").alias("n_exact"),
        F.coalesce(F.array_size("near"), F.lit(0)).cast("long").alias("n_near"),
    )
