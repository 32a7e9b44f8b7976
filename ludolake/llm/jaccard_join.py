"""Jaccard similarity self-join of documents on word shingles, using an LSH forest (Bawa et al., 2005).

Each document has one path of MinHash labels per tree. Sorting a tree's paths puts them in trie order, so documents
under the same node are adjacent. Prefixes are shortened until they meet the target recall, and labels beyond that
length are never computed. Prefixes in small subtrees are shortened further, since the extra recall is nearly free
there. Within a large group, documents are shuffled as deltas from the group's consensus shingle set.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ludolake.llm import linking
from ludolake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_ngrams,
    hash_strings,
    split_by_weight,
    run_starts,
    split_words,
    spread,
    rebatch_by_text_size,
)
from ludolake.llm.corpus import fingerprint, limit_arrow_batch_size, select_texts
from ludolake.operators.shape import union_all
from ludolake.operators.skew import lookup_join
from ludolake.runtime import get_shuffle_partitions, materialize_as_parquet

_LABEL_DTYPE = np.dtype("<u2")
_SHINGLES_PER_BLOCK = 500_000
_SHINGLES_IN_CACHE = 2**16
_MATRIX_CELLS = 2**22


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased word shingles and the shingle count per text.

    Texts are right-padded, so a text with fewer than `shingle_words` words yields a single shingle.
    """
    words = split_words(texts)
    padding = shingle_words * np.arange(len(words.bounds))
    padded = np.zeros(len(words.codes) + padding[-1], np.uint64)
    word_indices = np.arange(len(words.codes)) + np.repeat(padding[:-1], words.counts)
    padded[word_indices] = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices, positions = spread(counts)
    return (
        hash_ngrams(
            padded, (words.bounds + padding)[text_indices] + positions, shingle_words
        ),
        counts,
    )


@dataclass(frozen=True)
class LshForest:
    """An LSH forest of `trees` tries, each `depth` labels deep.

    Prefixes may be shortened by up to `spare_levels` labels if the subtree has at most `small_subtree` documents.
    """

    trees: int = 32
    depth: int = 8
    small_subtree: int = 4
    spare_levels: int = 2

    def recall(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two sets of this similarity share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def sure_prefix(self, similarity: float, recall: float) -> int:
        """Return the longest prefix length that meets the target recall."""
        for prefix_length in range(self.depth, 0, -1):
            if self.recall(similarity, prefix_length) >= recall:
                return prefix_length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {recall} at a similarity of {similarity}."
        )

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Compute each text's MinHash signature: its concatenated paths, each a tree index followed by labels."""
        multipliers = (
            np.random.default_rng(0).integers(
                0, 2**32, self.trees * self.depth, np.uint32
            )
            | 1
        )
        hashes = (shingles >> 32).astype(np.uint32)
        offsets = lengths_to_offsets(counts)
        nonempty_rows = np.flatnonzero(counts)
        minhashes = np.zeros((len(counts), len(multipliers)), np.uint32)
        for chunk in split_by_weight(counts[nonempty_rows], _SHINGLES_IN_CACHE):
            rows = nonempty_rows[chunk]
            chunk_hashes, starts = (
                hashes[offsets[rows[0]] : offsets[rows[-1] + 1]],
                offsets[rows] - offsets[rows[0]],
            )
            minhashes[rows] = np.stack(
                [
                    np.minimum.reduceat(chunk_hashes * multiplier, starts)
                    for multiplier in multipliers
                ],
                axis=1,
            )
        paths = np.empty((len(counts), self.trees, self.depth + 1), _LABEL_DTYPE)
        paths[:, :, 0], paths[:, :, 1:] = np.arange(self.trees), minhashes.reshape(
            -1, self.trees, self.depth
        )
        return to_binary_array(
            paths.ravel(), paths.strides[0] * np.arange(len(counts) + 1)
        )


def _filter_shared_prefixes(
    batches: Iterator[pa.RecordBatch], labels: int
) -> Iterator[pa.RecordBatch]:
    """Keep sorted paths that share a prefix with an adjacent path.

    The first and last rows of a batch are always kept because they may match a row in another batch.
    """
    for batch in filter(len, batches):
        prefixes = (
            flatten_bytes(batch["path"])[0]
            .view(_LABEL_DTYPE)
            .reshape(len(batch), -1)[:, :labels]
        )
        matches_previous = np.concatenate(
            [[True], (prefixes[1:] == prefixes[:-1]).all(axis=1), [True]]
        )
        yield batch.filter(matches_previous[:-1] | matches_previous[1:])


def _assign_lsh_buckets(signatures: DataFrame, forest: LshForest) -> DataFrame:
    """Map `(id, signature)` rows to `(id, bucket)` rows, where a bucket is a trie node shared with other documents."""
    min_prefix = max(1, forest.depth - forest.spare_levels)
    path_bytes = _LABEL_DTYPE.itemsize * (forest.depth + 1)
    starts = F.explode(
        F.sequence(F.lit(1), F.lit(path_bytes * forest.trees), F.lit(path_bytes))
    )
    paths = signatures.withColumn("start", starts).selectExpr(
        "id", f"substring(signature, start, {path_bytes}) AS path"
    )
    # Include the id in the range partitioning key to spread a skewed node across tasks.
    tries = paths.repartitionByRange(
        get_shuffle_partitions(signatures.sparkSession), "path", "id"
    )
    filter_paths = partial(_filter_shared_prefixes, labels=min_prefix + 1)
    leaves = materialize_as_parquet(
        tries.sortWithinPartitions("path").mapInArrow(filter_paths, paths.schema),
        "forest-leaves",
    )

    ancestors = leaves.withColumn(
        "prefix", F.explode(F.sequence(F.lit(min_prefix), F.lit(forest.depth)))
    ).select(
        "id",
        "prefix",
        F.substring("path", 1, _LABEL_DTYPE.itemsize).alias("tree"),
        F.xxhash64(
            F.substring("path", 1, _LABEL_DTYPE.itemsize * (F.col("prefix") + 1))
        ).alias("bucket"),
    )
    bucket_sizes = ancestors.groupBy("bucket", "prefix").count()
    eligible_buckets = bucket_sizes.filter(
        f"count > 1 AND (prefix = {forest.depth} OR count <= {forest.small_subtree})"
    )
    memberships = lookup_join(
        ancestors, eligible_buckets.select("bucket"), "bucket", "inner"
    )
    return (
        memberships.groupBy("id", "tree")
        .agg(F.min_by("bucket", "prefix").alias("bucket"))
        .drop("tree")
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], forest: LshForest, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches):
        shingles, counts = shingle_hashes(chunk["text"], shingle_words)
        with_counts = chunk.drop_columns("text").append_column(
            "shingles", pa.array(counts)
        )
        yield with_counts.append_column(
            "signature", forest.signatures(shingles, counts)
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches):
        shingles, counts = shingle_hashes(chunk["text"], shingle_words)
        shingle_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), shingles.view(np.int64)
        )
        yield chunk.drop_columns("text").append_column("shingles", shingle_lists)


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace `text` with its distinct `shingles` and their count, `size`."""
    schema = texts.drop("text").schema.add("shingles", ArrayType(LongType()))
    shingled = texts.mapInArrow(
        partial(_shingle_batches, shingle_words=shingle_words), schema
    )
    return shingled.withColumn("shingles", F.array_distinct("shingles")).withColumn(
        "size", F.size("shingles")
    )


def encode_consensus_deltas(shingle_sets: DataFrame) -> DataFrame:
    """Build the `shingles` payload that each planned row shuffles to its `partners` blocks.

    Blocks in `siblings` receive the symmetric difference from the group's consensus (the shingles present in a
    majority of its sets). Two deltas have the same symmetric difference as the original sets, and a group's deltas
    are never larger in total than its sets. All other partners receive the full set.
    """
    multi_block_sets = shingle_sets.filter("size(siblings) > 0")
    exploded = multi_block_sets.select(
        "group", "group_items", F.explode("shingles").alias("shingle")
    )
    majority_shingles = (
        exploded.groupBy(*exploded.columns).count().filter("2 * count > group_items")
    )
    consensus = majority_shingles.groupBy("group").agg(
        F.collect_list("shingle").alias("consensus")
    )
    block_consensus = lookup_join(
        multi_block_sets.select("group", "block").distinct(),
        consensus,
        "group",
        "inner",
    ).drop("group")
    deltas = F.concat(
        F.array_except("shingles", "consensus"), F.array_except("consensus", "shingles")
    )
    sibling_columns = {
        "shingles": F.coalesce(deltas, "shingles"),
        "partners": F.col("siblings"),
    }
    output_columns = ["id", "block", "partners", "copies", "size", "shingles"]
    return union_all(
        multi_block_sets.join(block_consensus, "block", "left")
        .withColumns(sibling_columns)
        .select(*output_columns),
        shingle_sets.withColumn(
            "partners", F.array_except("partners", "siblings")
        ).select(*output_columns),
    )


def _meets_jaccard_threshold(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, similarity: float
) -> np.ndarray:
    shingles = tile["shingles"].flatten().to_numpy()
    counts = pc.list_value_length(tile["shingles"]).to_numpy()
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = np.repeat(np.arange(len(tile)), counts)[order]

    is_run_start = run_starts(shingles)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = rows[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection_sizes = np.zeros((len(left), len(right)))
    step = max(1, _MATRIX_CELLS // len(tile))
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(columns // step)), len(columns)]
    ):
        incidence = np.zeros((len(tile), columns[end - 1] % step + 1), np.float32)
        incidence[rows[start:end], columns[start:end] % step] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    sizes = tile["size"].to_numpy()
    size_sums = sizes[left, None] + sizes[right]
    sym_diff_sizes = counts[left, None] + counts[right] - 2 * intersection_sizes
    return (size_sums - sym_diff_sizes) / (size_sums + sym_diff_sizes) >= similarity


def jaccard_join(
    docs: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    forest: LshForest = LshForest(),
    block_items: int = linking.BLOCK_ITEMS,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least `min_similarity`.

    Returns one row per `doc_id` with `class_id` (the minimum id in its connected component), `n_links` (the number
    of directly linked documents, including exact duplicates) and `kept` (whether it has that minimum id). Every link
    is verified against the full texts. A pair exactly at the threshold is found with probability at least `recall`,
    and more similar pairs with higher probability.

    Words are split on ASCII whitespace and lowercased. A text with fewer than `shingle_words` words is one shingle;
    null or blank texts are never linked. Rows are deduplicated by id, choosing one text deterministically.
    """
    forest = replace(forest, depth=forest.sure_prefix(min_similarity, recall))
    text_fingerprint = F.when(F.col("text").rlike(r"\S"), fingerprint("text")).alias(
        "fingerprint"
    )
    texts = select_texts(docs).select(
        F.col("doc_id").alias("id"), text_fingerprint, "text"
    )
    schema = (
        texts.drop("text").schema.add("shingles", "long").add("signature", "binary")
    )
    compute_signatures = partial(
        _compute_signatures, forest=forest, shingle_words=shingle_words
    )
    with limit_arrow_batch_size(docs.sparkSession):
        signatures = materialize_as_parquet(
            texts.mapInArrow(compute_signatures, schema), "signatures"
        )
    members = linking.group_exact_duplicates(signatures)
    representatives = linking.select_representatives(members)

    memberships = _assign_lsh_buckets(
        signatures.join(representatives, ["id", "fingerprint"], "semi"), forest
    )
    loads = signatures.groupBy("id").agg(
        (F.max("shingles") / _SHINGLES_PER_BLOCK).alias("load")
    )
    tile_plan = linking.plan_tiles(memberships, loads, block_items).join(
        representatives, "id"
    )
    candidates = tile_plan.join(texts, ["id", "fingerprint"]).drop("fingerprint")
    with limit_arrow_batch_size(docs.sparkSession):
        shingle_sets = materialize_as_parquet(
            _build_shingle_sets(candidates, shingle_words), "shingle-sets"
        )
        verified = linking.verify_tiles(
            encode_consensus_deltas(shingle_sets),
            partial(_meets_jaccard_threshold, similarity=min_similarity),
        )
    clusters = linking.assign_clusters(members, verified)
    return clusters.selectExpr(
        "id AS doc_id", "component AS class_id", "n_links", "id = component AS kept"
    )
