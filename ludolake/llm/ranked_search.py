"""BM25 ranking of all documents for a set of queries, using integer arithmetic for a deterministic order.

Queries are sent to the executors in size-bounded blocks, so document text is never shuffled. For each block, one
scan collects corpus-wide term statistics. A second builds and searches an impact index shard by shard, using the
top-k results of earlier shards as the score threshold. Only each task's top-k results are merged.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import (
    lengths_to_offsets,
    split_by_weight,
    split_alphanumeric,
    rebatch_by_text_size,
)
from ludolake.llm.corpus import sanitize_text, limit_arrow_batch_size, select_texts
from ludolake.llm.impact_lists import ImpactIndex, Leaders
from ludolake.operators.ranking import top_per_group
from ludolake.runtime import checkpointed, make_scratch_path
from ludolake.sources.formats import PARQUET

BLOCK_BYTES = 8 * 2**20
POSTINGS_PER_SHARD = 2**20

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTES_PER_TOP_K_ENTRY = 16
_TASKS_PER_MERGE = 1024


@dataclass(frozen=True)
class Bm25Params:
    """The standard BM25 parameters: k1 in tenths and b as a percentage."""

    saturation_tenths: int = 20
    length_percent: int = 50


class _QueryBlock(NamedTuple):
    """A block of queries, with each query's terms stored as indices into `vocabulary`."""

    item_ids: pa.Array
    terms: list[np.ndarray]
    vocabulary: pa.Array


class _Postings(NamedTuple):
    """Document IDs and lengths, plus each posting's document index (`rows`), term (`terms`) and frequency (`times`)."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    times: np.ndarray


class _Bm25Scorer(NamedTuple):
    bm25: Bm25Params
    n_documents: int
    n_terms: int
    weights: np.ndarray

    def impacts(self, postings: _Postings) -> np.ndarray:
        b_percent = self.bm25.length_percent
        # Use Python integers because document length times corpus size can overflow 64 bits before the division.
        relative_lengths = (
            postings.lengths.astype(object)
            * (b_percent * self.n_documents)
            // self.n_terms
        ).astype(np.int64)
        length_norm = (
            self.bm25.saturation_tenths
            * (100 - b_percent + relative_lengths)[postings.rows]
        )
        return self.weights[postings.terms] * (
            10**9 * postings.times // (1000 * postings.times + length_norm)
        )


def _iter_query_blocks(
    items: DataFrame, k: int, block_bytes: int
) -> Iterator[_QueryBlock]:
    """Yield query blocks in ID order. A block's terms and top-k results fit in `block_bytes`, excluding its last query."""
    lowercased = F.translate(
        sanitize_text("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    query_terms = items.select(
        "item_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)).alias(
            "term"
        ),
    ).dropna()
    size = F.sum(F.octet_length("term") + 8) + k * _BYTES_PER_TOP_K_ENTRY
    grouped = (
        query_terms.distinct()
        .groupBy("item_id")
        .agg(F.collect_list("term").alias("terms"), size.alias("size"))
    )
    remaining = queries = checkpointed(grouped)
    max_queries = 1 + block_bytes // (k * _BYTES_PER_TOP_K_ENTRY)
    while (
        candidates := remaining.select("item_id", "size")
        .orderBy("item_id")
        .take(max_queries)
    ):
        last_id = candidates[
            next(
                split_by_weight(np.array([row.size for row in candidates]), block_bytes)
            )
        ][-1].item_id
        block = remaining.filter(F.col("item_id") <= last_id).toArrow()
        item_ids = block["item_id"].combine_chunks()
        terms = block["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        term_ids = np.split(
            encoded.indices.to_numpy().astype(np.int64), terms.offsets.to_numpy()[1:-1]
        )
        yield _QueryBlock(item_ids, term_ids, encoded.dictionary)
        remaining = queries.filter(F.col("item_id") > last_id)


def _chunk_postings(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[_Postings]:
    for chunk in rebatch_by_text_size(batches):
        words = split_alphanumeric(chunk["text"])
        term_ids = (
            pc.index_in(words.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        rows = np.repeat(np.arange(len(chunk)), words.counts)
        is_query_term = term_ids >= 0
        pairs, term_freqs = np.unique(
            rows[is_query_term] * len(vocabulary) + term_ids[is_query_term],
            return_counts=True,
        )
        yield _Postings(
            chunk["doc_id"].to_numpy().copy(),
            words.counts,
            *np.divmod(pairs, len(vocabulary)),
            term_freqs,
        )


def _shards(
    chunks: Iterable[_Postings], postings_per_shard: int
) -> Iterator[_Postings]:
    def concat_buffered() -> _Postings:
        row_offsets = lengths_to_offsets([len(chunk.doc_ids) for chunk in buffered])
        reindexed = (
            chunk._replace(rows=chunk.rows + offset)
            for chunk, offset in zip(buffered, row_offsets)
        )
        return _Postings(*map(np.concatenate, zip(*reindexed)))

    buffered, size = [], 0
    for chunk in chunks:
        if len(chunk.rows):
            buffered.append(chunk)
            size += len(chunk.rows) + len(chunk.doc_ids)
        if size >= postings_per_shard:
            yield concat_buffered()
            buffered, size = [], 0
    if buffered:
        yield concat_buffered()


def _fit_scorer(
    texts: DataFrame, vocabulary: pa.Array, bm25: Bm25Params
) -> _Bm25Scorer:
    """Fit a BM25 scorer from one array of counts: documents with terms, total terms, then document frequencies."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 + len(vocabulary), np.int64)
        for postings in _chunk_postings(batches, vocabulary):
            counts[:2] += np.count_nonzero(postings.lengths), postings.lengths.sum()
            counts[2:] += np.bincount(postings.terms, minlength=len(vocabulary))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "total": counts[counts > 0]}
        )

    sparse_totals = (
        texts.mapInArrow(count_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(2 + len(vocabulary), np.int64)
    totals[sparse_totals[0].to_numpy()] = sparse_totals[1].to_numpy()
    n_documents, n_terms, *doc_freqs = totals.tolist()
    idf_weights = [
        math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs
    ]
    return _Bm25Scorer(bm25, n_documents, n_terms, np.array(idf_weights, np.int64))


def _search_block(
    texts: DataFrame,
    queries: _QueryBlock,
    k: int,
    bm25: Bm25Params,
    postings_per_shard: int,
    schema: str,
) -> DataFrame:
    scorer = _fit_scorer(texts, queries.vocabulary, bm25)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = [Leaders(k)] * len(queries.terms)
        for shard in _shards(
            _chunk_postings(batches, queries.vocabulary), postings_per_shard
        ):
            index = ImpactIndex(
                shard.doc_ids, shard.terms, shard.rows, scorer.impacts(shard)
            )
            top_k = list(map(index.search, queries.terms, top_k))
        _, doc_ids, scores = zip(*top_k)
        item_ids = queries.item_ids.take(
            np.repeat(np.arange(len(top_k)), list(map(len, doc_ids)))
        )
        yield pa.record_batch(
            {
                "item_id": item_ids,
                "doc_id": np.concatenate(doc_ids),
                "score": np.concatenate(scores),
            }
        )

    # Merge in two stages so that no single task receives the top-k results of too many partitions.
    candidates = texts.mapInArrow(search_partition, schema).withColumn(
        "merge", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    )
    order = [F.desc("score"), "doc_id"]
    ranked = top_per_group(
        top_per_group(candidates, ["item_id", "merge"], order, k), ["item_id"], order, k
    )
    return ranked.select("item_id", F.col("place").alias("rank"), "doc_id", "score")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    bm25: Bm25Params = Bm25Params(),
    block_bytes: int = BLOCK_BYTES,
    postings_per_shard: int = POSTINGS_PER_SHARD,
) -> DataFrame:
    """Return the top `k` documents scoring above 0 per `(item_id, text)` query: `item_id`, `rank`, `doc_id`, `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are deduplicated per
    query. Results are exact for texts of any length, with ties broken by ascending `doc_id`. Null or empty text has
    no terms, so it matches nothing and is excluded from the document count. Duplicate documents are counted and
    ranked separately. Rows that share an `item_id` are merged into one query, and rows with a null ID are dropped.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = docs.sparkSession
    texts = select_texts(docs)
    paths = []
    item_id_ddl = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    hit_ddl = "doc_id long, score long"
    with limit_arrow_batch_size(spark):
        for queries in _iter_query_blocks(items, k, block_bytes):
            paths.append(make_scratch_path(spark, "rankings"))
            PARQUET.write(
                _search_block(
                    texts,
                    queries,
                    k,
                    bm25,
                    postings_per_shard,
                    f"{item_id_ddl}, {hit_ddl}",
                ),
                paths[-1],
            )
    return PARQUET.read(spark, paths, f"{item_id_ddl}, rank int, {hit_ddl}")
