"""Near-duplicate embedding detection using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the nearest
signed axis. A table concatenates several such hashes. Each vector has one primary bucket per table and also probes
the buckets of its next-nearest axes. Most of those are empty, and Bloom filters drop such probes before the shuffle.
All candidates are verified in double precision.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm import linking
from ludolake.llm.arrays import HASH_MULTIPLIER, split_by_weight
from ludolake.llm.bloom import FILTER_BYTES, BloomFilter
from ludolake.llm.corpus import fingerprint
from ludolake.operators.shape import union_all
from ludolake.operators.skew import lookup_join
from ludolake.runtime import make_scratch_path, materialize_as_parquet

# Below this dimension, Hadamard rotations are a poor approximation of random rotations.
_MIN_PADDED_DIMENSION = 32
# A false positive costs far more than a table entry, so the tables are kept very sparse.
_BUCKETS_PER_VECTOR = 2048
_FILTER_BYTES_PER_ENTRY = 2
_CALIBRATION_PAIRS = 2000
_VALUES_PER_CHUNK = 2**18


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    dimension, n_vectors = matrix.shape
    for level in range(dimension.bit_length() - 1):
        halves = matrix.reshape(-1, 2, 2**level * n_vectors)
        matrix = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return matrix.reshape(dimension, n_vectors) / math.sqrt(dimension)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each losslessly by a power of two so that squaring cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """LSH tables for vectors of a given `dimension`, sized for groups of up to `population` vectors."""

    dimension: int
    population: int
    probes: int

    @property
    def _width(self) -> int:
        return max(_MIN_PADDED_DIMENSION, 1 << (self.dimension - 1).bit_length())

    def _polytopes(self) -> Iterator[int]:
        """Yield the number of axes for each hash in a table. The last uses just enough to reach the target bucket count."""
        buckets_needed = _BUCKETS_PER_VECTOR * self.population
        while buckets_needed > 2:
            yield min(self._width, math.ceil(buckets_needed / 2))
            buckets_needed /= 2 * self._width

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's most likely buckets in one table, starting with its primary bucket."""
        padded = np.zeros((self._width, len(vectors)), np.float32)
        padded[: self.dimension] = _l2_normalize(vectors).T
        keys = np.full((len(vectors), 1), table + 1, np.uint64)
        costs = np.zeros((len(vectors), 1), np.float32)
        rng = np.random.default_rng(table)
        for n_axes in self._polytopes():
            rotated = padded
            for signs in rng.choice(np.float32([-1, 1]), (3, self._width, 1)):
                rotated = hadamard_transform(rotated * signs)
            vertices, gaps = self._nearest_vertices(rotated[:n_axes].T)
            keys = (keys[:, :, None] * HASH_MULTIPLIER + vertices[:, None, :]).reshape(
                len(vectors), -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                len(vectors), -1
            )
            top_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, top_indices, 1)
            costs = np.take_along_axis(costs, top_indices, 1)
        return keys * HASH_MULTIPLIER

    def _nearest_vertices(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        magnitudes = np.abs(rotated, order="C")
        rows = np.arange(len(rotated))
        vertices, top_magnitudes = [], []
        for _ in range(min(self.probes // 2 + 1, magnitudes.shape[1])):
            axes = magnitudes.argmax(axis=1)
            vertices.append(2 * axes + (rotated[rows, axes] < 0))
            top_magnitudes.append(magnitudes[rows, axes])
            magnitudes[rows, axes] = -1
        return np.stack(vertices, axis=1).astype(np.uint64), top_magnitudes[0][
            :, None
        ] - np.stack(top_magnitudes, axis=1)

    def tables_for(self, cosine: float, recall: float) -> int:
        """Estimate the number of tables needed to reach `recall` at `cosine` by testing one table on random pairs."""
        base, noise = np.random.default_rng(0).normal(
            size=(2, _CALIBRATION_PAIRS, self._width)
        )
        base = _l2_normalize(base)
        orthogonal = _l2_normalize(
            noise - base * (base * noise).sum(axis=1, keepdims=True)
        )
        lsh = CrossPolytopeLsh(self._width, self.population, self.probes)
        left, right = (
            lsh.buckets(vectors, 0)
            for vectors in (base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal)
        )
        n_collisions = (
            ((left[:, :1] == right) | (right[:, :1] == left)).any(axis=1).sum()
        )
        return math.ceil(
            math.log(1 - recall)
            / math.log(1 - (n_collisions + 1) / (_CALIBRATION_PAIRS + 2))
        )


def _hash_vectors(
    batches: Iterator[pa.RecordBatch],
    population: int,
    probes: int,
    cosine: float,
    recall: float,
) -> Iterator[pa.RecordBatch]:
    table_counts: dict[int, int] = {}
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(lengths).tolist():
            lsh = CrossPolytopeLsh(dimension, population, probes)
            sub_batch = batch.filter(lengths == dimension)
            if dimension not in table_counts:
                table_counts[dimension] = lsh.tables_for(cosine, recall)
            for rows in split_by_weight(
                np.full(len(sub_batch), dimension), _VALUES_PER_CHUNK
            ):
                ids = sub_batch["id"][rows]
                vectors = _to_scaled_matrix(sub_batch["vector"][rows])
                scopes = sub_batch["scope"][rows]
                for table in range(table_counts[dimension]):
                    keys = (
                        lsh.buckets(vectors, table).view(np.int64)
                        ^ scopes.to_numpy()[:, None]
                    )
                    buckets = pa.ListArray.from_arrays(
                        np.arange(0, keys.size + 1, keys.shape[1]), keys.ravel()
                    )
                    yield pa.record_batch(
                        {
                            "id": ids,
                            "buckets": buckets,
                            "table": np.full(len(ids), table),
                        }
                    )


def _filter_probes(
    batches: Iterator[pa.RecordBatch], occupied: BloomFilter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["buckets"].flatten()
        probes = pa.record_batch(
            {
                "id": batch["id"].take(batch["buckets"].value_parent_indices()),
                "bucket": buckets,
            }
        )
        yield probes.filter(occupied.may_hold(buckets.to_numpy()))


def probe_occupied_buckets(hashed: DataFrame, filter_bytes: int) -> DataFrame:
    """Explode `(id, buckets, table)` into `(id, bucket)` probes, keeping those that may hit a primary bucket.

    Tables are assigned round-robin to as many Bloom filters as needed, at most one per table, applied sequentially.
    """
    n_entries, n_tables = hashed.agg(F.count("*"), F.count_distinct("table")).first()
    n_filters = max(
        1, min(n_tables, math.ceil(n_entries * _FILTER_BYTES_PER_ENTRY / filter_bytes))
    )
    probe_dfs = []
    for filter_index in range(n_filters):
        subset = hashed.filter(F.col("table") % n_filters == filter_index)
        filter_fn = partial(
            _filter_probes,
            occupied=BloomFilter.of(subset.select(F.col("buckets")[0]), filter_bytes),
        )
        probe_dfs.append(
            materialize_as_parquet(
                subset.mapInArrow(filter_fn, "id long, bucket long"), "vector-visits"
            )
        )
    return union_all(*probe_dfs)


def _meets_cosine_threshold(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, cosine: float
) -> np.ndarray:
    scopes = tile["scope"].to_numpy()
    is_match = np.zeros((len(left), len(right)), bool)
    for scope in np.intersect1d(scopes[left], scopes[right]):
        rows = scopes[left] == scope
        columns = scopes[right] == scope
        left_vectors = _to_scaled_matrix(tile["vector"].take(left[rows]))
        right_vectors = _to_scaled_matrix(tile["vector"].take(right[columns]))
        norm_products = np.sqrt(
            np.outer(
                (left_vectors * left_vectors).sum(axis=1),
                (right_vectors * right_vectors).sum(axis=1),
            )
        )
        is_match[np.ix_(rows, columns)] = (
            left_vectors @ right_vectors.T / norm_products >= cosine
        )
    return is_match


def dedupe_embeddings(
    embeddings: DataFrame,
    min_cosine: float,
    within: str | None = None,
    recall: float = 0.999,
    probes: int = 8,
    block_items: int = linking.BLOCK_ITEMS,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Link `embedding`s with cosine similarity of at least `min_cosine`, and keep one per connected component.

    Returns per `vec_id`: `n_links` (number of direct neighbours), `component_id` (minimum id in the component) and
    `kept`. Pairs below the threshold are never linked. A pair exactly at the threshold is found with probability
    `recall`, which increases with similarity. If `within` is set, only rows with the same value in that column are
    compared. Each Bloom filter uses at most `filter_bytes`; saturation increases shuffle volume but does not change
    the result.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or has a null in
    `within`. Vectors of different lengths are not compared. Identical vectors with different ids are all linked.
    Rows that share an id are deduplicated by picking one of their vectors deterministically.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1).")
    vector = F.col("embedding")
    group = F.col(within) if within else F.lit(0)
    is_valid = (
        group.isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    items = embeddings.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, fingerprint(group, vector)).alias("fingerprint"),
        F.xxhash64(group, F.size(vector)).alias("scope"),
        vector.alias("vector"),
    )
    members = linking.group_exact_duplicates(items)
    representatives = linking.select_representatives(members)
    distinct_items = items.join(representatives, ["id", "fingerprint"]).drop(
        "fingerprint"
    )

    max_group_size = items.groupBy("scope").count().agg(F.max("count")).first()[0]
    hash_fn = partial(
        _hash_vectors,
        population=max_group_size,
        probes=probes,
        cosine=min_cosine,
        recall=recall,
    )
    schema = "id long, buckets array<long>, table long"
    path = make_scratch_path(items.sparkSession, "vector-buckets")
    distinct_items.mapInArrow(hash_fn, schema).write.partitionBy("table").parquet(path)
    hashed = items.sparkSession.read.schema(schema).parquet(path)
    primary_buckets = hashed.groupBy(F.col("buckets")[0].alias("bucket")).agg(
        F.min("id").alias("resident")
    )
    probe_hits = lookup_join(
        probe_occupied_buckets(hashed, filter_bytes), primary_buckets, "bucket", "inner"
    )
    candidates = probe_hits.filter("id != resident").select(
        F.explode(F.array("id", "resident")).alias("id"), "bucket"
    )

    tile_plan = linking.plan_tiles(
        candidates.distinct(), block_items=block_items
    ).select("id", "block", "partners")
    verified = linking.verify_tiles(
        tile_plan.join(distinct_items, "id"),
        partial(_meets_cosine_threshold, cosine=min_cosine),
    )
    clusters = linking.assign_clusters(members, verified)
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "component AS component_id", "id = component AS kept"
    )
