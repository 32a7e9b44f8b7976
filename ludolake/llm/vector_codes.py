"""Compress vectors by product quantization (Jégou, Douze and Schmid, 2011), using exact integer arithmetic.

Vectors are split into subvectors (`parts`), and Lloyd's algorithm trains one codebook per subspace. Subvectors are
deduplicated, weighted by count and stored in lexicographic order. Each task loads them into a trie, so distances to
all centroids are computed once per shared prefix. Each iteration collects only the per-centroid sums, so it costs one
scan and no large shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import to_binary_array, flatten_bytes, run_starts
from ludolake.runtime import shuffle_cleanup, materialize_as_parquet

MAX_CODEBOOK_ENTRIES = 256

_NODES_PER_STEP = 2048


class PartTrie:
    """A trie over lexicographically sorted rows. Each level stores its nodes' last components and parent indices."""

    def __init__(self, rows: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.leaf_of_row = np.zeros(len(rows), np.int64)
        is_new_prefix = np.zeros(len(rows), bool)
        for components in rows.T:
            is_new_prefix |= run_starts(components)
            self.levels.append(
                (components[is_new_prefix], self.leaf_of_row[is_new_prefix])
            )
            self.leaf_of_row = np.cumsum(is_new_prefix) - 1

    def _leaf_distances(self, codebook: np.ndarray) -> Iterator[np.ndarray]:
        """Yield squared leaf-to-centroid distances, traversing depth-first in batches of adjacent nodes.

        Each node adds one component's squared difference to its parent's partial distances.
        """
        stack = [(0, 0, np.zeros((1, len(codebook)), np.int64))]
        while stack:
            depth, first_node, distances = stack.pop()
            if depth == len(self.levels):
                yield distances
                continue
            components, parents = self.levels[depth]
            start, end = np.searchsorted(
                parents, [first_node, first_node + len(distances)]
            )
            child_distances = (
                distances[parents[start:end] - first_node]
                + (components[start:end, None] - codebook[:, depth]) ** 2
            )
            offsets = reversed(range(0, end - start, _NODES_PER_STEP))
            stack.extend(
                (
                    depth + 1,
                    start + offset,
                    child_distances[offset : offset + _NODES_PER_STEP],
                )
                for offset in offsets
            )

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid index and squared distance, breaking ties by lowest index."""
        indices, errors = zip(
            *(
                (distances.argmin(1), distances.min(1))
                for distances in self._leaf_distances(codebook)
            )
        )
        return (
            np.concatenate(indices)[self.leaf_of_row],
            np.concatenate(errors)[self.leaf_of_row],
        )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite)


@dataclass(frozen=True)
class QuantizationGrid:
    """Maps a vector to `parts` subvectors of `width` integers, each computed as `floor(component * scale)`."""

    parts: int
    width: int
    scale: int

    @property
    def limit(self) -> int:
        """The largest component magnitude for which squared distances between subvectors cannot overflow int64."""
        return math.isqrt((2**63 - 1) // self.width) // 2

    def _scaled(self, component: Column) -> Column:
        return component.cast("double") * self.scale

    def integers(self, vector: Column) -> Column:
        """Quantize a vector to integers, clipped to `limit` and zero-padded."""

        def quantize(component: Column) -> Column:
            return F.floor(
                F.greatest(
                    F.least(self._scaled(component), F.lit(self.limit)),
                    F.lit(-self.limit),
                )
            )

        pad_length = self.parts * self.width - F.size(vector)
        padded = F.concat(
            F.transform(vector, quantize),
            F.array_repeat(F.lit(0).cast("long"), pad_length),
        )
        return F.when(pad_length >= 0, padded).otherwise(
            F.raise_error("A vector is longer than the codebooks.")
        )

    def is_clipped(self, vector: Column) -> Column:
        """Return whether any scaled component exceeds `limit` in magnitude."""
        return F.exists(
            vector, lambda component: F.abs(self._scaled(component)) > self.limit
        )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Product quantization codebooks. `entries` holds integer centroids indexed by subspace, centroid and component."""

    grid: QuantizationGrid
    entries: np.ndarray

    def refined(self, subvectors: DataFrame) -> "Codebooks":
        """Run one Lloyd iteration over `(part, components, weight)` rows and return the updated codebooks.

        Each centroid becomes the floored weighted mean of its subvectors. Centroids of empty clusters are unchanged.
        """
        shape = (*self.entries.shape[:2], 1 + self.grid.width)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape, np.int64)
            for batch in batches:
                parts = batch["part"].to_numpy()
                weights = batch["weight"].to_numpy()
                for part in np.unique(parts):
                    rows = _to_matrix(batch["components"])[parts == part]
                    assignments, _ = PartTrie(rows).nearest(self.entries[part])
                    np.add.at(
                        sums[part],
                        assignments,
                        weights[parts == part, None] * np.insert(rows, 0, 1, axis=1),
                    )
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "total": sums[sums != 0]}
            )

        cell_totals = (
            subvectors.mapInArrow(compute_partial_sums, "cell long, total long")
            .groupBy("cell")
            .sum("total")
            .toArrow()
        )
        totals = np.zeros(shape, np.int64)
        totals.put(cell_totals[0].to_numpy(), cell_totals[1].to_numpy())
        counts, sums = totals[..., :1], totals[..., 1:]
        return Codebooks(
            self.grid, np.where(counts > 0, sums // np.maximum(counts, 1), self.entries)
        )

    def encode(self, vectors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode each valid vector without a shuffle.

        Returns `vec_id`, the `keep` columns, `code` (one byte per subvector), `error` (squared distance in grid units;
        null on int64 overflow) and `is_clipped`.
        """

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes, errors = (
                    np.empty((len(batch), self.grid.parts), dtype)
                    for dtype in (np.uint8, np.int64)
                )
                for part, rows in enumerate(
                    np.hsplit(_to_matrix(batch["integers"]), self.grid.parts)
                ):
                    order = np.lexsort(rows.T[::-1])
                    codes[order, part], errors[order, part] = PartTrie(
                        rows[order]
                    ).nearest(self.entries[part])
                packed_codes = to_binary_array(
                    codes.ravel(), np.arange(len(batch) + 1) * self.grid.parts
                )
                yield batch.drop_columns("integers").append_column(
                    "code", packed_codes
                ).append_column("errors", _to_list_array(errors))

        vector = F.col("embedding")
        quantized = _filter_valid_vectors(vectors).select(
            F.struct("vec_id", *keep).alias("row"),
            self.grid.is_clipped(vector).alias("is_clipped"),
            self.grid.integers(vector).alias("integers"),
        )
        encoded = quantized.mapInArrow(
            encode_partition,
            f"{quantized.drop('integers').schema.toDDL()}, code binary, errors array<long>",
        )
        total_error = F.aggregate(
            "errors", F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x)
        )
        return encoded.select("row.*", "code", total_error.alias("error"), "is_clipped")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return `vec_id` and the padded `embedding` reconstructed from each `code`, using grid cell midpoints."""

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = flatten_bytes(batch["code"])[0].reshape(len(batch), -1)
                quantized = self.entries[np.arange(self.grid.parts), codes].reshape(
                    len(batch), -1
                )
                yield pa.record_batch(
                    [
                        batch["vec_id"],
                        _to_list_array((quantized + 0.5) / self.grid.scale),
                    ],
                    ["id", "vector"],
                )

        valid_codes = encoded.select(F.col("vec_id").cast("long"), "code").dropna()
        return valid_codes.mapInArrow(
            decode_partition, "id long, vector array<double>"
        ).toDF("vec_id", "embedding")


def _distinct_parts(quantized: DataFrame, grid: QuantizationGrid) -> DataFrame:
    slices = F.array(
        *(
            F.slice("integers", part * grid.width + 1, grid.width)
            for part in range(grid.parts)
        )
    )
    with shuffle_cleanup(quantized.sparkSession):
        subvectors = quantized.select(F.posexplode(slices).alias("part", "components"))
        weighted = subvectors.groupBy(subvectors.columns).agg(
            F.count("*").alias("weight")
        )
        return materialize_as_parquet(
            weighted.sortWithinPartitions(subvectors.columns), "distinct-parts"
        )


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train codebooks on all `(vec_id, embedding)` rows, initializing centroids from those with the smallest ids.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors, including empty ones,
    are zero-padded to the maximum length, rounded up to a multiple of `parts`. Components beyond
    `QuantizationGrid.limit` (by default an unscaled magnitude of about 131,000 in 64 dimensions) are clipped, and
    flagged by `encode`. Duplicate rows each count, and initialization breaks ties on id by component order. With
    fewer rows than `entries`, the codebooks are smaller.
    """
    if not 1 <= entries <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"A code has one byte per part, so a codebook has 1 to {MAX_CODEBOOK_ENTRIES} entries."
        )
    valid_vectors = _filter_valid_vectors(vectors)
    max_dim = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    grid = QuantizationGrid(parts, math.ceil(max_dim / parts), scale)
    quantized = valid_vectors.select(
        "vec_id", grid.integers(F.col("embedding")).alias("integers")
    )
    seeds = [row.integers for row in quantized.orderBy(quantized.columns).take(entries)]
    codebooks = Codebooks(
        grid,
        np.array(seeds, np.int64).reshape(len(seeds), parts, grid.width).swapaxes(0, 1),
    )
    subvectors = _distinct_parts(quantized, grid)
    for _ in range(rounds):
        codebooks = codebooks.refined(subvectors)
    return codebooks
