"""Test product quantization against a pure-Python implementation of Lloyd's algorithm."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException

from ludolake.llm import queries
from ludolake.llm.vector_codes import PartTrie, fit_codebooks
from tests.expected import assert_same_rows
from tests.llm.samples import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def nearest(subvector: list[int], codebook: list[list[int]]) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def brute_force_vector_codes(rows: list[tuple]) -> list[dict]:
    valid_rows = [
        (vec_id, [math.floor(4096 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    width = math.ceil(max(len(vector) for _, vector, _ in valid_rows) / 8)
    valid_rows = sorted(
        ((key, vector + [0] * 8 * width, label) for key, vector, label in valid_rows),
        key=lambda row: row[:2],
    )
    codebook_values, assignments = [], []
    for start in range(0, 8 * width, width):
        subvectors = [vector[start : start + width] for _, vector, _ in valid_rows]
        codebook = subvectors[:16]
        for _ in range(6):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[nearest(subvector, codebook)[1]].append(subvector)
            codebook = [
                [sum(values) // len(cluster) for values in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebook_values += [
            str(component) for centroid in codebook for component in centroid
        ]
        assignments.append([nearest(subvector, codebook) for subvector in subvectors])
    errors = [
        sum(error for error, _ in row_assignments)
        for row_assignments in zip(*assignments)
    ]
    label_errors = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        label_errors[label] += error
    return [
        {
            "vec_id": vec_id,
            "code": bytes(index for _, index in row_assignments).hex(),
            "error": error,
            "label_error": label_errors[label],
            "codebooks_sha256": hashlib.sha256(
                ",".join(codebook_values).encode()
            ).hexdigest(),
            "is_clipped": False,
        }
        for (vec_id, _, label), row_assignments, error in zip(
            valid_rows, zip(*assignments), errors
        )
    ]


def run_vector_codes_query(vectors, folder):
    vectors.write.parquet(f"{folder}/embeddings.parquet")
    return queries.vector_codes(vectors.sparkSession, str(folder))


@given(
    arrays(
        np.int64, st.tuples(st.integers(1, 40), st.just(3)), elements=st.integers(-2, 2)
    ),
    arrays(np.int64, (4, 3), elements=st.integers(-2, 2)),
)
def test_trie_finds_nearest_centroid_and_breaks_ties_by_index(rows, codebook):
    rows = rows[np.lexsort(rows.T[::-1])]
    indices, errors = PartTrie(rows).nearest(codebook)
    assert list(zip(errors, indices)) == [
        nearest(row, codebook.tolist()) for row in rows.tolist()
    ]


def test_trie_has_one_node_per_prefix_and_preserves_row_order():
    rows = np.unique(np.random.default_rng(1).integers(0, 6, (30_000, 6)), axis=0)
    trie, codebook = PartTrie(rows), rows[::1500]
    assert [len(nodes) for nodes, _ in trie.levels] == [
        len(np.unique(rows[:, :n], axis=0)) for n in range(1, 7)
    ]
    distances = ((rows[:, None] - codebook) ** 2).sum(2)
    assert np.array_equal(
        trie.nearest(codebook), [distances.argmin(1), distances.min(1)]
    )


def test_full_table_matches_brute_force(spark, corpus):
    rows = pq.read_table(
        f"{corpus}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    ).to_pylist()
    assert_same_rows(
        queries.vector_codes(spark, corpus),
        brute_force_vector_codes([tuple(row.values()) for row in rows]),
    )


def test_handles_edge_case_vectors_ties_and_skewed_duplicates(
    table, tmp_path, like_a_cluster
):
    rng = random.Random(1)
    rows = [
        (n, [rng.choice([-1, -(2**-20), 0, 0.5]) for _ in range(19)], n % 3 or None)
        for n in range(60)
    ]
    rows += [(n, [0.25] * 19, 1) for n in range(-5, 25)] + [
        (7, [0.25] * 19, 1),
        (-9, [], 2),
        (70, [1.0, 9000.0], 5),
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf] * 99, [-math.inf]]
    rows += [(-20, vector, 1) for vector in invalid_vectors] + [(None, [1.0], 1)]
    vectors = with_conflicting_columns(table(VECTOR_SCHEMA, *rows)).repartition(5)
    assert_same_rows(
        run_vector_codes_query(vectors, tmp_path), brute_force_vector_codes(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_no_rows_without_valid_vectors(table, tmp_path, rows):
    assert run_vector_codes_query(table(VECTOR_SCHEMA, *rows), tmp_path).collect() == []


def test_small_input_becomes_codebook_and_round_trips_within_grid_precision(table):
    vectors = table(
        VECTOR_SCHEMA, (1, [0.3, -0.7, 0.1, 0.9], 1), (2, [-0.2, 0.4, 0.6, 0.8], 1)
    )
    codebooks = fit_codebooks(vectors, parts=2)
    encoded = codebooks.encode(vectors)
    assert sorted(map(tuple, encoded.collect())) == [
        (1, b"\0\0", 0, False),
        (2, b"\1\1", 0, False),
    ]
    decoded, original = (
        [row.embedding for row in sorted(df.collect())]
        for df in (codebooks.decode(encoded), vectors)
    )
    assert np.allclose(decoded, original, rtol=0, atol=0.5 / 4096)
    with pytest.raises(PySparkException, match="longer than the codebooks"):
        codebooks.encode(table(VECTOR_SCHEMA, (3, [0.0] * 5, 1))).collect()


def test_clips_and_flags_out_of_range_components(table):
    vectors = table(
        VECTOR_SCHEMA, (1, [-3e38, -3e38], 1), (2, [3e38, 3e38], 1), (3, [0.0, 0.0], 1)
    )
    codebooks = fit_codebooks(vectors, parts=2, entries=1, rounds=0)
    actual = sorted(map(tuple, codebooks.encode(vectors).drop("code").collect()))
    assert actual == [
        (1, 0, True),
        (2, None, True),
        (3, 2 * codebooks.grid.limit**2, False),
    ]
