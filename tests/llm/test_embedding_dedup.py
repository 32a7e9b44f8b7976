import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ludolake.llm import queries
from ludolake.llm.embedding_dedup import (
    CrossPolytopeLsh,
    dedupe_embeddings,
    hadamard_transform,
    probe_occupied_buckets,
)
from tests.llm.samples import by_id, find_connected_components, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_clusters(vectors: np.ndarray, labels: np.ndarray) -> dict:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels), 1
    )
    return find_connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))


def make_embedding_rows(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_full_table_with_injected_near_duplicates_matches_brute_force(
    spark, data_dir, tmp_path
):
    embeddings = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    vectors = np.array(embeddings["embedding"].to_pylist(), np.float32)
    labels = embeddings["label"].to_numpy()
    noise = (
        np.random.default_rng(1)
        .normal(scale=0.2 * vectors.std(), size=vectors[:300].shape)
        .astype(np.float32)
    )
    vectors = np.vstack([vectors, vectors[:300] + noise])
    labels = np.append(labels, labels[:300])
    augmented = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": list(vectors), "label": labels}
    )
    pq.write_table(augmented, tmp_path / "embeddings.parquet")
    expected = brute_force_clusters(vectors.astype(np.float64), labels)
    assert sum(degree for degree, _ in expected.values()) > 0
    assert (
        by_id(
            queries.embedding_duplicates(spark, str(tmp_path)),
            "n_links",
            "component_id",
        )
        == expected
    )


def test_matches_pairs_just_above_threshold_and_none_just_below(table):
    anchors, noise = np.random.default_rng(5).normal(size=(2, 1000, 48))
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal = noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
    cosines = np.repeat([0.930001, 0.929999], 500)[:, None]
    neighbours = cosines * anchors + np.sqrt(
        1 - cosines**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    rows = make_embedding_rows(np.vstack([anchors, neighbours]), np.zeros(2000, int))
    degrees = by_id(dedupe_embeddings(table(EMBEDDING_SCHEMA, *rows), 0.93), "n_links")
    assert sum(degrees[vec_id][0] for vec_id in range(500)) >= 495
    assert sum(degrees[vec_id][0] for vec_id in range(500, 1000)) == 0


def test_dense_cluster_with_duplicates_is_counted_exactly_across_blocks(table):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=64) + rng.normal(scale=0.26, size=(240, 64))
    vectors = np.vstack(
        [rng.normal(size=(100, 64)), cluster, np.tile(cluster[0], (150, 1))]
    )
    labels = rng.integers(2, size=len(vectors))
    result_df = dedupe_embeddings(
        table(EMBEDDING_SCHEMA, *make_embedding_rows(vectors, labels)),
        0.93,
        "label",
        block_items=16,
    )
    assert by_id(result_df, "n_links", "component_id") == brute_force_clusters(
        vectors, labels
    )


@pytest.mark.parametrize(
    "filter_bytes, share_passed", [(2**20, 0.15), (2**11, 0.15), (8, 1.0)]
)
def test_prunes_only_probes_of_empty_buckets(spark, filter_bytes, share_passed):
    vectors = np.random.default_rng(3).normal(size=(1000, 32))
    vectors[500:] = vectors[:500] + 0.3 * vectors[500:]
    keys = np.vstack(
        [
            CrossPolytopeLsh(32, 1000, 16).buckets(vectors, table_id)
            for table_id in range(3)
        ]
    ).view(np.int64)
    ids = np.tile(np.arange(1000), 3)
    hashed_df = spark.createDataFrame(
        pa.table({"id": ids, "buckets": list(keys), "table": np.repeat(range(3), 1000)})
    )
    rows, columns = np.nonzero(np.isin(keys, keys[:, 0]))
    probes = probe_occupied_buckets(hashed_df, filter_bytes).collect()
    assert columns.any() and set(
        zip(ids[rows].tolist(), keys[rows, columns].tolist())
    ) <= set(probes)
    assert len(probes) <= share_passed * keys.size


def test_duplicate_id_resolves_to_one_vector_regardless_of_row_order(table):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [0.0, 1.0], 0),
        (3, [2.0, 0.0], 0),
        (3, [0.0, 2.0], 0),
    ]
    forward, reverse = (
        by_id(dedupe_embeddings(table(EMBEDDING_SCHEMA, *data), 0.93), "n_links")
        for data in (rows, rows[::-1])
    )
    assert forward == reverse
    assert forward in ({1: (1,), 2: (0,), 3: (1,)}, {1: (0,), 2: (1,), 3: (1,)})


def test_handles_invalid_and_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (-5, [1.0, 2.0], 1),
        (-5, [1.0, 2.0], 1),
        (2**62, [1e200, 2e200], 1),
        (31, [1e-200, 2e-200], 1),
        (32, [1.0, 2.0], 2),
        (33, [1.0, 2.0, 0.0], 1),
        (34, [-1.0, -2.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    result_df = dedupe_embeddings(
        with_conflicting_columns(table(EMBEDDING_SCHEMA, *rows)), 0.93, "label"
    )
    singletons = {
        vec_id: (0, vec_id, True) for vec_id in (*range(12), 20, 21, 32, 33, 34)
    }
    duplicates = {-5: (2, -5, True), 31: (2, -5, False), 2**62: (2, -5, False)}
    assert (
        by_id(result_df, "n_links", "component_id", "kept") == singletons | duplicates
    )


def test_empty_input_returns_no_rows(table):
    assert dedupe_embeddings(table(EMBEDDING_SCHEMA), 0.93, "label").collect() == []
