import numpy as np
import pytest

from gridcast.llm import embedding_dedup
from gridcast.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import (
    find_connected_components,
    sort_rows,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors():
    """Generate labelled singletons, near-threshold pairs, loose and tight clusters, a chain and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((500, 32))
    angles = np.arange(15)[:, None] * 0.15
    vectors = np.concatenate(
        [
            base_vectors,
            base_vectors[:150] + 0.2 * rng.standard_normal((150, 32)),
            base_vectors[200] + 0.12 * rng.standard_normal((500, 32)),
            base_vectors[206]
            + rng.uniform(0.01, 0.2, (300, 1)) * rng.standard_normal((300, 32)),
            np.cos(angles) * base_vectors[202] + np.sin(angles) * base_vectors[204],
            base_vectors[[0, 0, 200, 200, 200, 206, 206, 300]],
            3 * base_vectors[300:310],
        ]
    ).astype(np.float32)
    return vectors, rng.choice(2, len(vectors), p=[0.8, 0.2])


@pytest.mark.parametrize("stretch, tile_side", [(2048, 512), (100, 40)])
def test_degrees_and_components_match_brute_force(
    spark, monkeypatch, stretch, tile_side
):
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_STRETCH", stretch)
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_TILE_SIDE", tile_side)
    vectors, labels = make_clustered_vectors()
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = find_connected_components(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )

    df = spark.createDataFrame(
        zip(range(len(normalized)), vectors.tolist(), labels.tolist()), EMBEDDING_SCHEMA
    )
    expected = [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]
    assert sort_rows(find_near_duplicate_vectors(df).collect()) == sort_rows(expected)


def test_tight_cluster_skips_tile_comparisons(spark, monkeypatch):
    def fail_if_called(tile, settings):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(embedding_dedup, "_tile_links", fail_if_called)
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal(32) + 0.01 * rng.standard_normal((2000, 32))
    ) * rng.uniform(0.1, 10, (2000, 1))
    df = spark.createDataFrame(
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )
    assert sort_rows(find_near_duplicate_vectors(df).collect()) == sort_rows(
        (i, 1999, 0, i == 0) for i in range(2000)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.9, 0.98])
def test_sketch_filter_keeps_pairs_at_threshold(threshold):
    distances = np.random.default_rng(2).binomial(
        embedding_dedup.SKETCH_BITS, np.arccos(threshold) / np.pi, 50_000
    )
    assert (
        distances.max()
        <= embedding_dedup.max_hamming_distance(threshold)
        < distances.max() + 12
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *((10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, -0.0], 1),
        (None, [1e-40, 0.0], 1),
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0, 0.0], 1),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, *range(10, 22))]
    assert sort_rows(result_df.collect()) == sort_rows(
        [*singletons, *[(1, 3, 1, True)] * 2, (2, 3, 1, False), (None, 3, 1, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], EMBEDDING_SCHEMA)).count()
        == 0
    )
