import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import near_dedup
from gridcast.llm.components import connected_components
from gridcast.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from gridcast.llm.prob_minhash import (
    shingle_bags,
    signatures,
    similarity,
    similarity_upper_bounds,
)
from tests.llm.corpus import (
    replace_random_words,
    make_documents_df,
    find_connected_components,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a", "B", "b", "c" * 9, "c" * 8]), min_size=1, max_size=30
).map(" ".join)


def bag(text, shingle_size=5):
    words = text.encode().lower().split()
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )


def probability_jaccard(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pairs.items())
        for (a, b), n in weight_pairs.items()
        if a and b
    )


def brute_force_near_dedup(texts):
    bags = [bag(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if probability_jaccard(bags[a], bags[b]) > 0.8 - 1e-9
    ]
    return find_connected_components(range(len(texts)), edges)


@settings(max_examples=200, deadline=None)
@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS)
def test_similarity_matches_probability_jaccard_and_respects_upper_bound(
    left_text, right_text
):
    left, right = (
        shingle_bags(pa.array([text]), 2) for text in (left_text, right_text)
    )
    expected = probability_jaccard(bag(left_text, 2), bag(right_text, 2))
    assert similarity(left.bag(0), right.bag(0)) == pytest.approx(expected)
    assert similarity_upper_bounds(left, right)[0, 0] >= expected - 1e-12


def test_shingles_do_not_cross_document_boundaries():
    texts = ["", "one", " ", "a b c d", "", "a b c d e f", ""]
    batch_bags = shingle_bags(pa.array(texts), 5)
    for i, text in enumerate(texts):
        assert np.array_equal(
            batch_bags.bag(i)[0], shingle_bags(pa.array([text]), 5).shingles
        )


def test_signatures_estimate_weighted_similarity():
    texts = [
        "a " * 20 + "b c d",
        "a b c d " + "d " * 9,
        generate_text(0, 400),
        replace_random_words(generate_text(0, 400), 1, 60),
    ]
    minhashes = signatures(shingle_bags(pa.array(texts), 1), 4000)
    for a, b in [(0, 1), (2, 3)]:
        expected = probability_jaccard(bag(texts[a], 1), bag(texts[b], 1))
        assert np.mean(minhashes[a] == minhashes[b]) == pytest.approx(
            expected, abs=0.03
        )
    assert np.array_equal(
        minhashes[3], signatures(shingle_bags(pa.array(texts[3:]), 1), 4000)[0]
    )


@pytest.mark.parametrize("tile_bytes", [near_dedup.TILE_BYTES, 6000])
def test_clusters_match_brute_force(spark, monkeypatch, tile_bytes):
    monkeypatch.setattr(near_dedup, "TILE_BYTES", tile_bytes)
    base_text = generate_text("base", 200)
    chain = [generate_text("chain", 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 3))
    variants = [replace_random_words(base_text, seed, 5) for seed in range(40)]
    texts = [
        *chain,
        *variants,
        *(replace_random_words(text, 99, 3) for text in variants),
    ]
    texts += [replace_random_words(base_text, seed, 1) for seed in range(40)]
    texts += [
        base_text.upper(),
        chain[3],
        "few words",
        "few  words",
        "few words more",
        *(generate_text(n, 50) for n in range(20)),
    ]
    random.Random(0).shuffle(texts)
    rows = find_near_duplicate_clusters(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    expected = brute_force_near_dedup(texts)
    cluster_sizes = Counter(expected.values())
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert all(
        row.class_size == cluster_sizes[row.class_id]
        and row.kept == (row.doc_id == row.class_id)
        for row in rows
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = make_edge_case_rows()[4][1]
    documents_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*make_edge_case_rows(), (9, replace_random_words(long_text, 0, 200))],
        )
    )
    clusters_df = (
        find_near_duplicate_clusters(documents_df)
        .filter("class_size > 1")
        .select("doc_id", "class_id", "class_size")
    )
    assert sort_rows(clusters_df.collect()) == sort_rows(
        [
            (2, 2, 4),
            (3, 2, 4),
            (4, 2, 4),
            (None, 2, 4),
            (5, 5, 2),
            (9, 5, 2),
            (6, 6, 3),
            (6, 6, 3),
            (7, 6, 3),
        ]
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    expected_ids = [1, 2, 5, 6, 8, 8, None, -(2**63), 2**63 - 1]
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        [doc_id] for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_clusters(make_documents_df(spark, [])).count() == 0


def test_connected_components_on_long_paths_and_star_graphs(spark):
    path = random.Random(0).sample(range(1000), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000 + n, 2001 + n) for n in range(200)),
        *((3999, 3000 + n) for n in range(200)),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame([*edges, *edges[:9], (7777, 7777)], "x long, y long")
    )
    assert sort_rows(components_df.collect()) == sort_rows(
        item for item in expected.items() if item[0] != item[1]
    )
