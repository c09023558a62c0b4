import random
import zlib
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridcast.llm import queries
from gridcast.llm.cutting_stock import solve_lp_relaxation, build_integer_plan
from gridcast.llm.packing import Layout, pack, assign_placements, assemble_sequences
from gridcast.llm.tokens import TokenizerFile, tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile(tokenizer_path(queries.TRAINING_TOKENIZER))


def solve_bin_packing_lp(sizes, demand, capacity):
    """Return the optimum of the LP relaxation by enumerating every basis of feasible patterns."""
    patterns = [
        p
        for p in product(*(range(capacity // size + 1) for size in sizes))
        if 0 < sizes @ p <= capacity
    ]
    bases = np.array(list(combinations(patterns, len(sizes))), float).transpose(0, 2, 1)
    bin_counts = np.linalg.solve(
        bases[np.abs(np.linalg.det(bases)) > 0.5], demand.astype(float)
    )
    return bin_counts[(bin_counts > -1e-9).all(axis=1)].sum(axis=1).min()


def validate_and_measure_padding(segments, seq_length):
    """Assert that sequence IDs and segments are contiguous and fit ``seq_length``, then return the padding ratio."""
    token_counts = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == token_counts[segment.sequence_id] and segment.length > 0
        )
        token_counts[segment.sequence_id] += segment.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= seq_length
    )
    return 1 - sum(token_counts.values()) / (seq_length * len(token_counts))


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(4, 20), st.integers(1, 500), min_size=1, max_size=3))
def test_column_generation_matches_brute_force_optimum(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    patterns, bin_counts = solve_lp_relaxation(sizes, demand, 20, gap=1e-9)
    assert bin_counts @ patterns == pytest.approx(demand)
    assert bin_counts.sum() == pytest.approx(solve_bin_packing_lp(sizes, demand, 20))


@settings(max_examples=40, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 64), st.integers(1, 9) | st.integers(1, 10**10), min_size=1
    )
)
def test_integer_plan_packs_each_item_exactly_once(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    patterns, bin_counts = map(np.array, zip(*build_integer_plan(sizes, demand, 64)))
    assert (
        np.array_equal(bin_counts @ patterns, demand) and (patterns @ sizes <= 64).all()
    )
    assert bin_counts.sum() <= solve_lp_relaxation(sizes, demand, 64)[
        1
    ].sum() + 2 * len(sizes)


@pytest.mark.parametrize(
    "draw",
    [lambda rng: rng.randint(1, 700), lambda rng: 130, lambda rng: rng.randint(1, 5)],
)
def test_places_all_tokens_with_low_padding_across_length_distributions(spark, draw):
    rng = random.Random(0)
    lengths = {row_id: draw(rng) for row_id in range(6000)}
    segments = assign_placements(
        spark.createDataFrame(lengths.items(), "row long, n_tokens long"),
        Layout(256, 2),
    ).collect()
    placed_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == placed_lengths[segment.row]
        placed_lengths[segment.row] += segment.length
    assert placed_lengths == lengths
    assert validate_and_measure_padding(segments, 256) < 0.025


def test_packs_sample_documents_efficiently_and_preserves_token_ids(
    spark, medium_dir, tokenizer
):
    encoder = Tokenizer.from_file(tokenizer.path)
    documents = queries.read_table(spark, medium_dir, "documents").collect()
    encodings = encoder.encode_batch(
        [row.text for row in documents], add_special_tokens=False
    )
    token_ids = {
        row.doc_id: np.array([*encoding.ids, 2], "<u4")
        for row, encoding in zip(documents, encodings)
    }
    segments = queries.packed_sequences(spark, medium_dir).collect()
    for segment in segments:
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    assert validate_and_measure_padding(segments, 4096) < 0.015
    assert sum(segment.start % 4096 > 0 for segment in segments) < 0.03 * len(documents)


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer):
    encoder = Tokenizer.from_file(tokenizer.path)
    rows = make_edge_case_rows()
    expected = [
        token_id
        for row in rows
        for token_id in (
            *encoder.encode(row[1] or "", add_special_tokens=False).ids,
            70_000,
        )
    ]
    segments_df = pack(
        with_conflicting_columns(make_documents_df(spark, rows)),
        tokenizer,
        70_000,
        Layout(512),
    )
    sequences = assemble_sequences(segments_df).collect()
    assert sorted(
        np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    ) == sorted(expected)
    assert all(4 * sum(row.lengths) == len(row.ids) for row in sequences)
    assert validate_and_measure_padding(segments_df.collect(), 512) < 0.02


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack(make_documents_df(spark, []), tokenizer, 2).collect() == []


def test_layout_rejects_length_not_divisible_by_grid():
    with pytest.raises(ValueError, match="divide"):
        Layout(100, 8)
