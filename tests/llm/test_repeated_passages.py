import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import repeated_passages
from gridcast.llm.repeated_passages import remove_repeated_spans, find_repeated_spans
from gridcast.llm.suffix_arrays import PARALLEL_BATCH_BYTES, build_suffix_arrays
from tests.llm.corpus import (
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_passage_dedup(rows, min_length=100):
    """Return each row's ID, byte length, repeated span count and remaining bytes by checking every sliding window."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {(row[0], row[1] or "") for row in rows},
        key=lambda row: (row[0] is None, row[0] or 0),
    ):
        data = text.encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = True
            seen.add(window)
        span_count = int(np.sum(np.diff(duplicate_mask.astype(int), prepend=0) == 1))
        results[doc_id, text] = (
            doc_id,
            len(data),
            span_count,
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return sort_rows(results[row[0], row[1] or ""] for row in rows)


def collect_passage_dedup_results(documents_df, min_length=100):
    rows = find_repeated_spans(documents_df, min_length).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.remaining)) for row in rows
    )


def assert_suffixes_are_sorted(texts):
    expected, start = [], 0
    for text in texts:
        expected += [
            start + offset
            for offset in sorted(range(len(text)), key=lambda offset: text[offset:])
        ]
        start += len(text)
    lengths = np.array([len(text) for text in texts], np.int64)
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths).tolist()
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.binary(max_size=40) | st.text("ab", max_size=60).map(str.encode), max_size=6
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    assert_suffixes_are_sorted(texts)


def test_suffix_arrays_preserve_offsets_across_batches():
    rng = random.Random(0)
    texts = [
        bytes(rng.choices(b"\x00ab\xff", k=rng.randrange(80))) * rng.randrange(12)
        for _ in range(1500)
    ]
    assert sum(map(len, texts)) > 2 * PARALLEL_BATCH_BYTES
    assert_suffixes_are_sorted(texts)


def test_duplicates_boilerplate_and_periodic_texts_match_brute_force(spark):
    base = generate_text("base", 300)
    passage = generate_text("passage", 55, "es")
    line = generate_text("line", 14)
    texts = [replace_random_words(base, seed, 4) for seed in range(60)]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 9)}\n{line}\n{generate_text(seed + 0.5, 20)}"
        for seed in range(90)
    ]
    texts += [
        base,
        base,
        "a" * 700,
        "ab" * 300,
        "a" * 100,
        "a" * 99,
        "é" * 80,
        line * 5,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_passage_dedup_results(
        make_documents_df(spark, rows)
    ) == brute_force_passage_dedup(rows)


def test_short_windows_and_fragments_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FRAGMENT_BYTES", 64)
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(400))))
        for doc_id in range(300)
    ]
    assert collect_passage_dedup_results(
        make_documents_df(spark, rows), 17
    ) == brute_force_passage_dedup(rows, 17)


def test_match_requires_min_length_within_one_document(spark):
    text = generate_text(0, 100)[:300]
    rows = [
        (1, text),
        (2, f"#{text[:99]}#"),
        (3, f"%{text[:100]}%"),
        (4, text[100:160]),
        (5, text[160:220]),
    ]
    spans = {
        row.doc_id: [tuple(span) for span in row.spans]
        for row in find_repeated_spans(make_documents_df(spark, rows)).collect()
    }
    assert spans == {1: [], 2: [], 3: [(1, 101)], 4: [], 5: []}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    assert collect_passage_dedup_results(
        with_conflicting_columns(make_documents_df(spark, rows))
    ) == brute_force_passage_dedup(rows)
    assert collect_passage_dedup_results(make_documents_df(spark, [])) == []


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(0, 40)
    rows = [
        (1, f"é{passage}é"),
        (2, f"©{passage}è end"),
        (3, f" {passage}\n"),
        (4, None),
        (5, ""),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = remove_repeated_spans(documents_df)
    assert result_df.dtypes == documents_df.dtypes
    assert sort_rows(result_df.select("doc_id", "text", "n_chars").collect()) == [
        (1, f"é{passage}é", len(passage) + 2),
        (2, "©è end", 6),
        (4, None, None),
        (5, "", 0),
    ]


def test_rejects_min_length_below_limit(spark):
    with pytest.raises(ValueError, match="at least 16"):
        find_repeated_spans(make_documents_df(spark, []), 8)
