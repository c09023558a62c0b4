import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from gridcast.llm import queries, queries_sql
from gridcast.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    sha256,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    with_conflicting_columns,
)

ROWS = [
    *make_edge_case_rows(),
    *((100 + i, "a hot  text" if i % 7 == 3 else "a hot text") for i in range(200)),
    (20, "ab c"),
    (21, "a\tbc"),
    (22, "abd"),
    (23, "ABC"),
    (24, "ab c"),
    (25, "😀 x"),
    (26, "😀x  "),
    (None, "abc\n"),
]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return sort_rows(
        (row[2], min(group)[2], len(group), row == min(group))
        for group in groups.values()
        for row in group
    )


def colliding(content):
    return (length(content) % 3).cast("string").cast("binary")


@pytest.mark.parametrize("salts, digest", [(64, sha256), (1, sha256), (2, colliding)])
def test_duplicate_groups_are_unaffected_by_salting_or_hash_collisions(
    spark, salts, digest
):
    groups_df = find_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, ROWS, 5)), salts, digest
    )
    assert sort_rows(
        groups_df.select("doc_id", "keep_id", "group_size", "kept").collect()
    ) == brute_force_exact_dedup(ROWS)


def test_keeps_one_row_per_duplicate_group(spark):
    documents_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    expected_ids = [
        1,
        4,
        5,
        6,
        8,
        8,
        None,
        -(2**63),
        2**63 - 1,
        103,
        20,
        22,
        23,
        24,
        26,
    ]
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        [doc_id] for doc_id in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicate_groups(make_documents_df(spark, [])).count()
        == drop_exact_duplicates(make_documents_df(spark, [])).count()
        == 0
    )


def test_query_matches_reference_sql(spark, medium_dir, tmp_path):
    make_documents_df(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (medium_dir, str(tmp_path)):
        assert_same_rows(
            queries.exact_duplicates(spark, data_dir),
            run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, data_dir),
        )
