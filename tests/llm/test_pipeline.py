from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridcast.llm import queries
from gridcast.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    SYLLABLES,
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def run(spark, documents_df, folder):
    documents_df.write.parquet(f"{folder}/documents.parquet")
    token_chunks_df = corpus_pipeline.run(spark, str(folder), f"{folder}/work")
    return token_chunks_df, [
        spark.read.parquet(f"{folder}/work/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    passage = generate_text("passage", 60)
    clean_rows = [
        (doc_id, generate_text(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 9, 100)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1].replace(" ", "\n")),
        (201, replace_random_words(clean_rows[3][1], 0, 2)),
        (202, f"{generate_text('first', 100)} [{passage}]"),
        (203, f"({passage}) {generate_text('second', 100)}"),
    ]
    edge_case_rows = [row for row in make_edge_case_rows() if row[0] != -(2**63)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, *duplicate_rows, *edge_case_rows])
    )
    token_chunks_df, stage_dfs = run(spark, documents_df, tmp_path)

    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs)
    id_counts = [
        Counter(row.doc_id for row in df.collect()) for df in (documents_df, *stage_dfs)
    ]
    dropped_ids = [set(before - after) for before, after in pairwise(id_counts)]
    assert dropped_ids == [{2, 3, 4, None, 2**63 - 1}, {6, 7, 200}, {201}, set()]

    final_df = stage_dfs[-1].select("doc_id", "text")
    assert final_df.exceptAll(documents_df.select("doc_id", "text")).collect() == [
        (203, f"() {generate_text('second', 100)}")
    ]
    encoder = Tokenizer.from_file(tokenizer_path(queries.TRAINING_TOKENIZER))
    expected = [
        token_id
        for row in final_df.collect()
        for token_id in (*encoder.encode(row.text, add_special_tokens=False).ids, 2)
    ]
    assert sorted(
        np.frombuffer(b"".join(row.ids for row in token_chunks_df.collect()), "<u4")
    ) == sorted(expected)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").count()
        == token_chunks_df.count()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows(spark, name, stage):
    rows = stage(
        spark,
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
        "unused",
    ).collect()
    assert {1, 5, 6, 8, None} <= {row.doc_id for row in rows}


def test_empty_input_produces_empty_output(spark, tmp_path):
    token_chunks_df, stage_dfs = run(spark, make_documents_df(spark, []), tmp_path)
    assert [df.count() for df in (*stage_dfs, token_chunks_df)] == [0] * 5
