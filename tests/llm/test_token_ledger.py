import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from gridcast.llm import queries
from gridcast.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    deletion_delta,
    revision_delta,
)
from gridcast.llm.tokens import TokenizerFile, tokenizer_path, with_tokens
from gridcast.storage.table import Table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizers():
    return [TokenizerFile(tokenizer_path(name)) for name in queries.COUNTED_TOKENIZERS]


def compute_expected_token_counts(rows, *tokenizers):
    totals = defaultdict(lambda: np.zeros(3, int))
    for tokenizer in tokenizers:
        encoder = Tokenizer.from_file(tokenizer.path)
        for _, text, lang, source, *_ in rows:
            token_count = len(encoder.encode(text or "", add_special_tokens=False))
            totals[source, lang, tokenizer.version] += (
                1,
                len((text or "").encode()),
                token_count,
            )
    return sort_rows((*key, *sums.tolist()) for key, sums in totals.items())


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("name", queries.COUNTED_TOKENIZERS)
def test_token_ids_match_full_text_encoding(spark, name, by_word):
    rng = random.Random(0)
    parts = [*"ab É Σ'1.   \n\n\t\r\x1c\x85\xa0 ́😀漢", "'s", "<|endoftext|>", "the"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1000)]
    tokenizer = TokenizerFile(tokenizer_path(name), by_word)
    documents_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", col("text").cast("binary")
    )
    tokenized_rows = (
        with_tokens(documents_df, tokenizer, np.dtype("<u4"))
        .orderBy("doc_id")
        .collect()
    )
    encoder = Tokenizer.from_file(tokenizer.path)
    expected = [encoder.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in tokenized_rows
    ] == expected


def test_totals_after_inserts_deletes_and_revisions_match_recount(
    spark, tmp_path, tokenizers
):
    def make_counts_df(rows):
        return count_tokens(
            with_conflicting_columns(make_documents_df(spark, rows)), tokenizers[0]
        )

    ledger = TokenLedger(spark, tmp_path)
    rows = make_edge_case_rows()
    revised_row = (1, generate_text("shorter", 9, "es"), "es", "news")
    assert ledger.totals().count() == 0
    ledger.commit("load", make_counts_df(rows))
    ledger.commit("nothing", make_counts_df([]))
    ledger.commit("takedown", deletion_delta(make_counts_df(rows[4:6])))
    ledger.commit(
        "correction",
        revision_delta(make_counts_df(rows[:1]), make_counts_df([revised_row])),
    )
    assert sort_rows(ledger.totals().collect()) == compute_expected_token_counts(
        [revised_row, *rows[1:4], *rows[6:]], tokenizers[0]
    )

    grand_totals = ledger.rollup().filter("all_sources AND all_langs").collect()
    assert [(row.tokenizer, row.n_documents) for row in grand_totals] == [
        (tokenizers[0].version, len(rows) - 2)
    ]


def test_commit_is_idempotent_across_replays_and_failures(
    spark, tmp_path, tokenizers, monkeypatch
):
    rows = [(1, "one text", "en", "web"), (2, "and another", "en", "web")]
    first_df, second_df = (
        count_tokens(make_documents_df(spark, [row]), tokenizers[0]) for row in rows
    )
    TokenLedger(spark, tmp_path).commit("a", first_df)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "replace", None)
        TokenLedger(spark, tmp_path).commit("b", second_df)
    for batch_id, delta_df in [("a", first_df), ("b", second_df), ("a", second_df)]:
        assert sort_rows(
            TokenLedger(spark, tmp_path).totals().collect()
        ) == compute_expected_token_counts(rows, tokenizers[0])
        TokenLedger(spark, tmp_path).commit(batch_id, delta_df)
    assert sort_rows(
        TokenLedger(spark, tmp_path).totals().collect()
    ) == compute_expected_token_counts(rows, tokenizers[0])


def test_sample_document_totals_match_recount(spark, small_dir, tokenizers):
    rows = queries.read_table(spark, small_dir, "documents").collect()
    assert sort_rows(
        queries.token_totals(spark, small_dir).collect()
    ) == compute_expected_token_counts(rows, *tokenizers)
