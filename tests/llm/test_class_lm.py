import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from gridcast.llm import class_lm, queries
from gridcast.llm.class_lm import Settings
from gridcast.llm.exchange import class_bigrams, exchange_classes
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

PARTS_OF_SPEECH = [
    ["the", "a", "this"],
    ["cat", "dog", "fox", "owl"],
    ["eats", "sees", "hunts"],
    ["often", "now"],
]


def tokens(text):
    return [*(text or "").encode().lower().split(), class_lm.END_TOKEN]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


def log_likelihood(bigrams, word_classes, num_classes):
    counts = class_bigrams(bigrams, word_classes, num_classes)
    cell_term, row_term, col_term = (
        np.sum(n * np.log(np.maximum(n, 1)))
        for n in (counts, counts.sum(1), counts.sum(0))
    )
    return cell_term - row_term - col_term


def get_word_classes(words, model):
    class_overrides = dict(model.words.select("word", "own_class").collect())
    return model.classes.of(
        pa.array(words), pa.array(map(class_overrides.get, words), pa.int64())
    )


def brute_force_scores(train_texts, texts, model):
    """Compute (n_tokens, n_known, base_score, score) for each text, using only the model's word classes."""
    words = sorted({word for text in texts for word in tokens(text)})
    word_classes = dict(zip(words, get_word_classes(words, model)))
    word_counts = Counter(word for text in train_texts for word in tokens(text))
    bigram_counts = Counter(
        (word_classes[a], word_classes[b])
        for text in train_texts
        for a, b in pairwise([b"", *tokens(text)])
    )
    num_classes = len(model.classes.sizes)
    total = word_counts.total() + 0.5 * (len(word_counts) + 1)
    mass = [
        0.5 + sum(n + 0.5 for word, n in word_counts.items() if word_classes[word] == c)
        for c in range(num_classes)
    ]
    context_counts = [
        sum(bigram_counts[c, d] for d in range(num_classes)) for c in range(num_classes)
    ]

    def bigram_probability(prev_word, word):
        c, d = word_classes[prev_word], word_classes[word]
        return (
            (bigram_counts[c, d] + num_classes * mass[d] / sum(mass))
            / (context_counts[c] + num_classes)
            * (word_counts[word] + 0.5)
            / mass[d]
        )

    return sorted(
        (
            len(doc_tokens),
            sum(word in word_counts for word in doc_tokens),
            sum(math.log10((word_counts[word] + 0.5) / total) for word in doc_tokens),
            sum(
                math.log10(bigram_probability(*pair))
                for pair in pairwise([b"", *doc_tokens])
            ),
        )
        for doc_tokens in map(tokens, texts)
    )


def test_exchange_clustering_reaches_local_optimum():
    token_ids = np.random.default_rng(0).zipf(1.5, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
    word_classes = exchange_classes(bigrams, 5, sweeps=100)
    optimum = log_likelihood(bigrams, word_classes, 5)
    assert optimum > log_likelihood(bigrams, exchange_classes(bigrams, 5, sweeps=0), 5)
    for unit in range(1, 14):
        for target_class in range(1, 5):
            assert (
                log_likelihood(
                    bigrams,
                    np.where(np.arange(14) == unit, target_class, word_classes),
                    5,
                )
                <= optimum + 1e-5
            )


@pytest.mark.parametrize(
    "settings", [Settings(classes=5), Settings(classes=5, words=10, endings=0)]
)
def test_model_learns_parts_of_speech_and_word_order(spark, settings):
    """With only ten clustering units, a rare verb is pooled with two nouns and must be reassigned individually."""
    rows = [
        (n, f"{generate_sentences(n, 10).replace('hunts', 'eats')} a cat hunts now")
        for n in range(40)
    ]
    model = class_lm.fit(class_lm.tokenize(make_documents_df(spark, rows)), settings)
    pos_classes = [
        set(get_word_classes([word.encode() for word in words], model))
        for words in PARTS_OF_SPEECH
    ]
    assert sorted(map(list, pos_classes)) == [[1], [2], [3], [4]]

    text = generate_sentences("unseen", 5)
    unseen_corpus = class_lm.tokenize(
        make_documents_df(spark, [(1, text), (2, " ".join(text.split()[::-1]))])
    )
    forward, backward = class_lm.score(unseen_corpus, model).orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        backward.score < forward.base_score < forward.score and forward.perplexity < 4
    )


def test_edge_case_scores_match_brute_force(spark):
    rows = make_edge_case_rows()
    corpus = class_lm.tokenize(
        with_conflicting_columns(make_documents_df(spark, rows)),
        col("doc_id").isin(1, 3, 8),
    )
    model = class_lm.fit(corpus, Settings(classes=6, words=50, endings=10))
    actual = (
        class_lm.score(corpus, model)
        .select("n_tokens", "n_known", "base_score", "score")
        .collect()
    )
    expected = brute_force_scores(
        [row[1] for row in rows if row[0] not in (1, 3, 8)],
        [row[1] for row in rows],
        model,
    )
    assert not model.words.filter("own_class IS NOT NULL").isEmpty()
    np.testing.assert_allclose(sorted(map(tuple, actual)), expected, rtol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, "all held out"), (2, None)]])
def test_handles_empty_training_set(spark, rows):
    corpus = class_lm.tokenize(make_documents_df(spark, rows), lit(True))
    scores = class_lm.score(corpus, class_lm.fit(corpus)).collect()
    assert [(row.n_known, row.base_score, round(row.perplexity)) for row in scores] == [
        (0, 0, 48)
    ] * len(rows)


def test_held_out_sample_documents_score_above_unigram_baseline(spark, small_dir):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.document_perplexity(spark, small_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_tokens = sum(
        len(tokens(texts[row.doc_id])) for row in rows if not row.held_out
    )
    assert {row.train_tokens for row in rows} == {train_tokens}
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )
