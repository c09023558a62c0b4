import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from gridcast.llm import language_id, queries
from gridcast.llm.byte_cnn import Network, Architecture, init_network
from gridcast.llm.language_id import (
    TrainingSettings,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

LABELLED_ROWS = [
    (100 + seed, generate_text(seed, 40, lang), lang)
    for seed in range(30)
    for lang in SYLLABLES
]
FAST_TRAINING_CONFIG = TrainingSettings(rows_per_language=20, steps=150)


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit(
        with_conflicting_columns(
            make_documents_df(spark, [*LABELLED_ROWS, *make_edge_case_rows()])
        ),
        FAST_TRAINING_CONFIG,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    architecture = Architecture(
        stride=6, dimensions=3, widths=(1, 3), filters_per_width=2
    )
    network = Network(
        *(
            weights + 0.1 * rng.standard_normal(weights.shape)
            for weights in init_network(architecture, 3, rng)
        )
    )
    windows = rng.integers(256, size=(architecture.window, 5))
    labels = rng.integers(3, size=5)

    def loss(net):
        return -np.log(net.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = 1e-7 * rng.standard_normal(gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert loss(perturbed) - loss(network) == pytest.approx(
            np.sum(gradient * delta), rel=1e-3
        ), name


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    documents_df = queries.read_table(spark, medium_dir, "documents")
    predictions_df = queries.document_languages(spark, medium_dir).join(
        documents_df, "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.98
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(0, 3000, 'en')} {generate_text(0, 9000, 'es')}"
    row = identify_languages(make_documents_df(spark, [(1, text, "de")]), model).first()
    assert row.lang_pred == "es" and 0.6 < row.score < 0.9


def test_model_is_independent_of_row_order(spark, model):
    retrained_model = language_id.fit(
        make_documents_df(
            spark, [*LABELLED_ROWS, *make_edge_case_rows()][::-1], partitions=7
        ),
        FAST_TRAINING_CONFIG,
    )
    assert all(
        np.array_equal(*pair) for pair in zip(model.network, retrained_model.network)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).filter("doc_id IS NULL OR doc_id > 0")
    rows = identify_languages(documents_df, model).collect()
    expected_langs = [
        (1, "en"),
        (5, "de"),
        (6, "en"),
        (6, "en"),
        (7, "en"),
        (8, "es"),
        (8, "es"),
        (None, "en"),
    ]
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        [*expected_langs, *((doc_id, "und") for doc_id in (2, 3, 4, None, 2**63 - 1))]
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )

    filtered_df = filter_by_language(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in expected_langs
    )
    assert [
        row.doc_id
        for row in filter_by_language(documents_df, model, languages=["de"]).collect()
    ] == [5]


def test_filters_out_text_with_no_dominant_language(spark, model):
    mixed_text = " ".join(
        generate_text(0, 300, lang).encode()[:1280].decode(errors="ignore")
        for lang in SYLLABLES
    )
    assert (
        filter_by_language(make_documents_df(spark, [(1, mixed_text)]), model).count()
        == 0
    )


@pytest.mark.parametrize("rows", [[], [(1, "no label", None)]])
def test_model_without_labels_predicts_undetermined_and_keeps_all_rows(spark, rows):
    documents_df = make_documents_df(spark, rows)
    model = language_id.fit(documents_df)
    assert [row[1:] for row in identify_languages(documents_df, model).collect()] == [
        ("und", 0)
    ] * len(rows)
    assert filter_by_language(documents_df, model).count() == len(rows)
