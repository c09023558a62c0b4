import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import lit

from gridcast.llm import queries
from gridcast.llm.piece_lattice import decode, encode
from gridcast.llm.piece_model import PieceModel
from gridcast.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

# Appending these protobuf fields to a model file overrides its model type and whitespace handling, respectively.
AS_UNIGRAM = b"\x12\x02\x18\x01"
TRIMMING_SPACES = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


def write_modified_model(path, output_dir, proto_fields):
    output_path = output_dir / "altered.model"
    output_path.write_bytes(Path(path).read_bytes() + proto_fields)
    return str(output_path)


def make_mixed_texts(model):
    """Generate synthetic prose and random concatenations of vocabulary pieces."""
    rng = random.Random(0)
    pieces = [surface.decode() for surface in model.surfaces[259:]]
    concatenated_texts = ["".join(rng.choices(pieces, k=12)) for _ in range(400)]
    prose_texts = [
        generate_text(seed, 80, lang)
        for seed in range(20)
        for lang in ("en", "de", "es")
    ]
    return [*concatenated_texts, *prose_texts, "ᚠᚢᚦ 😀 漢字\n\tx"]


def encode_texts(spark, texts, model):
    return [
        row.ids
        for row in encode(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_bpe_token_ids_match_sentencepiece(spark, path, model):
    texts = [
        *make_mixed_texts(model),
        *(f"{' ' * n}aaa{'a' * n}b {'=' * n}{'th' * n}" for n in range(40)),
        "",
        " ",
    ]
    assert encode_texts(spark, texts, model) == sentencepiece.SentencePieceProcessor(
        model_file=path
    ).encode(texts)


def best_segmentation_score(text, scores):
    """Return the maximum total score over all segmentations of the text. Out-of-vocabulary characters score zero."""
    best_scores = [0.0]
    for stop in range(1, len(text) + 1):
        starts = (
            start
            for start in range(max(stop - 20, 0), stop)
            if text[start:stop] in scores
        )
        best_scores.append(
            max(
                (best_scores[start] + scores[text[start:stop]] for start in starts),
                default=best_scores[-1],
            )
        )
    return best_scores[-1]


def test_unigram_model_finds_optimal_segmentation(spark, path, tmp_path):
    """SentencePiece sums in float32, which loses precision on these scores, so its segmentation may be suboptimal."""
    unigram_path = write_modified_model(path, tmp_path, AS_UNIGRAM)
    model = PieceModel.load(unigram_path)
    texts = make_mixed_texts(model)
    scores = {
        surface.decode(): score
        for surface, score in zip(model.surfaces[259:], model.scores[259:])
    }
    actual_scores, reference_scores = (
        np.array([sum(model.scores[piece_id] for piece_id in ids) for ids in encodings])
        for encodings in (
            encode_texts(spark, texts, model),
            sentencepiece.SentencePieceProcessor(unigram_path).encode(texts),
        )
    )
    assert not model.is_bpe and actual_scores.tolist() == [
        best_segmentation_score(f" {text}", scores) for text in texts
    ]
    assert (actual_scores >= reference_scores).all()


def test_sample_document_token_ids_match_sentencepiece(spark, small_dir, path):
    rows = queries.sentence_pieces(spark, small_dir).join(
        queries.read_table(spark, small_dir, "documents"), "doc_id"
    )
    processor, rows = (
        sentencepiece.SentencePieceProcessor(model_file=path),
        rows.collect(),
    )
    assert rows and all(
        row.round_trip and row.ids == processor.encode(row.text) for row in rows
    )


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        *make_edge_case_rows(),
        (9, "a" * 200_000),
        (10, "é" * 999),
        (11, " " * 5000),
    ]
    decoded_df = decode(
        with_conflicting_columns(make_documents_df(spark, rows)).transform(
            encode, model
        ),
        model,
    )
    assert sort_rows(decoded_df.select("doc_id", "text").collect()) == sort_rows(
        (row[0], row[1] or "") for row in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_null_or_empty_text_returns_no_token_ids(spark, model, rows):
    assert [
        row.ids for row in encode(make_documents_df(spark, rows), model).collect()
    ] == [[]] * len(rows)


def test_decode_skips_control_and_invalid_token_ids(spark, model):
    word_id = model.surfaces.index(b" the")
    lead_byte_id = model.surfaces.index(b"\xc3")
    rows = [
        (0, None),
        (1, [1, word_id, None, -5, 10**6, word_id, 2]),
        (2, [word_id, lead_byte_id]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "n int, ids array<int>").withColumn(
            "text", lit("old")
        ),
        model,
    )
    assert [row.text for row in decoded_df.orderBy("n").collect()] == [
        "",
        "the the",
        "the�",
    ]


def test_decode_avoids_python_udfs_and_parses_vocabulary_once(spark, model):
    ids = [*range(len(model.surfaces)), 1 << 40]
    decoded_df = decode(spark.createDataFrame([(ids,)], "ids array<long>"), model)
    plan = decoded_df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "from_json" not in plan
    assert decoded_df.first().text == b"".join(model.surfaces).decode(errors="replace")


def test_load_rejects_lossy_model(path, tmp_path):
    with pytest.raises(ValueError, match="lossless"):
        PieceModel.load(write_modified_model(path, tmp_path, TRIMMING_SPACES))
