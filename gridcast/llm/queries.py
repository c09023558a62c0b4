"""Query entry points that take ``(spark, data_dir)`` and run a corpus operator on a full Parquet table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    lit,
    lower,
    sha2,
    size,
    xxhash64,
)

from gridcast.checkpoints import new_scratch_path
from gridcast.llm import (
    class_lm,
    embedding_dedup,
    exact_dedup,
    language_id,
    license_scan,
    near_dedup,
    packing,
    piece_lattice,
    repeated_passages,
    token_ledger,
)
from gridcast.llm.license_catalog import known_licenses
from gridcast.llm.piece_model import PieceModel
from gridcast.llm.tokens import TokenizerFile, tokenizer_path
from gridcast.operators.balance import repartition_files
from gridcast.session import enable_skew_handling

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTED_TOKENIZERS = (TRAINING_TOKENIZER, "byte_bpe_50k.json")
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    enable_skew_handling(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on four of five folds."""
    corpus = class_lm.tokenize(
        _read_documents(spark, data_dir), held_out=_in_fold(1, of=5)
    )
    model = class_lm.fit(corpus)
    train_tokens = lit(model.classes.tokens).cast("long").alias("train_tokens")
    return class_lm.score(corpus, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token id checksum."""
    return piece_summary(pack_for_training(_read_documents(spark, data_dir)))


def pack_for_training(documents: DataFrame) -> DataFrame:
    return packing.pack(
        documents, TokenizerFile(tokenizer_path(TRAINING_TOKENIZER)), END_OF_DOCUMENT
    )


def piece_summary(pieces_df: DataFrame, *extra_cols: str) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on three of four labeled folds."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = language_id.fit(documents.filter(~held_out))
    return language_id.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses in each document, both as a full-text match and as line-level declarations."""
    return license_scan.scan(_read_documents(spark, data_dir), known_licenses(spark))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    groups_df = exact_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's same-label neighbors at cosine similarity >= 0.98, and its connected component."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document, byte and token totals by source, language and tokenizer from a new ledger.

    The first commit records estimated token counts at ingestion. The second corrects them with
    exact counts, and the third inserts the counts for the other tokenizer.
    """
    documents = _read_documents(spark, data_dir)
    primary, secondary = (
        TokenizerFile(tokenizer_path(name)) for name in COUNTED_TOKENIZERS
    )
    ledger = token_ledger.TokenLedger(spark, new_scratch_path(spark, "token-ledger"))
    estimates = token_ledger.estimate_tokens(documents, primary)
    ledger.commit("arrival", estimates)
    ledger.commit(
        f"count-{primary.version}",
        token_ledger.revision_delta(
            estimates, token_ledger.count_tokens(documents, primary)
        ),
    )
    ledger.commit(
        f"count-{secondary.version}", token_ledger.count_tokens(documents, secondary)
    )
    return ledger.totals()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking texts with five-word shingle similarity >= 0.8."""
    return near_dedup.find_near_duplicate_clusters(
        _read_documents(spark, data_dir)
    ).drop("text_hash")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding restores the original text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL))
    decoded_df = piece_lattice.decode(
        piece_lattice.encode(_read_documents(spark, data_dir), model), model
    )
    round_trip = xxhash64("text") == col("text_hash")
    return decoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_pieces"),
        "ids",
        round_trip.alias("round_trip"),
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    spans_df = repeated_passages.find_repeated_spans(_read_documents(spark, data_dir))
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.stop - span.start
    )
    return spans_df.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_files(read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
