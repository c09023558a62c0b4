"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns, including arbitrary extra columns. Every stage handles
texts of any length without truncation, accepts null or duplicate ids, and returns no rows for empty input.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR WORK_DIR``.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridcast.checkpoints import new_scratch_path
from gridcast.llm import exact_dedup, language_id, near_dedup, repeated_passages
from gridcast.llm.queries import pack_for_training, piece_summary, read_table
from gridcast.operators.balance import repartition_files
from gridcast.session import build_session, enable_skew_handling
from gridcast.storage.files import Files


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is mostly outside the labelled languages.

    A null ``lang`` only excludes a row from training. Duplicate rows are all kept or all dropped.
    """
    docs = repartition_files(docs, "doc_id")
    return language_id.filter_by_language(docs, language_id.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null text counts as empty."""
    enable_skew_handling(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null text counts as empty."""
    enable_skew_handling(spark)
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of at least 100 bytes that occurred earlier, and drop documents left empty as a result.

    Null and short texts pass through unchanged.
    """
    enable_skew_handling(spark)
    return repeated_passages.remove_repeated_spans(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``ids`` and its position in a 4096-token sequence.

    Null text counts as empty.
    """
    enable_skew_handling(spark)
    return piece_summary(pack_for_training(docs), "ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents.parquet`` in ``sf_dir``, writing each output as Parquet and reading it back.

    Outputs go to ``work_dir``, which defaults to a new directory under the shared checkpoint directory.
    Rerunning with the same ``work_dir`` resumes after the last completed stage.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    files = Files(spark, work_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{work_dir}/{name}"
        if not files.exists(path):
            temp_path = f"{work_dir}/pending-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(temp_path)
            files.rename(temp_path, path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "work_dir",
        help="shared folder for the stages' results; the last is named packing",
    )
    folders = parser.parse_args()
    run(build_session(), folders.data_dir, folders.work_dir)
