"""Read raw files as one row per file, including the zero-byte files that Spark's readers skip."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from gridcast.operators.columns import alias_columns
from gridcast.storage.files import Files, find_all

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
TASKS_PER_CORE = 2


def read_files(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Read ``folders`` recursively into one ``FILE_SCHEMA`` row per file, skipping missing folders.

    Zero-byte files have only ``path`` set. Names that begin with a dot or an underscore are ignored.
    """
    scan_df = _scan_binary_files(spark, _filter_existing_folders(spark, folders))
    return _add_unread_files(scan_df, scan_df)


def read_flat_folders(
    spark: SparkSession, area_folders: Iterable[tuple[int, str]]
) -> DataFrame:
    """Return the ``file_name`` and text ``content`` of the files in each area's ``folder``, excluding subfolders."""
    area_folders = list(area_folders)
    qualified_paths = find_all(spark, (folder for _, folder in area_folders))
    lookup_rows = [
        (area_id, folder, qualified_paths[folder]) for area_id, folder in area_folders
    ]
    schema = pa.schema(
        {"area_id": pa.int64(), "folder": pa.string(), "parent": pa.string()}
    )
    lookup_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in lookup_rows], schema
        )
    )
    scan_df = _scan_binary_files(
        spark, sorted({parent for _, _, parent in lookup_rows if parent})
    )
    parent, file_name = (
        regexp_extract("path", r"(?s)^(.*)/([^/]+)$", group) for group in (1, 2)
    )
    files_df = _add_unread_files(scan_df, scan_df).select(
        *alias_columns(
            parent=parent, file_name=file_name, content=decode_utf8_content()
        )
    )
    # The lookup table is built from the caller's in-memory list, so it is small enough to broadcast.
    return files_df.join(broadcast(lookup_df), "parent").drop("parent")


def list_empty_files(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Return the ``read_files`` rows for zero-byte files, without opening any file."""
    scan_df = _scan_binary_files(spark, _filter_existing_folders(spark, folders))
    return _add_unread_files(scan_df.limit(0), scan_df)


def decode_utf8_content() -> Column:
    """Decode ``content`` as UTF-8, replacing invalid byte sequences with U+FFFD instead of failing the job."""
    return make_valid_utf8(col("content").cast("string"))


def _filter_existing_folders(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    return [folder for folder in folders if Files(spark, folder).exists(folder)]


def _scan_binary_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folders)
    )


def _add_unread_files(df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Append the files that Spark lists for a scan but doesn't read. Listed URIs are decoded to match scan paths."""
    spark = scan_df.sparkSession
    # ``inputFiles`` would fetch the names from the JVM one by one. Joining on newlines is safe, as URIs contain none.
    jvm_uris = (
        spark.sparkContext._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            scan_df._jdf.inputFiles()
        )
    )
    uris = [uri for uri in jvm_uris.mkString("\n").split("\n") if uri]
    listing_df = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    path = url_decode(
        replace(regexp_replace("uri", r"^(\w+):///", "$1:/"), lit("+"), lit("%2B"))
    )
    num_tasks = _estimate_read_tasks(scan_df, len(uris))
    unread_df = listing_df.select(path.alias("path")).join(
        scan_df.select("path").coalesce(num_tasks), "path", "left_anti"
    )
    return df.coalesce(num_tasks).unionByName(unread_df, allowMissingColumns=True)


def _estimate_read_tasks(scan_df: DataFrame, num_files: int) -> int:
    """Return the task count to coalesce a scan to.

    Spark assigns only a few dozen files to a task, however small they are, so the planned
    partition count is scaled down by the average number of files per partition.
    """
    num_partitions = scan_df.rdd.getNumPartitions()
    return max(
        num_partitions * num_partitions // max(num_files, 1),
        TASKS_PER_CORE * scan_df.sparkSession.sparkContext.defaultParallelism,
    )
