"""A versioned Parquet table with atomic writes.

Each write is staged in its own folder, along with a manifest listing the data folders of the new
snapshot. Renaming the staging folder to the next version number commits it. Files are never
overwritten or deleted, so readers get snapshot isolation and never see a partial write.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
    substring,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridcast.operators.balance import estimate_num_partitions
from gridcast.operators.columns import conform_to_schema
from gridcast.schemas import TableSpec
from gridcast.storage.files import Files, stream_options

MANIFEST = "_manifest.json"
PARTITION = "part"
CLUSTERED_VERSION_COLUMN = "_arranged_in"
# Length of the ISO date prefix used as the partition value in time-partitioned tables.
GRAIN_PREFIX_LENGTHS = {"month": len("yyyy-MM"), "day": len("yyyy-MM-dd")}
DEFAULT_BUCKETS = 4
# Maximum write tasks for a partition covering a whole period or category; subpartitions get one task each.
# Adaptive query execution (AQE) adds tasks for large partitions.
WRITERS_PER_PARTITION = 8
# Sorted time series compress so well that a byte limit alone would leave too few row groups for parallel reads.
ROW_GROUP_ROWS = 250_000

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class WriteResult:
    """The output rows and row count of a write."""

    read_back: Callable[[], DataFrame]
    count: int

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, loaded lazily because creating the DataFrame triggers a file listing."""
        return self.read_back()


@dataclass(frozen=True)
class _Manifest:
    columns: str | None
    grain: str
    adopted: str | None
    """Path to the external Parquet data that the table was initialized from."""
    reads_adopted: bool
    """Whether the snapshot still includes the external data. Cleared by the first rewrite."""
    folders: list[str] = field(default_factory=list)
    last_id: int | None = None
    notes: CommitMetadata = field(default_factory=dict)
    buckets: int = 1
    intact: Mapping[str, int] = field(default_factory=dict)
    """Partition count of each write that has had no partition overwritten."""
    rewritten_in: int = 0
    receipts: Mapping[str, list] = field(default_factory=dict)
    """Idempotency tokens and commit versions, used to detect replayed appends."""


class Table:
    """A table snapshot. Each write advances the version and fails if a concurrent writer committed first."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        external_path: str | None = None,
        grain: str = "month",
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self.name = path.rpartition("/")[2]
        self._files = Files(spark, path)
        self.version = max(
            (int(name[1:]) for name in self._files.names(path) if name.startswith("v")),
            default=0,
        )
        if self.version:
            self._manifest = self._manifest_of(self.version)
        else:
            external_uri = external_path and Files(spark, external_path).find(
                external_path
            )
            buckets = buckets if spec.bucketed else 1
            self._manifest = _Manifest(
                spec.columns,
                grain,
                external_uri,
                reads_adopted=bool(external_uri),
                buckets=buckets,
            )

    @property
    def exists(self) -> bool:
        return self.version > 0 or self._manifest.reads_adopted

    @property
    def is_empty(self) -> bool:
        """Whether the table is known to be empty from its metadata alone."""
        return not (self._manifest.folders or self._manifest.reads_adopted)

    @property
    def columns(self) -> str:
        schema_ddl = self.spec.columns or self._manifest.columns
        if not schema_ddl:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return schema_ddl

    @property
    def notes(self) -> CommitMetadata:
        """Commit metadata that jobs store with their writes to track progress."""
        return self._manifest.notes

    @property
    def buckets(self) -> int:
        return self._manifest.buckets

    @property
    def reads_adopted(self) -> bool:
        return self._manifest.reads_adopted

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions matching ``labels``. See ``TableSpec.label``."""
        folders = self._folders_for(labels)
        if not self._manifest.reads_adopted:
            return self._read_folders(folders)
        external_df = (
            self._read_adopted()
            if labels is None
            else self._read_adopted().filter(self.belongs_with(labels))
        )
        return (
            external_df.unionByName(self._read_folders(folders))
            if folders
            else external_df
        )

    def belongs_with(self, labels: Collection[str]) -> Column:
        """Return a predicate matching rows in the partitions selected by ``read(labels)``."""
        return self._partition().isin(*self._partitions_for(labels))

    def changed_since(self, version: int) -> set[str]:
        """Return a label for each partition written to after ``version``."""
        return {
            name.rpartition("=")[2]
            for name in self._manifest.folders
            if _parse_version(name) > version
        }

    def only_appended_since(self, version: int) -> bool:
        """Return whether ``appended_since`` captures every change after ``version``."""
        return (
            self._manifest.rewritten_in <= version <= self.version
            and self._is_retained_after(version)
        )

    def appended_since(self, version: int, writer_id: str | None = None) -> DataFrame:
        """Return the rows appended after ``version``, optionally filtered to one writer."""
        if not self._is_retained_after(version):
            raise FileNotFoundError(
                f"{self.path} has lost versions after {version} that haven't been read yet"
            )
        folders = [
            f"{name}/{entry}"
            for name in map(_format_version, range(version + 1, self.version + 1))
            for entry in self._files.names(f"{self.path}/{name}")
            if (
                entry == f"added-{writer_id}"
                if writer_id
                else entry.startswith("added-")
            )
        ]
        return self._read_folders(folders)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the initial external data and all existing and future committed appends."""
        reader = self.spark.readStream.schema(self.columns).options(
            **stream_options(files_per_batch)
        )
        appended_df = reader.parquet(f"{self.path}/v*/added-*")
        if not self._manifest.adopted:
            return appended_df
        # The file source requires a directory or glob; braces turn a single file name into a glob.
        folder, _, name = self._manifest.adopted.rpartition("/")
        return reader.parquet(f"{folder}/{{{name}}}").unionByName(appended_df)

    def create_if_missing(self) -> None:
        if not self.exists:
            self._commit(self._pending_folder(), self._manifest)

    def append(
        self, df: DataFrame, writer_id: str = "job", notes: CommitMetadata | None = None
    ) -> WriteResult:
        """Append rows. If ``df`` lacks the table's ID column, generate IDs above the current maximum."""
        return self._publish(df, f"added-{writer_id}", self._with_last_id(), notes)

    def append_once(
        self, df: DataFrame, writer_id: str, token: str | int
    ) -> WriteResult:
        """Append idempotently. If the writer has already committed ``token``, return that write's result.

        String tokens are tracked permanently. Integer tokens are micro-batch IDs; only the latest can be replayed.
        """
        if isinstance(token, str):
            token = hashlib.sha256(token.encode()).hexdigest()[:32]
        txn_key = f"{writer_id}:{token}" if isinstance(token, str) else writer_id
        committed_token, version = self._manifest.receipts.get(txn_key, (None, None))
        if committed_token == token:
            folder = f"{_format_version(version)}/added-{writer_id}"
            committed_df = self._read_folders(
                [folder] if self._files.exists(f"{self.path}/{folder}") else []
            )
            return WriteResult(lambda: committed_df, committed_df.count())
        transactions = {**self._manifest.receipts, txn_key: [token, self.version + 1]}
        return self._publish(
            df,
            f"added-{writer_id}",
            replace(self._with_last_id(), receipts=transactions),
            None,
        )

    def replace(
        self,
        df: DataFrame,
        labels: Collection[str] | None = None,
        notes: CommitMetadata | None = None,
    ) -> WriteResult:
        """Overwrite the data selected by ``read(labels)`` with ``df``, which may be derived from that data."""
        return self._rewrite(
            df, labels, replace(self._manifest, rewritten_in=self.version + 1), notes
        )

    def arranged(self, df: DataFrame, row_count: int) -> DataFrame:
        """Range-partition about ``row_count`` rows by table partition and key, so the write needs no extra shuffle."""
        labelled_df = df.withColumn(CLUSTERED_VERSION_COLUMN, self._partition())
        return labelled_df.repartitionByRange(
            estimate_num_partitions(self.spark, row_count),
            CLUSTERED_VERSION_COLUMN,
            *self.spec.keys,
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Rebalance rows across each partition's write tasks. Columns added afterwards are not shuffled."""
        is_subpartitioned = self.buckets > 1 or (
            self.spec.time_column and self.spec.category
        )
        salt = pmod(
            xxhash64(self.spec.keys[0]),
            lit(1 if is_subpartitioned else WRITERS_PER_PARTITION),
        )
        salted_df = df.withColumns(
            {CLUSTERED_VERSION_COLUMN: self._partition(), "_writer": salt}
        )
        return salted_df.hint("rebalance", CLUSTERED_VERSION_COLUMN, "_writer").drop(
            "_writer"
        )

    def compact(self) -> None:
        """Compact partitions that span multiple folders. Rows are unchanged, so readers have nothing to reprocess."""
        if not self.spec.is_partitioned:
            if len(self._manifest.folders) > 1:
                self._rewrite(self.read().hint("rebalance"), None, self._manifest, None)
            return
        folder_counts = Counter(
            name.rpartition("=")[2] for name in self._manifest.folders
        )
        if labels := [label for label, count in folder_counts.items() if count > 1]:
            self._rewrite(self.read(labels), labels, self._manifest, None)

    def expired(self, retain_last: int) -> list[str]:
        """List folders that are safe to delete if no reader lags by ``retain_last`` versions or more.

        Nothing is deleted.
        """
        names = [name for name in self._files.names(self.path) if name.startswith("v")]
        min_version = max(
            self.version - max(retain_last, 1) + 1,
            min(map(_parse_version, names), default=1),
        )
        # Later snapshots only reference data that is in the oldest retained snapshot or was written after it.
        referenced_versions = (
            set(map(_parse_version, self._manifest_of(min_version).folders))
            if names
            else ()
        )
        return [
            f"{self.path}/{name}"
            for name in names
            if min_version > _parse_version(name) not in referenced_versions
        ]

    def _manifest_of(self, version: int) -> _Manifest:
        return _Manifest(
            **json.loads(
                self._files.read_text(
                    f"{self.path}/{_format_version(version)}/{MANIFEST}"
                )
            )
        )

    def _is_retained_after(self, version: int) -> bool:
        later_versions = range(version + 1, self.version)
        return all(
            self._files.exists(f"{self.path}/{_format_version(v)}")
            for v in later_versions
        )

    def _with_last_id(self) -> _Manifest:
        manifest = self._manifest
        if self.spec.id_column and manifest.last_id is None and manifest.reads_adopted:
            return replace(
                manifest,
                last_id=self._read_adopted().agg(F.max(self.spec.id_column)).first()[0],
            )
        return manifest

    def _rewrite(
        self,
        df: DataFrame,
        labels: Collection[str] | None,
        manifest: _Manifest,
        notes: CommitMetadata | None,
    ) -> WriteResult:
        retained_folders = sorted(
            set(manifest.folders) - set(self._folders_for(labels))
        )
        if labels is not None and manifest.reads_adopted:
            unchanged_df = self._read_adopted().filter(~self.belongs_with(labels))
            df = df.drop(CLUSTERED_VERSION_COLUMN).unionByName(
                unchanged_df, allowMissingColumns=True
            )
        manifest = replace(
            manifest,
            folders=retained_folders,
            reads_adopted=False,
            intact=self._intact_among(retained_folders),
        )
        return self._publish(df, "rewritten", manifest, notes)

    def _publish(
        self,
        df: DataFrame,
        subfolder: str,
        manifest: _Manifest,
        notes: CommitMetadata | None,
    ) -> WriteResult:
        staging_folder = self._pending_folder()
        output_folder = f"{_format_version(self.version + 1)}/{subfolder}"
        row_count, last_id = self._write_files(
            df, f"{staging_folder}/{subfolder}", manifest.last_id or 0
        )
        if self.spec.is_partitioned and row_count:
            names = self._files.names(f"{staging_folder}/{subfolder}")
            folders = [
                f"{output_folder}/{name}"
                for name in names
                if name.startswith(f"{PARTITION}=")
            ]
            manifest = replace(
                manifest, intact={**manifest.intact, output_folder: len(folders)}
            )
        else:
            folders = [output_folder] if row_count else []
        new_manifest = replace(
            manifest,
            columns=self.spec.columns
            or ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes),
            folders=manifest.folders + folders,
            last_id=last_id,
            notes={**manifest.notes, **(notes or {})},
        )
        self._commit(staging_folder, new_manifest)
        return WriteResult(lambda: self._read_folders(folders), row_count)

    def _write_files(self, df: DataFrame, folder: str, last_id: int) -> tuple[int, int]:
        """Write evenly sized files sorted by key, and return the row count and the maximum ID in use."""
        spec, observation = self.spec, Observation()
        needs_ids = spec.id_column and spec.id_column not in df.columns
        partition_columns = [PARTITION] if spec.is_partitioned else []
        is_clustered = CLUSTERED_VERSION_COLUMN in df.columns
        if spec.columns:
            schema = StructType.fromDDL(spec.columns)
            df = conform_to_schema(
                df,
                (
                    schema.add(CLUSTERED_VERSION_COLUMN, "string")
                    if is_clustered
                    else schema
                ),
            )
        if is_clustered:
            df = df.withColumnRenamed(CLUSTERED_VERSION_COLUMN, PARTITION)
        elif spec.is_partitioned:
            df = self.placed(df).withColumnRenamed(CLUSTERED_VERSION_COLUMN, PARTITION)
        if needs_ids:
            df = df.withColumn(
                spec.id_column, monotonically_increasing_id() + last_id + 1
            )
        df = df.observe(
            observation,
            F.count("*").alias("rows"),
            F.max(spec.id_column or lit(0)).alias("id"),
        )
        if spec.keys:
            df = df.sortWithinPartitions(*partition_columns, *spec.keys)
        df.write.option("parquet.block.row.count.limit", ROW_GROUP_ROWS).partitionBy(
            *partition_columns
        ).parquet(folder)
        metrics = observation.get
        return metrics["rows"], max(metrics["id"] or 0, last_id)

    def _pending_folder(self) -> str:
        return f"{self.path}/pending/{uuid.uuid4().hex}"

    def _commit(self, staging_folder: str, manifest: _Manifest) -> None:
        self._files.write_text(
            f"{staging_folder}/{MANIFEST}", json.dumps(asdict(manifest), indent=1)
        )
        self._files.rename(
            staging_folder, f"{self.path}/{_format_version(self.version + 1)}"
        )
        self.version = self.version + 1
        self._manifest = manifest

    def _partition(self) -> Column:
        date, slot, category = (
            coalesce(part, lit("none")) for part in self.spec.label_parts()
        )
        bucket = (
            (slot.cast("int") % self.buckets).cast("string")
            if self.buckets > 1
            else lit("")
        )
        name = concat_ws(
            "_",
            substring(date, 1, GRAIN_PREFIX_LENGTHS[self._manifest.grain]),
            bucket,
            category,
        )
        return substring_index(name, "_", self._label_length())

    def _partitions_for(self, labels: Collection[str]) -> set[str]:
        def to_partition_value(date: str, slot: str = "", category: str = "") -> str:
            bucket = str(int(slot) % self.buckets) if self.buckets > 1 else ""
            period = (
                date[: GRAIN_PREFIX_LENGTHS[self._manifest.grain]]
                if self.spec.time_column
                else ""
            )
            return "_".join([period, bucket, category][: self._label_length()])

        return {to_partition_value(*label.split("_", 2)) for label in labels}

    def _label_length(self) -> int:
        """Return the number of leading label components that identify a partition."""
        return (
            3
            if self.spec.category
            else 2 if self.buckets > 1 or not self.spec.time_column else 1
        )

    def _folders_for(self, labels: Collection[str] | None) -> list[str]:
        partitions = None if labels is None else self._partitions_for(labels)
        return [
            name
            for name in self._manifest.folders
            if partitions is None or name.rpartition("=")[2] in partitions
        ]

    def _intact_among(self, folders: list[str]) -> dict[str, int]:
        return dict(
            Counter(name.rpartition("/")[0] for name in folders).items()
            & self._manifest.intact.items()
        )

    def _read_adopted(self) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(self._manifest.adopted)

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(
                self.spark.range(0).select(), StructType.fromDDL(self.columns)
            ).limit(0)
        # Loading a write's root folder is much faster than passing one path per partition.
        write_roots = self._intact_among(folders)
        relative_paths = [
            *write_roots,
            *(name for name in folders if name.rpartition("/")[0] not in write_roots),
        ]
        reader = self.spark.read.schema(self.columns).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in relative_paths))


def _format_version(version: int) -> str:
    return f"v{version:08d}"


def _parse_version(folder: str) -> int:
    return int(folder.partition("/")[0][1:])
