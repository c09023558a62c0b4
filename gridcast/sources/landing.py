"""Landing sources for fetched files, stored as raw files in a landing folder or packed into Parquet tables.

Both expose one row per file, with the file's content in a column.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from gridcast.sources.folders import (
    FILE_SCHEMA,
    list_empty_files,
    read_files,
    decode_utf8_content,
)
from gridcast.storage.files import Files, stream_options
from gridcast.storage.warehouse import Warehouse

_FETCH_PATH = r"/(\d{1,18})/(\d{1,18})/([^/]+)$"
_MAP_PATH = r"/(\d{1,18})\.geojson$"


class Landing(Protocol):
    def load_files(self) -> DataFrame: ...

    def report_pages(self) -> DataFrame: ...

    def weather_files(self) -> DataFrame: ...

    def zone_files(self) -> DataFrame: ...

    def new_weather_files(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of existing and newly arriving weather files."""

    def unstreamed_weather_files(self) -> DataFrame:
        """Return the zero-byte weather files that the stream skips."""

    def stray_files(self, source: str) -> DataFrame | None:
        """Return the ``path`` of each ``source`` file outside the expected layout, or None if not applicable."""


def open_landing(
    warehouse: Warehouse, landing_dir: str | None = None, export_dir: str | None = None
) -> Landing:
    """Open the given folder, falling back to the warehouse's ``landing`` folder and then to its landing tables."""
    default_dir = f"{warehouse.data_dir or warehouse.root}/landing"
    if (
        landing_dir
        or export_dir
        or Files(warehouse.spark, default_dir).exists(default_dir)
    ):
        return FolderLandingSource(
            warehouse.spark, landing_dir or default_dir, export_dir
        )
    return TableLandingSource(warehouse)


class TableLandingSource:
    """Landing source backed by warehouse tables of the same names, suited to large numbers of small files."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def load_files(self) -> DataFrame:
        return self._warehouse.read("load_files")

    def report_pages(self) -> DataFrame:
        return self._warehouse.read("report_pages")

    def weather_files(self) -> DataFrame:
        return self._warehouse.read("weather_files")

    def zone_files(self) -> DataFrame:
        return self._warehouse.read("zone_files")

    def new_weather_files(self, files_per_batch: int | None = None) -> DataFrame:
        return self._warehouse.table("weather_files").stream(files_per_batch)

    def unstreamed_weather_files(self) -> DataFrame:
        return self.weather_files().limit(0)

    def stray_files(self, source: str) -> None:
        return None


class FolderLandingSource:
    """Landing source backed by raw files, laid out as::

        <root>/export/<area id>/<fetch id>/<name>
        <root>/intertie/<area id>/<fetch id>/<name>
        <root>/report/<area id>/<fetch id>/<name>
        <root>/weather/<station id>/<fetch id>/<name that contains yyyy-MM>
        <root>/zones/<area id>.geojson

    A fetch id is a monotonically increasing number unique to one file. A file's modification time,
    in the session time zone, is its fetch time. ``export_dir`` overrides ``<root>/export``. Files at
    other paths are reported by ``stray_files``. Zero-byte files have null content and fetch time.
    """

    def __init__(
        self, spark: SparkSession, root: str, export_dir: str | None = None
    ) -> None:
        self._spark = spark
        self._root = str(root).rstrip("/")
        self._export_dir = export_dir and str(export_dir)

    def load_files(self) -> DataFrame:
        exports_df, interties_df = (
            _parse_fetch_paths(self._files(source), "file_id", "area_id").withColumn(
                "source", lit(source)
            )
            for source in ("export", "intertie")
        )
        return exports_df.unionByName(interties_df).select(
            "file_id",
            "area_id",
            "source",
            "file_name",
            "fetched_at",
            decode_utf8_content().alias("content"),
        )

    def report_pages(self) -> DataFrame:
        pages_df = _parse_fetch_paths(self._files("report"), "report_id", "area_id")
        return pages_df.select(
            "report_id", "area_id", "fetched_at", decode_utf8_content().alias("html")
        )

    def weather_files(self) -> DataFrame:
        return _parse_station_paths(self._files("weather"))

    def zone_files(self) -> DataFrame:
        area_id = regexp_extract("path", _MAP_PATH, 1).try_cast("bigint")
        files_df = self._files("zones").select(
            area_id.alias("area_id"), decode_utf8_content().alias("geojson")
        )
        return files_df.filter("area_id IS NOT NULL")

    def new_weather_files(self, files_per_batch: int | None = None) -> DataFrame:
        reader = self._spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
        return _parse_station_paths(
            reader.options(**stream_options(files_per_batch)).load(
                f"{self._root}/weather/*"
            )
        )

    def unstreamed_weather_files(self) -> DataFrame:
        return _parse_station_paths(
            list_empty_files(self._spark, [f"{self._root}/weather"])
        )

    def stray_files(self, source: str) -> DataFrame:
        path_pattern = _MAP_PATH if source == "zones" else _FETCH_PATH
        return (
            self._files(source).select("path").filter(~col("path").rlike(path_pattern))
        )

    def _files(self, source: str) -> DataFrame:
        folder = (
            self._export_dir
            if source == "export" and self._export_dir
            else f"{self._root}/{source}"
        )
        return read_files(self._spark, [folder])


def _parse_fetch_paths(
    files_df: DataFrame, id_column: str, site_column: str
) -> DataFrame:
    site_id, fetch_id, file_name = (
        regexp_extract("path", _FETCH_PATH, group) for group in (1, 2, 3)
    )
    parsed_df = files_df.select(
        fetch_id.try_cast("bigint").alias(id_column),
        site_id.try_cast("bigint").alias(site_column),
        file_name.alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        "content",
    )
    return parsed_df.dropna(subset=[id_column, site_column])


def _parse_station_paths(files_df: DataFrame) -> DataFrame:
    month = (
        regexp_extract("file_name", r"\d{4}-\d\d", 0)
        .try_cast("date")
        .alias("file_month")
    )
    return _parse_fetch_paths(files_df, "file_id", "station_id").select(
        "file_id", "station_id", month, "fetched_at", "content"
    )
