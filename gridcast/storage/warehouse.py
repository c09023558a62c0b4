"""Access to the warehouse directory, which holds the tables that jobs read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.arguments import validate_choice, validate_count
from gridcast.checkpoints import new_scratch_path
from gridcast.schemas import AREA_SLOTS, TABLES, TableSpec
from gridcast.session import enable_skew_handling
from gridcast.sources.load_feed import LoadBounds
from gridcast.storage.table import DEFAULT_BUCKETS, GRAIN_PREFIX_LENGTHS, Table


class Warehouse:
    """A catalog of the tables stored under ``root``.

    A table with no commits is initialized from ``<data_dir>/<name>.parquet`` if that exists. This
    external data is read in place, without being copied or modified. New time series tables are
    partitioned by ``grain``; use ``"day"`` if rewriting a month on every refresh is too expensive.
    Tables that refreshes rewrite are also bucketed by area into ``buckets`` buckets. ``load_bounds``
    sets source-specific valid ranges for load readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        data_dir: str | None = None,
        grain: str = "month",
        buckets: int = DEFAULT_BUCKETS,
        load_bounds: LoadBounds | None = None,
    ) -> None:
        enable_skew_handling(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.data_dir = str(data_dir).rstrip("/") if data_dir else None
        self.grain = validate_choice("grain", grain, GRAIN_PREFIX_LENGTHS)
        self.buckets = validate_count("buckets", buckets, AREA_SLOTS)
        self.load_bounds = dict(load_bounds or {})

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create a warehouse that reads from ``data_dir`` and writes to the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"), data_dir)

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def table(self, name: str, buckets: int | None = None) -> Table:
        """Return the latest snapshot of a table. For a new table, ``buckets`` overrides the default bucket count."""
        external_path = (
            f"{self.data_dir}/{name}.parquet"
            if self.data_dir and name in TABLES
            else None
        )
        spec = TABLES.get(name, TableSpec())
        return Table(
            self.spark,
            self.path(name),
            spec,
            external_path,
            self.grain,
            buckets or self.buckets,
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the written rows."""
        return self.table(name).replace(df).rows
