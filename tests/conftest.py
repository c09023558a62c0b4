import os
from pathlib import Path

import pytest

from gridcast.session import build_session
from gridcast.storage.warehouse import Warehouse
from tests.builders import write_snapshot
from tests.odd_rows import make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Toronto",
        "spark.driver.memory": "6g",
        # Compilation dominates the suite's thousands of tiny jobs, so cache generated code and limit JIT optimization.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_with(spark, tmp_path_factory):
    """Return a factory for warehouses seeded with the given rows. All other input tables are empty."""

    def make_warehouse(grain="month", load_bounds=None, **tables):
        data_dir = write_snapshot(tmp_path_factory.mktemp("data"), **tables)
        return Warehouse(
            spark,
            tmp_path_factory.mktemp("warehouse"),
            data_dir,
            grain,
            load_bounds=load_bounds,
        )

    return make_warehouse
