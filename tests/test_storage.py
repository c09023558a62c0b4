"""Test table storage: atomic writes, adoption of existing data, partition pruning and idempotent replays."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridcast.checkpoints import checkpoint_root, materialize
from gridcast.jobs import maintenance
from gridcast.storage.writes import insert_new, upsert_into
from tests.builders import make_df, ts, values

JANUARY = ts("2025-01-05")
LATER_IN_JANUARY = ts("2025-01-20")
FEBRUARY = ts("2025-02-05")
EXISTING_ROWS = [(10, 1, JANUARY, 500.0), (11, 1, FEBRUARY, 600.0)]


def make_load_df(spark, *rows):
    return make_df(
        spark, "area_id bigint, datetime timestamp_ntz, load_mw double", rows
    )


def test_appends_assign_increasing_ids_and_preserve_existing_data(
    spark, warehouse_with
):
    warehouse = warehouse_with(stg_load=EXISTING_ROWS)
    original_bytes = Path(warehouse.data_dir, "stg_load.parquet").read_bytes()
    warehouse.table("stg_load").append(
        make_load_df(spark, (2, JANUARY, 700.0), (3, FEBRUARY, 700.0)), "a"
    )
    warehouse.table("stg_load").append(make_load_df(spark, (4, JANUARY, 800.0)), "b")

    table = warehouse.table("stg_load")
    ids, loads_in_id_order = zip(*values(table.read(), "load_id", "load_mw"))
    assert len(set(ids)) == 5 and loads_in_id_order == (500, 600, 700, 700, 800)
    assert values(table.appended_since(0, "a"), "area_id") == [2, 3]
    assert values(table.appended_since(1), "area_id") == [4]
    assert values(table.read(["2025-02-28"]), "area_id") == [1, 3]
    assert Path(warehouse.data_dir, "stg_load.parquet").read_bytes() == original_bytes


def test_write_result_is_unaffected_by_later_writes(spark, warehouse_with):
    table = warehouse_with().table("stg_load")
    write_result = table.append(
        make_load_df(spark, (2, JANUARY, 700.0), (3, FEBRUARY, 700.0))
    )
    table.replace(make_load_df(spark, (4, JANUARY, 800.0)), ["2025-01-05"])
    assert (values(write_result.rows, "area_id"), values(table.read(), "area_id")) == (
        [2, 3],
        [3, 4],
    )


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse_with, write):
    warehouse = warehouse_with()
    warehouse.publish("numbers", spark.range(3))
    failing_df = spark.range(0, 1000, 1, 8).selectExpr(
        "IF(id = 999, raise_error('stop'), id) AS id"
    )
    with pytest.raises(PySparkException):
        getattr(warehouse.table("numbers"), write)(failing_df)
    assert values(warehouse.read("numbers"), "id") == [0, 1, 2]


def test_reads_are_snapshot_isolated_and_stale_writer_fails(spark, warehouse_with):
    warehouse = warehouse_with()
    snapshot_df = warehouse.publish("numbers", spark.range(1))
    stale_table = warehouse.table("numbers")
    warehouse.publish("numbers", snapshot_df.selectExpr("id + 5 AS id"))
    with pytest.raises(FileExistsError):
        stale_table.append(spark.range(9))
    assert (values(snapshot_df, "id"), values(warehouse.read("numbers"), "id")) == (
        [0],
        [5],
    )


@pytest.mark.parametrize(("grain", "untouched_files"), [("month", 1), ("day", 2)])
def test_upsert_rewrites_only_affected_partitions(
    spark, warehouse_with, grain, untouched_files
):
    table = warehouse_with(grain).table("fact_energy_weather")
    upsert_into(
        table,
        make_load_df(
            spark, (1, JANUARY, 1.0), (1, LATER_IN_JANUARY, 2.0), (1, FEBRUARY, 3.0)
        ),
    )
    files_before = set(table.read().inputFiles())
    upsert_into(table, make_load_df(spark, (1, JANUARY, 4.0)))
    assert len(files_before & set(table.read().inputFiles())) == untouched_files
    assert values(table.read(), "load_mw", "created_in", "updated_in") == [
        (2, 1, 1),
        (3, 1, 1),
        (4, 1, 2),
    ]


def test_overwriting_partition_of_existing_data_preserves_other_partitions(
    warehouse_with,
):
    table = warehouse_with(stg_load=EXISTING_ROWS).table("stg_load")
    table.replace(
        table.read(["2025-01-01"]).withColumn("load_mw", lit(1.0)), ["2025-01-01"]
    )
    assert values(table.read(), "load_id", "load_mw") == [(10, 1.0), (11, 600.0)]


def test_replayed_insert_is_idempotent_and_reports_original_count(
    spark, warehouse_with
):
    table = warehouse_with(stg_load=EXISTING_ROWS).table("stg_load")
    batch_df = make_load_df(spark, (1, JANUARY, 999.0), (2, JANUARY, 700.0))
    assert [
        insert_new(table, batch_df, "feed", token).count for token in (0, 0, 1)
    ] == [1, 1, 0]
    assert values(table.read(), "load_mw") == [500, 600, 700]


def test_append_once_is_idempotent_after_intervening_batches(spark, warehouse_with):
    warehouse = warehouse_with()
    batches = [("a", 1), ("b", 2), ("none", 0), ("a", 7), ("none", 7)]
    counts = [
        warehouse.table("numbers").append_once(spark.range(size), "job", token).count
        for token, size in batches
    ]
    assert counts == [1, 2, 0, 1, 0] and warehouse.read("numbers").count() == 3


def test_expired_versions_can_be_deleted_after_compaction(spark, warehouse_with):
    warehouse = warehouse_with()
    table = warehouse.table("stg_load")
    for area_id, time in enumerate([FEBRUARY, JANUARY, JANUARY, LATER_IN_JANUARY]):
        table.append(make_load_df(spark, (area_id, time, 500.0)))
    rows_before = values(table.read(), "load_id", "area_id")
    assert (
        values(
            maintenance.compact_table(warehouse, "stg_load", keep_versions=2), "folder"
        )
        == []
    )
    assert warehouse.table("stg_load").only_appended_since(0)

    expired_folders = values(
        maintenance.compact_table(warehouse, "stg_load", keep_versions=1), "folder"
    )
    assert [Path(folder).name for folder in expired_folders] == [
        "v00000002",
        "v00000003",
        "v00000004",
    ]
    for folder in expired_folders:
        shutil.rmtree(folder)
    table = warehouse.table("stg_load")
    assert (
        values(table.read(), "load_id", "area_id") == rows_before
        and len(table.read().inputFiles()) == 2
    )
    assert table.only_appended_since(4) and not table.only_appended_since(1)
    with pytest.raises(FileNotFoundError, match="lost versions"):
        table.appended_since(1)


def test_materialize_releases_shuffle_and_keeps_both_dataframes_usable(spark):
    def get_shuffle_ids():
        shuffle_ids = (
            spark.sparkContext._jsc.sc()
            .env()
            .mapOutputTracker()
            .shuffleStatuses()
            .keys()
        )
        return set(shuffle_ids.mkString(" ").split())

    sums_df = spark.range(100).groupBy(col("id") % 2).agg(F.sum("id").alias("sum"))
    shuffle_ids_before = get_shuffle_ids()
    materialized_df = materialize(sums_df)
    assert get_shuffle_ids() <= shuffle_ids_before
    assert (
        sorted(row.sum for row in sums_df.collect())
        == values(materialized_df, "sum")
        == [2450, 2500]
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
