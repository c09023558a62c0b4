"""Check that reading many small folders avoids per-folder overhead and packs small files into few tasks."""

from gridcast.sources.folders import read_flat_folders
from gridcast.storage import files


def test_small_files_are_read_with_few_tasks_and_one_filesystem_client(
    spark, tmp_path, monkeypatch
):
    area_ids = range(5 * spark.sparkContext.defaultParallelism)
    for area_id in area_ids:
        (tmp_path / str(area_id)).mkdir()
        for file_index in range(32):
            (tmp_path / str(area_id) / f"{file_index}.csv").write_text("x" * file_index)
    init_calls = []
    original_init = files.Files.__init__
    monkeypatch.setattr(
        files.Files, "__init__", lambda *args: init_calls.append(original_init(*args))
    )

    files_df = read_flat_folders(
        spark, [(area_id, f"{tmp_path}/{area_id}") for area_id in area_ids]
    )
    rows = files_df.selectExpr("content", "spark_partition_id() AS task").collect()
    assert len(rows) == 32 * len(area_ids) and len(init_calls) == 1
    assert len({row.task for row in rows if row.content}) <= len(area_ids) / 2


def test_find_all_matches_individual_lookups(spark, tmp_path):
    for name in ("a", "b c"):
        (tmp_path / name).mkdir()
    names = ("a", "a/", "/a", "b c", "a/..", "a/../a", "missing", "missing/a")
    paths = [
        f"{scheme}{tmp_path}/{name}"
        for scheme in ("", "file:", "file://")
        for name in names
    ]
    assert files.find_all(spark, paths) == {
        path: files.Files(spark, path).find(path) for path in paths
    }
