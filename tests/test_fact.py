"""Fact table tests: incremental refreshes match a full build, rewrite only affected partitions, and preserve enrichments."""

import random
from datetime import date

import pytest

from gridcast.jobs import fact as fact_jobs
from gridcast.plans import fact
from gridcast.storage.table import Table
from tests.builders import (
    HOUR,
    make_load_rows,
    make_df,
    get_partition_names,
    ts,
    values,
    make_weather_rows,
)
from tests.compare import assert_same_rows

START = ts("2024-10-01")
AREAS = [(1, "a", 7, "UTC"), (2, "b", 7, "UTC"), (3, "c", None, "UTC")]


@pytest.mark.parametrize(
    ("lag_mode", "align"), [("rows", "exact"), ("rows", "hour"), ("clock", "exact")]
)
def test_incremental_refresh_with_late_rows_matches_full_build(
    spark, warehouse_with, lag_mode, align
):
    sparse_rows = make_load_rows(3, START, 2400)[::11]
    revised_rows = [
        (-row[0], *row[1:3], row[3] + 1)
        for row in make_load_rows(1, START, 2400)[::700]
    ]
    irregular_rows = [
        (7, 2, START + 30.5 * HOUR, 900.0),
        (8, 1, START - 900 * HOUR, 901.0),
    ]
    load_rows = [
        *make_load_rows(1, START, 2400),
        *make_load_rows(2, START, 300),
        *sparse_rows,
    ]
    weather_rows = make_weather_rows(7, START, 2000)
    for rows in (load_rows, weather_rows):
        random.Random(1).shuffle(rows)

    warehouse = warehouse_with(
        stg_load=load_rows[6:], stg_weather=weather_rows[4:], grid_areas=AREAS
    )
    fact_jobs.build(warehouse, lag_mode=lag_mode, align=align)
    for late_load, late_weather in [
        (load_rows[:3] + irregular_rows, weather_rows[:4]),
        (load_rows[3:6] + revised_rows, []),
    ]:
        warehouse.table("stg_load").append(make_df(spark, "stg_load", late_load))
        warehouse.table("stg_weather").append(
            make_df(spark, "stg_weather", late_weather)
        )
        fact_df = fact_jobs.refresh(warehouse).select(*fact.BUILT_COLUMNS)
        source_dfs = map(warehouse.read, ("stg_load", "stg_weather", "grid_areas"))
        assert_same_rows(fact_df, fact.build_fact(*source_dfs, lag_mode, align))


def test_late_row_changes_only_itself_and_next_168_rows_and_preserves_enrichments(
    spark, warehouse_with
):
    load_rows = make_load_rows(1, START, 2400)
    late_row = load_rows.pop(1000)
    warehouse = warehouse_with(
        stg_load=load_rows,
        grid_areas=AREAS,
        holiday_dates=[(date(2024, 11, 13), "Fair")],
        geo_land_use=[(1, 1, "a", "Urban", 10, 0.4, 0.1)],
    )
    fact_jobs.apply_holidays(warehouse)
    initial_files = set(fact_jobs.apply_land_use(warehouse).inputFiles())
    warehouse.table("stg_load").append(make_df(spark, "stg_load", [late_row]))

    fact_df = fact_jobs.refresh(warehouse)
    changed_times = values(fact_df.filter("action != 'kept'"), "datetime")
    assert (changed_times[0], changed_times[-1]) == (
        late_row[2],
        late_row[2] + 168 * HOUR,
    )
    assert (
        fact_df.filter(
            "action = 'updated' AND is_holiday AND commercial_area_pct = 0.4"
        ).count()
        == 24
    )
    assert all("2024-11" in path for path in initial_files ^ set(fact_df.inputFiles()))
    assert fact_jobs.refresh(warehouse).filter("action != 'kept'").isEmpty()

    assert set(fact_jobs.apply_holidays(warehouse).inputFiles()) == set(
        fact_df.inputFiles()
    )
    enriched_df = fact_jobs.apply_land_use(warehouse)
    assert set(values(enriched_df, "commercial_area_pct")) == {0.4}
    assert all(
        "2024-11" in path for path in initial_files ^ set(enriched_df.inputFiles())
    )


def test_refresh_scope_spans_one_week_before_and_after_changed_day(spark):
    load_df = make_df(
        spark,
        "stg_load",
        make_load_rows(1, START, 2400) + make_load_rows(2, START, 2400),
    )
    changed_days_df = make_df(
        spark, "area_id bigint, day date", [(1, date(2024, 11, 15))]
    )
    scope_df = fact.compute_refresh_scope(
        fact.count_rows_per_day(load_df), changed_days_df
    )
    expected = [(1, date(2024, 11, day), day >= 15) for day in range(8, 23)]
    assert values(scope_df, "area_id", "day", "is_affected") == expected


def test_late_row_refresh_reads_and_rewrites_only_affected_partition(
    spark, warehouse_with, monkeypatch
):
    load_rows = [
        row for area_id in range(1, 9) for row in make_load_rows(area_id, START, 2200)
    ]
    late_rows = [load_rows.pop(1050), load_rows.pop(1050)]
    warehouse = warehouse_with(stg_load=load_rows)
    initial_files = set(fact_jobs.build(warehouse).inputFiles())
    fact_jobs.get_daily_row_counts(warehouse)

    scanned_files, original_read = set(), Table.read

    def spy_read(table, labels=None):
        df = original_read(table, labels)
        scanned_files.update(
            df.inputFiles() if table.name == fact_jobs.FACT_TABLE else ()
        )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        patch.setattr(fact_jobs, "changes_since", lambda *_: None)
        for row in late_rows:
            warehouse.table("stg_load").append(make_df(spark, "stg_load", [row]))
            fact_jobs.refresh(warehouse)
    fact_df = warehouse.read(fact_jobs.FACT_TABLE)
    assert len(get_partition_names(initial_files)) > 6
    assert len(get_partition_names(scanned_files)) == 1 and get_partition_names(
        initial_files ^ set(fact_df.inputFiles())
    ) == get_partition_names(scanned_files)
    assert_same_rows(
        fact_jobs.get_daily_row_counts(warehouse), fact.count_rows_per_day(fact_df)
    )


def test_refresh_reflects_restored_staging_table(spark, warehouse_with):
    load_rows = make_load_rows(1, START, 1000)
    warehouse = warehouse_with(
        stg_load=load_rows[:800], holiday_dates=[(date(2024, 11, 2), "Fair")]
    )
    fact_jobs.apply_holidays(warehouse)
    fact_jobs.get_daily_row_counts(warehouse)
    warehouse.publish("stg_load", make_df(spark, "stg_load", load_rows[750:]))

    fact_df = fact_jobs.refresh(warehouse)
    rebuilt_df = fact.build_fact(
        *map(warehouse.read, ("stg_load", "stg_weather", "grid_areas"))
    ).drop("is_holiday")
    assert_same_rows(fact_df.select(*rebuilt_df.columns), rebuilt_df)
    assert fact_df.count() == 250 and fact_df.filter("is_holiday").count() == 24
    assert_same_rows(
        fact_jobs.get_daily_row_counts(warehouse), fact.count_rows_per_day(fact_df)
    )


def test_merge_overwrites_computed_columns_even_with_null_and_preserves_enrichments(
    spark, warehouse_with
):
    schema = "area_id bigint, datetime timestamp_ntz, load_mw double, temp_c double, is_holiday boolean"
    existing_rows = [
        (1, START, 500.0, 10.0, True, 0.4),
        (2, START, 600.0, 11.0, True, 0.4),
    ]
    batch_df = make_df(
        spark, schema, [(2, START, 650.0, None, False), (3, START, 700.0, 12.0, False)]
    )
    warehouse = warehouse_with()
    fact_jobs.merge(
        warehouse,
        make_df(spark, f"{schema}, commercial_area_pct double", existing_rows),
    )
    first_merge_df, second_merge_df = (
        fact_jobs.merge(warehouse, batch_df) for _ in range(2)
    )
    assert values(
        first_merge_df,
        "load_mw",
        "action",
        "temp_c",
        "is_holiday",
        "commercial_area_pct",
    ) == [
        (500, "kept", 10, True, 0.4),
        (650, "updated", None, True, 0.4),
        (700, "inserted", 12, False, None),
    ]
    assert_same_rows(first_merge_df.drop("action"), second_merge_df.drop("action"))
