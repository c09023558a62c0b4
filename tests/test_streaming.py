"""Check that streams match batch results regardless of micro-batch boundaries, restarts and replays."""

import random
from itertools import starmap
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridcast.jobs.fact import FACT_TABLE
from gridcast.plans import staging
from gridcast.plans.fact import BUILT_COLUMNS
from gridcast.queries import fact_sql, serving_sql, streams_sql
from gridcast.queries.streams import CLIENT_CONNECTS_AT
from gridcast.storage.table import Table
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import VERSION_COLUMNS
from gridcast.streaming import derived, ingest, publish
from gridcast.streaming.live_tail import LiveTail
from tests.builders import HOUR, make_arrow_table, make_df, get_partition_names, values
from tests.compare import assert_same_rows, run_sql


class IncrementalInputs:
    """Write input tables in batches, restarting the stream for each batch."""

    def __init__(self, spark, folder: Path, monkeypatch):
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.source = Warehouse(spark, folder / "source", folder)

    def stream(self, name):
        return self.source.table(name).stream()

    def feed(self, start_stream, crash=True, **batches_by_table):
        """Process each batch. If ``crash`` is set, fail the last one after its first write to force a replay."""
        num_batches = len(next(iter(batches_by_table.values())))
        for batch_index in range(num_batches):
            for name, batches in batches_by_table.items():
                (self.folder / f"{name}.parquet").mkdir(exist_ok=True)
                pq.write_table(
                    batches[batch_index],
                    self.folder / f"{name}.parquet" / f"{batch_index}.parquet",
                )
            if crash and batch_index == num_batches - 1:
                self._crash(start_stream)
            start_stream().awaitTermination()

    def _crash(self, start_stream):
        original_publish = Table._publish

        def publish_then_fail(*args):
            original_publish(*args)
            raise RuntimeError("stopped for the test")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(Table, "_publish", publish_then_fail)
            start_stream().awaitTermination()


@pytest.fixture
def deliveries(spark, tmp_path, monkeypatch):
    return IncrementalInputs(spark, tmp_path, monkeypatch)


@pytest.fixture
def odd(spark, odd_dir):
    return Warehouse.over(spark, odd_dir)


def read_input_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def split_table(table, *positions):
    return [table[start:end] for start, end in zip((0, *positions), (*positions, None))]


def shuffle_with_lowest_ids_last(table, id_column):
    """Split into two random halves followed by the two lowest IDs, which supersede earlier rows."""
    sorted_table = table.sort_by(id_column)
    shuffled_table = sorted_table[2:].take(
        random.Random(0).sample(range(len(table) - 2), len(table) - 2)
    )
    return [*split_table(shuffled_table, len(shuffled_table) // 2), sorted_table[:2]]


def test_new_rows_and_latest_actuals(deliveries, odd, odd_dir):
    def start_streams():
        publish.publish_new_rows(deliveries.stream("stg_load"), odd).awaitTermination()
        return publish.publish_latest_actuals(deliveries.stream("stg_load"), odd)

    deliveries.feed(
        start_streams,
        stg_load=shuffle_with_lowest_ids_last(
            read_input_table(odd_dir, "stg_load"), "load_id"
        ),
    )
    assert_same_rows(
        publish.read_published_rows(odd), run_sql(streams_sql.PUBLISHED_ROWS, odd_dir)
    )
    assert_same_rows(
        odd.read("latest_actuals").drop(*VERSION_COLUMNS),
        run_sql(serving_sql.LATEST_ACTUALS, odd_dir),
    )


def test_table_stream_reads_appends_and_ignores_rewrites(spark, warehouse_with):
    warehouse = warehouse_with(stg_load=[(1, 1, CLIENT_CONNECTS_AT, 500.0)])
    for load_id in (2, 3):
        table = warehouse.table("stg_load")
        table.append(
            make_df(spark, "stg_load", [(load_id, 1, CLIENT_CONNECTS_AT, 600.0)])
        )
        publish.publish_new_rows(table.stream(), warehouse).awaitTermination()
        table.replace(table.read())
    assert values(publish.read_published_rows(warehouse), "load_id") == [1, 2, 3]


def test_load_ingest(deliveries, odd, odd_dir):
    feed = read_input_table(odd_dir, "load_feed")
    deliveries.feed(
        lambda: ingest.ingest_load(deliveries.stream("load_feed"), odd),
        load_feed=split_table(feed, 2, 10),
    )
    deduplicated_df = staging.deduplicate_readings(
        odd.read("stg_load"), "source", "inserted_at", "origin_id"
    )
    assert_same_rows(
        deduplicated_df.withColumnRenamed("origin_id", "feed_id"),
        run_sql(streams_sql.STAGING_AFTER_FEED, odd_dir),
    )
    ledger_df = odd.read("load_ingest_ledger")
    assert values(ledger_df, *ledger_df.columns) == [
        (0, 1, 0, 1),
        (1, 4, 2, 2),
        (2, 3, 2, 5),
    ]
    assert odd.table("stg_load").appended_since(0).count() == 8


def test_weather_ingest(deliveries, odd, odd_dir):
    batches = split_table(read_input_table(odd_dir, "weather_files"), 1)
    deliveries.feed(
        lambda: ingest.ingest_weather(deliveries.stream("weather_files"), odd),
        weather_files=batches,
    )
    assert_same_rows(
        odd.read("weather_ingest_ledger"), run_sql(streams_sql.WEATHER_LEDGER, odd_dir)
    )


def test_fact_refresh(spark, deliveries, odd, odd_dir):
    live_warehouse = Warehouse(spark, odd.path("live"))
    areas_df = odd.read("grid_areas")
    deliveries.feed(
        lambda: derived.start_fact_refresh_stream(
            deliveries.stream("stg_load"),
            deliveries.stream("stg_weather"),
            areas_df,
            live_warehouse,
        ),
        stg_load=shuffle_with_lowest_ids_last(
            read_input_table(odd_dir, "stg_load"), "load_id"
        ),
        stg_weather=shuffle_with_lowest_ids_last(
            read_input_table(odd_dir, "stg_weather"), "weather_id"
        ),
    )
    assert_same_rows(
        live_warehouse.read(FACT_TABLE).select(*BUILT_COLUMNS),
        run_sql(fact_sql.GOLD_FACT, odd_dir),
    )


def test_hourly_load(deliveries, odd, odd_dir):
    batches = split_table(read_input_table(odd_dir, "load_feed"), 3, 17)[::-1]
    deliveries.feed(
        lambda: derived.start_hourly_load_stream(deliveries.stream("load_feed"), odd),
        load_feed=batches,
    )
    assert_same_rows(odd.read("hourly_load"), run_sql(streams_sql.HOURLY_LOAD, odd_dir))


def start_error_stream(inputs, warehouse):
    predictions_df = inputs.stream("model_predictions")
    load_df = inputs.stream("stg_load")
    return derived.start_forecast_errors_stream(predictions_df, load_df, warehouse)


def test_forecast_errors(deliveries, odd, odd_dir):
    deliveries.feed(
        lambda: start_error_stream(deliveries, odd),
        model_predictions=shuffle_with_lowest_ids_last(
            read_input_table(odd_dir, "model_predictions"), "pred_id"
        ),
        stg_load=shuffle_with_lowest_ids_last(
            read_input_table(odd_dir, "stg_load"), "load_id"
        ),
    )
    assert_same_rows(
        odd.read("daily_forecast_errors"),
        run_sql(streams_sql.DAILY_FORECAST_ERRORS, odd_dir),
    )


def test_daily_error_is_deleted_when_only_prediction_is_superseded_by_null(
    deliveries, odd
):
    time = CLIENT_CONNECTS_AT
    run_metadata = (None, None, "H1", None, time)
    prediction_batches = [
        [(2, 1, time, 900.0, *run_metadata)],
        [(1, 1, time, None, *run_metadata)],
    ]
    deliveries.feed(
        lambda: start_error_stream(deliveries, odd),
        crash=False,
        model_predictions=[
            make_arrow_table("model_predictions", rows) for rows in prediction_batches
        ],
        stg_load=[
            make_arrow_table("stg_load", rows)
            for rows in ([(1, 1, time + 24 * HOUR, 950.0)], [])
        ],
    )
    assert (
        odd.table("daily_forecast_errors").version == 2
        and odd.read("daily_forecast_errors").isEmpty()
    )


@pytest.mark.parametrize("table", ["hourly_load", "daily_forecast_errors"])
def test_late_row_rewrites_only_affected_area_bucket(deliveries, odd, table):
    def start_stream():
        if table == "hourly_load":
            return derived.start_hourly_load_stream(deliveries.stream("load_feed"), odd)
        return start_error_stream(deliveries, odd)

    time = CLIENT_CONNECTS_AT
    batches = [
        [(area_id, area_id, time) for area_id in range(1, 13)],
        [(99, 1, time - HOUR)],
    ]
    row_builders = {
        "load_feed": lambda row_id, area_id, event_time: (
            row_id,
            area_id,
            "report",
            str(event_time),
            "900",
            time,
        ),
        "model_predictions": lambda row_id, area_id, event_time: (
            row_id,
            area_id,
            event_time,
            900.0,
            None,
            None,
            "H1",
            None,
            time,
        ),
        "stg_load": lambda row_id, area_id, event_time: (
            row_id,
            area_id,
            event_time + 24 * HOUR,
            950.0,
        ),
    }
    batches_by_table = {
        name: [make_arrow_table(name, starmap(make_row, batch)) for batch in batches]
        for name, make_row in row_builders.items()
    }
    deliveries.feed(start_stream, crash=False, **batches_by_table)
    files = odd.read(table).inputFiles()
    assert (
        len(get_partition_names(files)) == 4
        and len(get_partition_names(file for file in files if "v00000002" in file)) == 1
    )


def simulate_polling(rows, connected_at, num_polls):
    """Yield the messages a client would receive by polling every 30 seconds."""

    def get_visible_readings(area_id, as_of):
        inserted_rows = sorted(
            (row for row in rows if row[1] == area_id and row[5] <= as_of), reverse=True
        )
        return sorted({row[2]: row[0] for row in inserted_rows}.items())

    for area_id in {row[1] for row in rows}:
        history = [
            reading
            for reading in get_visible_readings(area_id, connected_at)
            if reading[0] >= connected_at - 24 * HOUR
        ]
        yield from (
            ("historical", load_id, connected_at) for _, load_id in history[:100]
        )
        cursor = connected_at
        for poll_time in (
            connected_at + poll * HOUR / 120 for poll in range(1, num_polls + 1)
        ):
            new_readings = [
                reading
                for reading in get_visible_readings(area_id, poll_time)
                if reading[0] > cursor
            ]
            yield from (
                ("live_actual", load_id, poll_time) for _, load_id in new_readings
            )
            cursor = new_readings[-1][0] if new_readings else cursor


def test_live_tail_matches_simulated_polling(deliveries, odd):
    rng = random.Random(4)
    connected_at = CLIENT_CONNECTS_AT
    rows = []
    for step, load_id in enumerate(rng.sample(range(900), 900), -500):
        event_time = connected_at + (step + rng.randint(-8, 8)) * HOUR / 20
        rows.append(
            (
                load_id,
                rng.choice([1, 1, 2]),
                event_time,
                700.0,
                None,
                connected_at + step * HOUR / 1200,
            )
        )
    tail = LiveTail(odd, connected_at)
    batches = split_table(make_arrow_table("stg_load", rows), 300, 505, 707)
    deliveries.feed(lambda: tail.start(deliveries.stream("stg_load")), stg_load=batches)
    tail.flush()
    tail.flush()
    expected = sorted(simulate_polling(rows, connected_at, 41))
    assert values(tail.messages(), "message_type", "load_id", "sent_at") == expected


@pytest.mark.parametrize(("count", "cuts"), [(1, ()), (2, ()), (4, (1, 2, 3))])
def test_first_poll_emits_all_rows_regardless_of_batch_boundaries(
    deliveries, odd, count, cuts
):
    connected_at = CLIENT_CONNECTS_AT
    second = HOUR / 3600
    offsets = [(7200, -60), (10, 20), (15, 25), (9000, 45)][:count]
    rows = [
        (
            event_offset,
            1,
            connected_at + event_offset * second,
            700.0,
            None,
            connected_at + insert_offset * second,
        )
        for event_offset, insert_offset in offsets
    ]
    tail = LiveTail(odd, connected_at)
    batches = split_table(make_arrow_table("stg_load", rows), *cuts)
    deliveries.feed(
        lambda: tail.start(deliveries.stream("stg_load")), crash=False, stg_load=batches
    )
    tail.flush()
    messages = values(tail.messages(), "message_type", "load_id", "sent_at")
    assert (
        messages == sorted(simulate_polling(rows, connected_at, 2))
        and len(messages) == count + 1
    )


def test_late_row_is_emitted_in_current_poll(deliveries, odd):
    connected_at = CLIENT_CONNECTS_AT
    tail = LiveTail(odd, CLIENT_CONNECTS_AT)
    on_time_rows = [(1, 1, connected_at + HOUR, 700.0, None, connected_at + HOUR)]
    late_rows = [
        (load_id, 2, connected_at + hours * HOUR, 700.0, None, connected_at)
        for load_id, hours in ((2, -1), (3, 1))
    ]
    batches = [make_arrow_table("stg_load", rows) for rows in (on_time_rows, late_rows)]
    deliveries.feed(
        lambda: tail.start(deliveries.stream("stg_load")), crash=False, stg_load=batches
    )
    tail.flush()
    assert values(tail.messages(), "load_id", "sent_at") == [
        (1, connected_at + HOUR),
        (3, connected_at + HOUR),
    ]
