"""A live client feed that emits recent history on connection, then polls every 30 seconds.

Rows are assigned to polls by ``inserted_at``, so the output is independent of batch size as long as
rows arrive in that order. A poll is closed and emitted once a row from a later poll arrives.
Late rows whose poll has already closed are assigned to the currently open poll.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from gridcast.checkpoints import materialize_with_metrics
from gridcast.functions.clock import timestamp_lit, plus_seconds, seconds_between
from gridcast.operators.picking import first_per_key
from gridcast.operators.series import with_preceding_max
from gridcast.plans.actuals import HISTORY_TAIL, get_history_tail
from gridcast.storage.table import Table
from gridcast.storage.warehouse import Warehouse
from gridcast.streaming.runner import start

POLL_SECONDS = 30

_READING_COLUMNS = ("area_id", "datetime", "load_id", "load_mw")


@dataclass(frozen=True)
class LiveTail:
    """A single client's feed. Messages and state are stored in tables prefixed with ``client``.

    Polls are numbered from 1; poll 0 is the initial connection. The state table holds the rows of the
    open poll, plus one cursor row per area with only ``area_id`` and ``datetime`` set.
    """

    warehouse: Warehouse
    connected_at: datetime
    client: str = "live_tail"

    def start(
        self, load_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        is_recent = col("datetime") >= timestamp_lit(self.connected_at - HISTORY_TAIL)
        poll = ceil(
            seconds_between(timestamp_lit(self.connected_at), col("inserted_at"))
            / POLL_SECONDS
        ).cast("bigint")
        readings_df = load_df.filter(is_recent & col("inserted_at").isNotNull()).select(
            *_READING_COLUMNS, poll.alias("poll")
        )
        return start(
            readings_df.writeStream.foreachBatch(self._advance),
            self.warehouse,
            self.client,
            trigger_interval,
        )

    def flush(self) -> None:
        """Close and emit the open poll. Call this after the stream has stopped and the poll interval has elapsed."""
        state_table = self._state()
        if state_table.exists:
            open_poll = max(state_table.notes["open_poll"], 1) + 1
            self._answer(
                state_table.read(),
                open_poll,
                state_table.notes["batch_id"],
                ("flush", open_poll),
            )

    def messages(self) -> DataFrame:
        return self.warehouse.read(f"{self.client}_messages")

    def _state(self) -> Table:
        return self.warehouse.table(f"{self.client}_state")

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self._state()
        if state_table.notes.get("batch_id") == batch_id:
            return
        open_poll = state_table.notes.get("open_poll", 0)
        df = batch_df.withColumn("poll", greatest("poll", lit(open_poll)))
        df, metrics = materialize_with_metrics(
            df.unionByName(state_table.read()) if state_table.exists else df,
            poll=F.max("poll"),
        )
        self._answer(df, metrics["poll"] or open_poll, batch_id, ("batch", batch_id))

    def _answer(
        self,
        df: DataFrame,
        open_poll: int,
        batch_id: int,
        idempotency_key: tuple[str, int],
    ) -> None:
        """Emit messages for all polls before ``open_poll``, then persist the new state."""
        is_initial_poll = (col("poll") == 0) & lit(open_poll > 0)
        history_df = get_history_tail(
            df.filter(is_initial_poll), self.connected_at
        ).withColumn("sent_at", self._time_of(0))
        # The initial connection doesn't advance cursors, so its rows are reprocessed as part of poll 1.
        df = df.withColumn("poll", when(is_initial_poll, 1).otherwise(col("poll")))
        df = (
            df.filter(col("datetime") > timestamp_lit(self.connected_at))
            if open_poll
            else df
        )
        is_open = col("poll").eqNullSafe(open_poll)
        closed_df = df.filter(~is_open)
        messages_df = _to_messages(history_df, "historical").unionByName(
            _to_messages(self._live(closed_df), "live_actual")
        )
        self.warehouse.table(f"{self.client}_messages").append_once(
            messages_df, *idempotency_key
        )

        cursors_df = closed_df.groupBy("area_id").agg(
            F.max("datetime").alias("datetime")
        )
        state_df = df.filter(is_open).unionByName(cursors_df, allowMissingColumns=True)
        self._state().replace(
            state_df, notes={"batch_id": batch_id, "open_poll": open_poll}
        )

    def _live(self, df: DataFrame) -> DataFrame:
        """Return rows newer than their area's cursor, which is the latest timestamp seen in earlier polls."""
        is_cursor = col("load_id").isNull()
        sent_at = self._time_of(when(is_cursor, 0).otherwise(col("poll")))
        timestamped_df = df.withColumn("sent_at", sent_at)
        polls_df = timestamped_df.groupBy("area_id", "sent_at").agg(
            F.max("datetime").alias("newest")
        )
        cursors_df = with_preceding_max(
            polls_df, ["area_id"], "sent_at", col("newest"), "cursor"
        )
        deduplicated_df = first_per_key(
            timestamped_df.filter(~is_cursor),
            ["area_id", "sent_at", "datetime"],
            "load_id",
        )
        return deduplicated_df.join(cursors_df, ["area_id", "sent_at"]).filter(
            "cursor IS NULL OR datetime > cursor"
        )

    def _time_of(self, poll: Column | int) -> Column:
        return plus_seconds(timestamp_lit(self.connected_at), poll * POLL_SECONDS)


def _to_messages(df: DataFrame, message_type: str) -> DataFrame:
    return df.select(
        lit(message_type).alias("message_type"), *_READING_COLUMNS, "sent_at"
    )
