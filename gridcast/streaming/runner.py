"""Start streaming queries. Checkpoints are stored in the warehouse, so a restarted query resumes where it stopped."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridcast.storage.warehouse import Warehouse


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    query_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``trigger_interval``, such as ``"30 seconds"``.

    Without an interval, the query processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option(
            "checkpointLocation", warehouse.path("stream_progress", query_name)
        )
        .trigger(**trigger)
        .start()
    )
