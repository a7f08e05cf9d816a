"""Run streaming queries until their backlog is processed."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run queries concurrently with the ``availableNow`` trigger and wait for all to finish."""
    queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
