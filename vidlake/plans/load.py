"""Load: ingest a topic into the lake, or replay the lake into a topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.functions import isnotnull, isnull, lit

from vidlake.functions.times import utc_day
from vidlake.operators.messages import decode, encode, validate
from vidlake.sources.lake import Lake
from vidlake.sources.topics import MESSAGE_SCHEMA, Topic
from vidlake.streaming.running import run_available_now

QUARANTINE_SCHEMA = f"entity string, {MESSAGE_SCHEMA}, reason string"


def load(
    topic: Topic,
    lake: Lake,
    run_date: dt.date | None = None,
    quarantine: str | None = None,
) -> None:
    """Append all messages that have not been loaded yet to the lake, then stop.

    Rows are written to the ``run_date`` partition regardless of age. Without a run date, they are
    partitioned by the UTC day the topic received them. Unparseable messages are loaded as nulls. If
    ``quarantine`` is set, invalid messages go there instead, with their raw bytes and a reason.
    """
    entity = lake.entity
    load_day = utc_day("received_at") if run_date is None else lit(run_date)
    if quarantine is None:
        run_available_now(lake.writer(decode(topic.stream(), entity), load_day))
        return

    validated = validate(topic.stream(), entity)
    rejected = validated.filter(isnotnull("reason")).select(
        lit(entity.name).alias("entity"), "msg_offset", "received_at", "value", "reason"
    )
    # Each sink has its own checkpoint, so either can fail and resume without the other reprocessing.
    quarantine_writer = rejected.writeStream.format("parquet").options(
        path=quarantine, checkpointLocation=f"{quarantine}/_progress"
    )
    run_available_now(
        lake.writer(validated.filter(isnull("reason")), load_day), quarantine_writer
    )


def replay(lake: Lake, topic: Topic, delivery: str) -> None:
    """Publish every lake row as a message that round-trips to the same values when loaded."""
    topic.publish(encode(lake.read(), lake.entity), delivery)
