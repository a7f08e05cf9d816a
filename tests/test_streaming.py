"""Check that streaming results are independent of micro-batch boundaries and restarts."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    utc_timestamp,
    make_df,
    make_lake_df,
    make_messages_df,
    rows,
)
from vidlake.catalogue import QUERIES
from vidlake.entities import CHANNEL, COMMENT, ENTITIES, VIDEO
from vidlake.streaming import batch_log
from vidlake.streaming.comments import UniqueComments
from vidlake.streaming.sessions import CommenterSessions
from vidlake.streaming.snapshots import ChannelChanges, ViewGains

PARTS = 3


@pytest.fixture(autouse=True)
def short_volumes(monkeypatch):
    monkeypatch.setattr(batch_log, "BATCHES_PER_VOLUME", 2)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)], ids=["in_order", "reversed"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_batches_and_restarts_do_not_change_the_result(
    spark, awkward_data, tmp_path, name, order
):
    data_dir = tmp_path / "data"
    state_dir = tmp_path / "state"
    topics = [f"{entity.name}_messages.parquet" for entity in ENTITIES]
    for topic in topics:
        (data_dir / topic).mkdir(parents=True)
    shutil.copy(awkward_data / "channel_lake.parquet", data_dir)

    def write_batch(batch_index):
        for topic in topics:
            backlog = pq.read_table(awkward_data / topic).sort_by("msg_offset")
            batch_size = backlog.num_rows // PARTS
            batch = backlog.slice(order[batch_index] * batch_size, batch_size)
            pq.write_table(batch, data_dir / topic / f"{batch_index}.parquet")

    for batch_index in range(PARTS - 1):
        write_batch(batch_index)
        QUERIES[name](spark, str(data_dir), str(state_dir))
    # Simulate a crash after the last batch is written but before its checkpoint commit.
    for commit in (state_dir / "_progress" / "commits").glob(f"*{PARTS - 2}*"):
        commit.unlink()
    QUERIES[name](spark, str(data_dir), str(state_dir))

    write_batch(PARTS - 1)
    assert (
        assert_matches_sql(
            spark, QUERIES[name], data_dir, folder=str(state_dir)
        ).num_rows
        > 0
    )


def test_duplicates_are_dropped_unless_they_have_a_lower_offset(
    spark, folder, tmp_path
):
    topic = folder.topic(COMMENT)
    job = UniqueComments(spark, str(tmp_path / "state"))
    messages_df = make_messages_df(
        spark, [{"comment_id": "a", "text": text} for text in "xyz"]
    )
    for offset, expected_text, expected_count in [
        (1, "y", 1),
        (2, "y", 1),
        (0, "x", 2),
    ]:
        messages_df.filter(f"msg_offset = {offset}").write.parquet(topic.path, "append")
        assert rows(job.catch_up(topic.stream()), "text") == [(expected_text,)]
        assert job.deliveries.read().count() == expected_count


def test_snapshot_batch_writes_only_changed_view_gains(spark, folder, tmp_path):
    topic = folder.topic(VIDEO)
    job = ViewGains(spark, str(tmp_path / "state"))
    snapshots = [("a", 2, 20), ("a", 1, 10), ("a", 3, 35), ("a", 4, 36), ("b", 1, 5)]
    values = [
        {"video_id": v, "date": f"2024-01-0{d}", "view_count": n}
        for v, d, n in snapshots
    ]
    for batch_filter in ("msg_offset > 0", "msg_offset = 0"):
        make_messages_df(spark, values).filter(batch_filter).write.parquet(
            topic.path, "append"
        )
        gains_df = job.catch_up(topic.stream())
    assert rows(gains_df, "msg_offset", "view_gain") == [
        (0, None),
        (2, 15),
        (3, 1),
        (4, None),
    ]
    changelog = rows(job.gains.read().filter("batch = 1"), "msg_offset", "withdrawn")
    assert changelog == [(0, False), (1, True), (2, False), (2, True)]


def test_late_message_does_not_reprocess_intervening_days(spark, monkeypatch):
    history_df = make_df(
        spark, "time timestamp", [(utc_timestamp(n, 12),) for n in range(1, 21)]
    )
    batch_df = make_df(
        spark, "time timestamp", [(utc_timestamp(n),) for n in (2, 15, 16, 18)]
    )

    def get_affected_days():
        affected_df = history_df.filter(
            batch_log.DateRanges.covering(batch_df, "time").overlap("time")
        )
        return [ts.day for (ts,) in rows(affected_df)]

    assert get_affected_days() == [2, 15, 16, 18]
    monkeypatch.setattr(batch_log, "MAX_PERIODS", 2)
    assert get_affected_days() == [2, 15, 16, 17, 18]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, folder, tmp_path
):
    topic = folder.topic(COMMENT)
    original_conf = spark.conf.getAll
    topic.publish(make_messages_df(spark, [{"comment_id": "a"}]), "only")
    query = UniqueComments(spark, str(tmp_path / "state")).start(topic.stream())
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_late_comment_merges_two_sessions_in_running_stream(spark, folder, tmp_path):
    topic = folder.topic(COMMENT)
    job = CommenterSessions(spark, str(tmp_path / "state"))
    topic.create()
    query = job.start(topic.stream(), every="100 milliseconds")

    def publish_and_get_sessions(delivery_id, *timestamps):
        iso_timestamps = [ts.isoformat() for ts in timestamps]
        comments = [
            {"author": "a", "comment_id": ts, "published_at": ts}
            for ts in iso_timestamps
        ]
        topic.publish(make_messages_df(spark, comments), delivery_id)
        query.processAllAvailable()
        return rows(job.read(), "session_start", "session_end", "comments")

    try:
        start_times = [
            utc_timestamp(8, 10),
            utc_timestamp(8, 11),
            utc_timestamp(8, 11, 30, 0, 1),
        ]
        assert publish_and_get_sessions("first", *start_times) == [
            (ts, ts, 1) for ts in start_times
        ]
        assert publish_and_get_sessions(
            "late", utc_timestamp(8, 10, 30), utc_timestamp(8, 10)
        ) == [
            (utc_timestamp(8, 10), utc_timestamp(8, 11), 3),
            (start_times[2], start_times[2], 1),
        ]
    finally:
        query.stop()


def test_channel_baseline_persists_across_restarts(spark, folder, tmp_path):
    topic = folder.topic(CHANNEL)
    job = ChannelChanges(spark, str(tmp_path / "state"))
    for subscribers in (10, 20):
        baseline = {
            "channel_id": "c",
            "date": utc_timestamp(5).date(),
            "subscriber_count": subscribers,
        }
        job.set_baseline(make_lake_df(spark, CHANNEL, [baseline]))
    topic.publish(
        make_messages_df(spark, [{"channel_id": "c", "subscriber_count": "15"}]), "only"
    )
    assert rows(job.catch_up(topic.stream()), "subscriber_change") == [(5,)]
