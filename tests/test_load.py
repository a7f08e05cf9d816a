from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import utc_timestamp, day, make_df, make_messages_df, rows
from vidlake.entities import COMMENT, VIDEO
from vidlake.plans.load import load, replay
from vidlake.plans.queries import replay_videos_to_topic
from vidlake.sources.folder import DataFolder
from vidlake.sources.topics import KafkaTopic, from_kafka


@pytest.fixture
def send(spark, folder):
    def publish(delivery_id, *values):
        folder.topic(COMMENT).publish(make_messages_df(spark, values), delivery_id)

    return publish


def test_incremental_load_writes_each_message_once_to_its_load_day_partition(
    send, folder
):
    topic = folder.topic(COMMENT)
    lake = folder.lake(COMMENT)
    topic.create()
    load(topic, lake, day(7))
    assert lake.read().isEmpty()

    send("first", {"comment_id": "a"}, {"comment_id": "a"})
    load(topic, lake, day(8))
    initial_files = set(lake.read().inputFiles())
    send("second", {"comment_id": "late", "published_at": "2020-01-01T00:00:00Z"})
    load(topic, lake, day(10))
    load(topic, lake, day(11))

    assert rows(lake.read(), "comment_id", "day") == [("a", 8), ("a", 8), ("late", 10)]
    assert initial_files < set(lake.read().inputFiles())


def test_restart_before_checkpoint_commit_writes_no_duplicates(send, folder):
    topic = folder.topic(COMMENT)
    lake = folder.lake(COMMENT)
    send("only", {"comment_id": "a"})
    load(topic, lake, day(8))
    for commit in Path(lake.path, "_progress", "commits").iterdir():
        commit.unlink()
    load(topic, lake, day(9))
    assert rows(lake.read(), "comment_id", "day") == [("a", 8)]


def test_load_raises_on_missing_topic(folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load(folder.topic(COMMENT), folder.lake(COMMENT), day(8))


def test_publish_is_idempotent_and_offsets_increase_monotonically(send, folder):
    send("first", "a", "b")
    send("nothing")
    send("first", "again")
    send("second", "c")
    messages = rows(folder.topic(COMMENT).read(), "msg_offset", "value")
    assert [value for _, value in messages] == [b"a", b"b", b"c"]
    assert len({offset for offset, _ in messages}) == 3


def test_load_routes_valid_messages_to_lake_and_invalid_to_quarantine(
    spark, send, folder
):
    # The corrupted bytes are synthetic test data.
    send(
        "only",
        {"comment_id": "good", "like_count": "3"},
        b"\xff\x00",
        {"text": "no id"},
    )
    for _ in range(2):
        load(
            folder.topic(COMMENT),
            folder.lake(COMMENT),
            day(8),
            folder.quarantine(COMMENT),
        )
    assert rows(folder.lake(COMMENT).read(), "comment_id", "like_count") == [
        ("good", 3)
    ]
    assert rows(spark.read.parquet(folder.quarantine(COMMENT)), "reason", "value") == [
        ("missing_key", b'{"text": "no id"}'),
        ("not_object", b"\xff\x00"),
    ]


def test_replay_and_load_round_trip(spark, awkward_data, folder):
    source_lake = DataFolder(spark, str(awkward_data)).lake(VIDEO)
    replay(source_lake, folder.topic(VIDEO), "refill")
    load(folder.topic(VIDEO), folder.lake(VIDEO), day(10))
    assert rows(folder.lake(VIDEO).read(), *VIDEO.columns) == rows(
        source_lake.read(), *VIDEO.columns
    )


def test_replay_returns_one_single_line_message_per_row(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    columns = ["video_id", "date", "view_count"]
    replayed_df = replay_videos_to_topic(spark, data_dir)
    assert rows(replayed_df, *columns) == rows(
        DataFolder(spark, data_dir).lake(VIDEO).read(), *columns
    )
    assert not any("\n" in value for (value,) in rows(replayed_df, "value"))


def test_kafka_offsets_become_unique_across_partitions(spark):
    records = [
        (0, 5, utc_timestamp(1), b"a"),
        (1, 5, utc_timestamp(2), b"b"),
        (0, 6, utc_timestamp(3), b"c"),
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages = rows(from_kafka(make_df(spark, schema, records)))
    assert [row[1:] for row in messages] == [record[2:] for record in records]
    assert len({row[0] for row in messages}) == 3


def test_kafka_reader_defaults_to_earliest_offsets(spark, tmp_path):
    options = {"failOnDataLoss": "false"}
    topic = KafkaTopic(spark, "broker.example:9092", "videos", str(tmp_path), options)
    assert topic.reader_options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "videos",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "8",
    }
