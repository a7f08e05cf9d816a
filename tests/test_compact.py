from dataclasses import replace

import pytest

from tests.support import (
    SimulatedCrash,
    day,
    make_lake_df,
    make_messages_df,
    rows,
    inject_crash,
)
from vidlake import storage
from vidlake.entities import COMMENT
from vidlake.functions.partitions import PARTITION_COLUMNS
from vidlake.plans import compact as compaction
from vidlake.plans.compact import (
    CompactionError,
    compute_comment_checksums,
    compact,
    get_partition_stats,
)
from vidlake.plans.load import load
from vidlake.streaming.running import run_available_now


@pytest.fixture
def lake(spark, folder):
    """Create two load-date partitions of four files each, with duplicate rows and null rows."""
    input_rows = [{"comment_id": "same", "like_count": 1, "day": 5}] * 50 + [{"day": 6}]
    batch_df = make_lake_df(spark, COMMENT, input_rows).coalesce(1)
    for _ in range(4):
        batch_df.write.parquet(
            folder.lake(COMMENT).path, "append", partitionBy=PARTITION_COLUMNS
        )
    return folder.lake(COMMENT)


def test_compacts_each_partition_to_one_file_and_preserves_rows(lake):
    original_rows = rows(lake.read())
    checksums_df = compute_comment_checksums(lake, compact(lake))
    assert rows(checksums_df) == [
        (2024, 1, 5, 200, 1, 200, 4, 1),
        (2024, 1, 6, 4, 0, 0, 4, 1),
    ]
    assert rows(lake.read()) == original_rows


def test_splits_large_partition_by_file_size_and_skips_unselected_partitions(lake):
    [(partition_bytes,)] = rows(get_partition_stats(lake, (day(5), day(5))), "bytes")
    compact(lake, days=(day(5), day(5)), file_bytes=partition_bytes // 3 + 1)
    assert rows(get_partition_stats(lake), "day", "rows", "files") == [
        (5, 200, 3),
        (6, 4, 4),
    ]


def test_row_count_mismatch_leaves_partitions_unchanged(lake, monkeypatch):
    monkeypatch.setattr(compaction, "_one_task_per_file", lambda df, *_: df.distinct())
    with pytest.raises(CompactionError):
        compact(lake)
    assert rows(get_partition_stats(lake), "rows", "files") == [(4, 4), (200, 4)]


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_crash_at_any_move_preserves_existing_and_appended_rows(spark, lake, move):
    appended_df = make_lake_df(
        spark, COMMENT, [{"comment_id": "later", "day": n} for n in (5, 6)]
    )
    expected = rows(lake.read().union(appended_df))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, storage, "move", call=move)
        compact(lake)
    appended_df.write.parquet(lake.path, "append", partitionBy=PARTITION_COLUMNS)
    compact(lake)
    assert rows(lake.read()) == expected
    assert len(lake.read().inputFiles()) == 2


def test_incremental_loads_continue_after_in_place_compaction(spark, folder):
    topic = folder.topic(COMMENT)
    lake = folder.lake(COMMENT)

    def publish_and_load(comment_ids):
        for comment_id in comment_ids:
            topic.publish(
                make_messages_df(spark, [{"comment_id": comment_id}]), comment_id
            )
            load(topic, lake, day(5))

    publish_and_load("abc")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, storage, "move", call=2)
        compact(lake)
    publish_and_load("d")
    compact(lake)
    publish_and_load("e")
    assert rows(lake.read(), "comment_id") == [(comment_id,) for comment_id in "abcde"]
    assert len(lake.read().inputFiles()) == 2


def test_compacting_streaming_file_sink_requires_separate_output_path(
    spark, lake, tmp_path
):
    sink_lake = replace(lake, path=str(tmp_path / "logged"))
    stream_writer = (
        spark.readStream.schema(COMMENT.lake_schema).parquet(lake.path).writeStream
    )
    sink_options = {
        "path": sink_lake.path,
        "checkpointLocation": str(tmp_path / "progress"),
    }
    run_available_now(
        stream_writer.partitionBy(*PARTITION_COLUMNS).options(**sink_options)
    )
    with pytest.raises(ValueError, match="stream"):
        compact(sink_lake)

    archive = replace(lake, path=str(tmp_path / "archive"))
    compact(sink_lake, into=archive.path)
    assert rows(archive.read()) == rows(lake.read())
    assert len(archive.read().inputFiles()) == 2
