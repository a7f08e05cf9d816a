"""Tests for imports, purges and mart refreshes, including crash recovery."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import concat, concat_ws, explode, lit, sequence, sha2

from tests.support import (
    SimulatedCrash,
    utc_timestamp,
    day,
    make_df,
    make_lake_df,
    make_messages_df,
    rows,
    inject_crash,
)
from vidlake import storage
from vidlake.entities import CHANNEL, COMMENT, ENTITIES, VIDEO
from vidlake.functions.partitions import PARTITION_COLUMNS
from vidlake.marts.channel_days import refresh_mart
from vidlake.plans.load import load
from vidlake.plans.promote import import_int32_lake, promote
from vidlake.plans.purge import purge_untracked
from vidlake.sources.lake import Lake
from vidlake.sources.notes import MetadataLog


def test_import_is_idempotent_and_survives_later_loads(
    spark, folder, warehouse, tmp_path
):
    schema = (
        "video_id string, view_count int, date timestamp, year int, month int, day int"
    )
    legacy_path = str(tmp_path / "old")
    lake = folder.lake(VIDEO)
    legacy_rows = [("old", 7, utc_timestamp(n), 2024, 1, n) for n in (5, 5, 6)]
    make_df(spark, schema, legacy_rows).write.parquet(
        legacy_path, partitionBy=PARTITION_COLUMNS
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, storage, "move_files", call=2)
        import_int32_lake(legacy_path, lake, warehouse)
    import_int32_lake(legacy_path, lake, warehouse)

    folder.topic(VIDEO).publish(make_messages_df(spark, [{"video_id": "new"}]), "only")
    load(folder.topic(VIDEO), lake, day(6))
    promote(lake, warehouse, day(6))
    import_int32_lake(legacy_path, lake, warehouse)
    expected = [
        ("new", None, 6),
        ("old", day(5), 5),
        ("old", day(5), 5),
        ("old", day(6), 6),
    ]
    for stored_df in (lake.read(), warehouse.read_entity(VIDEO)):
        assert rows(stored_df, "video_id", "date", "day") == expected


def test_purge_retains_video_ownership_after_crash_before_comments(
    spark, folder, warehouse
):
    rows_by_entity = {
        CHANNEL: [("kept", None, 5), ("KEPT", None, 6)],
        VIDEO: [("kept", "both", 5), ("off", "both", 5), ("off", "theirs", 5)],
        COMMENT: [(None, "both", 5), (None, "theirs", 5), (None, None, 6)],
    }
    lakes = {entity: folder.lake(entity) for entity in ENTITIES}
    for entity, lake in lakes.items():
        records = [
            dict(zip(("channel_id", "video_id", "day"), row))
            for row in rows_by_entity[entity]
        ]
        lake.land(make_lake_df(spark, entity, records), "start")
        warehouse.overwrite_days(entity, lake.read(), [day(5), day(6)])
    tracked_df = make_df(spark, "channel_id string", [("kept",), ("kept",)])
    untouched_files = {
        file for file in lakes[COMMENT].read().inputFiles() if "day=6" in file
    }
    original_exchange_days = Lake.exchange_days

    def crash_on_comments(lake, *args):
        if lake.entity is COMMENT:
            raise SimulatedCrash
        original_exchange_days(lake, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Lake, "exchange_days", crash_on_comments)
        purge_untracked(tracked_df, lakes, warehouse)
    assert rows(
        purge_untracked(tracked_df, lakes, warehouse).drop("year", "month")
    ) == [
        ("channel", 5, 0, 1, 1, 1),
        ("comment", 5, 1, 1, 1, 0),
        ("comment", 6, 0, 1, 1, 0),
        ("video", 5, 0, 1, 1, 1),
    ]
    assert untouched_files < set(lakes[COMMENT].read().inputFiles())
    assert set(
        rows(purge_untracked(tracked_df.limit(0), lakes, warehouse), "rows_deleted")
    ) == {(0,)}


def scratch_bytes(spark):
    """Return the session's total shuffle write and the shared folder's size, in bytes."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    shuffle_bytes = context.statusStore().executorList(True).head().totalShuffleWrite()
    return shuffle_bytes, storage.folder_size(spark, storage.shared_folder(spark))


def test_purge_does_not_shuffle_or_copy_retained_rows_to_scratch(
    spark, folder, warehouse
):
    channel_loads = [("kept", 5), ("off", 5), ("kept", 6), ("off", 6), ("off", 7)]
    records = [
        {"channel_id": name, "video_id": name, "day": load_day}
        for name, load_day in channel_loads
    ]
    # Synthetic, incompressible descriptions that total 5 MB across the retained rows.
    description = concat(
        *(sha2(concat_ws("-", "id", "day", lit(n)), 512) for n in range(10))
    )
    copy_id = explode(sequence(lit(1), lit(2000)))
    videos_df = make_lake_df(spark, VIDEO, records).withColumn("id", copy_id)
    lake = folder.lake(VIDEO)
    lake.land(videos_df.withColumn("description", description), "start")
    warehouse.overwrite_days(VIDEO, lake.read(), [day(5), day(6), day(7)])
    expected = rows(lake.read().filter("channel_id = 'kept'"))

    baseline_bytes = scratch_bytes(spark)
    purge_untracked(
        make_df(spark, "channel_id string", [("kept",)]), {VIDEO: lake}, warehouse
    )
    assert (
        max(
            after - before
            for after, before in zip(scratch_bytes(spark), baseline_bytes)
        )
        < 500_000
    )
    assert rows(lake.read()) == rows(warehouse.read_entity(VIDEO)) == expected


def test_refresh_rewrites_only_changed_dates(spark, warehouse):
    def make_lake_dfs(*comments):
        records = [
            {
                "channel_id": "c",
                "comment_id": comment_id,
                "published_at": utc_timestamp(date),
                "day": load_day,
            }
            for comment_id, date, load_day in comments
        ]
        return {
            entity: make_lake_df(spark, entity, records if entity is COMMENT else [])
            for entity in ENTITIES
        }

    table = warehouse.versioned("channel_days")
    initial_comments = [("a", 1, 5), ("b", 2, 5)]
    refresh_mart(make_lake_dfs(*initial_comments), table)
    first_version = table.current()
    updated_dfs = make_lake_dfs(*initial_comments, ("b", 3, 5))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, MetadataLog, "add")
        refresh_mart(updated_dfs, table)
    assert rows(table.read(), "date", "comments") == [(day(1), 1), (day(2), 1)]

    table = replace(table, database=f"test_{storage.unique_name()}")
    assert rows(refresh_mart(updated_dfs, table), "date", "comments") == [
        (day(1), 1),
        (day(3), 1),
    ]
    second_version = table.current()
    assert second_version.dates == {
        "2024-01-01": first_version.folder,
        "2024-01-03": second_version.folder,
    }
    refresh_mart(updated_dfs, table)
    assert table.current() == second_version
    assert rows(
        refresh_mart(make_lake_dfs(("b", 2, 5)), table), "date", "comments"
    ) == [(day(2), 1)]
