"""Tests for warehouse promotion, rebuilds, upserts and SQL access."""

from dataclasses import replace

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import col, raise_error, rand, when

from tests.support import day, make_df, make_lake_df, make_messages_df, rows, settings
from vidlake.entities import COMMENT, VIDEO
from vidlake.functions.partitions import PARTITION_COLUMNS
from vidlake.marts.questions import run_query, register_warehouse
from vidlake.plans import upsert
from vidlake.plans.promote import promote, rebuild
from vidlake.sources import versions
from vidlake.storage import unique_name


def make_snapshot(video_id, views, load_day=5, date=5, **extra_fields):
    return {
        "video_id": video_id,
        "view_count": views,
        "day": load_day,
        "date": day(date),
        **extra_fields,
    }


def make_failing_df(df):
    """Return a copy of the DataFrame that raises an error when evaluated."""
    failing_col = when(rand() >= 0, raise_error("stopped")).cast("bigint")
    return df.repartition(2).withColumn("view_count", failing_col)


def read_stored_videos(warehouse):
    return rows(warehouse.read_entity(VIDEO), "day", "video_id", "view_count")


@pytest.fixture
def lake(spark, folder):
    snapshots = [
        make_snapshot("a", 1),
        make_snapshot("a", 2),
        make_snapshot(None, 3, 6),
        make_snapshot("a", 4, 7),
    ]
    make_lake_df(spark, VIDEO, snapshots).write.parquet(
        folder.lake(VIDEO).path, partitionBy=PARTITION_COLUMNS
    )
    return folder.lake(VIDEO)


def test_promote_is_idempotent_and_preserves_other_partitions(lake, warehouse):
    assert [promote(lake, warehouse, day(n)) for n in (5, 6, 5, 20)] == [2, 1, 2, 0]
    assert read_stored_videos(warehouse) == [(5, "a", 1), (5, "a", 2), (6, None, 3)]


def test_promote_preserves_partition_missing_from_lake(spark, lake, warehouse):
    warehouse.replace_days(
        VIDEO, make_lake_df(spark, VIDEO, [make_snapshot("imported", 0, 1)]), [day(1)]
    )
    assert promote(lake, warehouse, day(1)) == 1


def test_overwrite_rejects_column_type_mismatch(spark, lake, warehouse):
    promote(lake, warehouse, day(5))
    int32_df = lake.read().withColumn("view_count", col("view_count").cast("int"))
    with pytest.raises(ValueError, match="view_count"):
        warehouse.overwrite_days(VIDEO, int32_df, [day(5)])


def test_tables_are_external_partitioned_and_readable_from_new_catalog(
    spark, lake, warehouse
):
    promote(lake, warehouse, day(5))
    table_name = warehouse.qualified("videos")
    assert spark.catalog.getTable(table_name).tableType == "EXTERNAL"
    assert rows(spark.sql(f"SHOW PARTITIONS {table_name}")) == [
        ("year=2024/month=1/day=5",)
    ]
    assert read_stored_videos(
        replace(warehouse, database=f"test_{unique_name()}")
    ) == read_stored_videos(warehouse)


def test_failed_write_leaves_partition_unchanged(lake, warehouse):
    promote(lake, warehouse, day(5))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace_days(VIDEO, make_failing_df(lake.read()), [day(5)])
    assert read_stored_videos(warehouse) == [(5, "a", 1), (5, "a", 2)]


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_rebuild_cleans_only_partitions_in_date_range(
    spark, lake, warehouse, session_mode
):
    stale_rows = [make_snapshot("stale", 0, load_day) for load_day in (4, 5, 6, 7)]
    warehouse.replace_days(
        VIDEO, make_lake_df(spark, VIDEO, stale_rows), [day(n) for n in (4, 5, 6, 7)]
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}):
        for _ in range(2):
            rebuild(lake, warehouse, day(4), day(6))
            assert read_stored_videos(warehouse) == [(5, "a", 2), (7, "stale", 0)]


def test_replace_table_allows_schema_change_and_keeps_one_version(spark, warehouse):
    warehouse.replace_table("report", make_df(spark, "a int", [(1,)]))
    replaced_df = warehouse.replace_table(
        "report", make_df(spark, "p int, b string", [(2, "x")]), ["p"]
    )
    assert (replaced_df.columns, rows(replaced_df)) == (["p", "b"], [(2, "x")])
    assert len(spark.catalog.listTables(warehouse.database, "report_*")) == 1
    assert rows(
        replace(warehouse, database=f"test_{unique_name()}").read("report")
    ) == [(2, "x")]


def test_merge_videos_is_idempotent_and_order_independent(spark, warehouse):
    newer_df = make_df(
        spark,
        VIDEO.schema,
        [make_snapshot("a", None, date=6), make_snapshot("b", 5, title="x")],
    )
    older_df = make_df(
        spark,
        VIDEO.schema,
        [make_snapshot("a", 9), make_snapshot("b", 5), make_snapshot("c", 1), {}],
    )
    for batch_df in (newer_df, older_df, newer_df):
        merged_df = upsert.merge_videos(warehouse, batch_df)
    assert rows(merged_df, "video_id", "date", "view_count", "title") == [
        ("a", day(6), None, None),
        ("b", day(5), 5, "x"),
        ("c", day(5), 1, None),
    ]


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    batch_df = make_df(spark, VIDEO.schema, [make_snapshot("a", 1)])
    upsert.merge_videos(warehouse, batch_df)
    with pytest.raises(Exception, match="stopped"):
        upsert.merge_videos(warehouse, make_failing_df(batch_df))
    assert rows(warehouse.read(upsert.CURRENT_VIDEOS), "video_id", "view_count") == [
        ("a", 1)
    ]


def test_merge_comments_is_idempotent_and_order_independent(spark, warehouse):
    existing_rows = [
        {"comment_id": comment_id, "text": "stored", "like_count": 9}
        for comment_id in "ab"
    ]
    upsert.initialize_comments_table(
        warehouse, make_lake_df(spark, COMMENT, existing_rows)
    )
    updates = [
        {"comment_id": comment_id, "text": text}
        for text in ("old", "new")
        for comment_id in "bc"
    ]
    messages_df = make_messages_df(spark, updates)
    for batch_df in (
        messages_df.filter("msg_offset >= 2"),
        messages_df.filter("msg_offset < 2"),
        messages_df,
    ):
        merged_df = upsert.merge_comments(warehouse, batch_df)
        assert rows(merged_df, "comment_id", "text", "like_count", "outcome") == [
            ("a", "stored", 9, "kept"),
            ("b", "new", None, "updated"),
            ("c", "new", None, "inserted"),
        ]


def test_refresh_comments_resumes_in_new_catalog_and_writes_only_changes(
    spark, folder, warehouse, monkeypatch
):
    lake = folder.lake(COMMENT)
    topic = folder.topic(COMMENT)
    lake.land(
        make_lake_df(
            spark, COMMENT, [{"comment_id": comment_id} for comment_id in "ab"]
        ),
        "start",
    )

    def refresh(comment_id=None, since=None):
        if comment_id:
            topic.publish(
                make_messages_df(spark, [{"comment_id": comment_id}]), comment_id
            )
        new_warehouse = replace(warehouse, database=f"test_{unique_name()}")
        comments_df = upsert.refresh_comments(lake, topic, new_warehouse, since)
        version = new_warehouse.versioned(upsert.CURRENT_COMMENTS).current()
        return dict(rows(comments_df, "comment_id", "outcome")), version

    monkeypatch.setattr(versions, "FOLD_SHARE", 100)
    _, first_version = refresh("c")
    assert refresh()[1] == first_version
    outcomes, second_version = refresh("b", since=day(11))
    assert outcomes == {"a": "kept", "b": "updated", "c": "inserted"}
    assert second_version.folder == first_version.folder

    monkeypatch.setattr(versions, "FOLD_SHARE", 0)
    compacted_outcomes, third_version = refresh("d")
    assert (compacted_outcomes, third_version.changes) == (
        outcomes | {"d": "inserted"},
        None,
    )


class TestSql:
    @pytest.fixture(autouse=True)
    def tables(self, lake, warehouse):
        promote(lake, warehouse, day(5))
        register_warehouse(warehouse)

    def test_binds_value_and_identifier_parameters(self, spark):
        sql = "SELECT view_count FROM IDENTIFIER(:t) WHERE date = :d ORDER BY 1 DESC; "
        assert run_query(spark, sql, {"t": "videos", "d": day(5)}).collect() == [
            (2,),
            (1,),
        ]
        assert run_query(spark, sql, {"t": "merged_videos", "d": day(5)}).collect() == [
            (2,)
        ]

    def test_parameters_prevent_sql_injection(self, spark):
        # Synthetic SQL injection payload for this test.
        injection_params = {"id": "x' OR '1' = '1"}
        assert run_query(
            spark, "SELECT * FROM videos WHERE video_id = :id", injection_params
        ).isEmpty()

    def test_rejects_statements_that_modify_data(self, spark, warehouse):
        with pytest.raises(ParseException):
            run_query(spark, f"DROP TABLE {warehouse.qualified('videos')}")
        assert warehouse.has("videos")
