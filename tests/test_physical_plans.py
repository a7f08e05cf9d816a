"""Test physical plan properties that matter at cluster scale but go unnoticed on small data."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, date_add, lit, spark_partition_id, when

from tests.support import day, make_df, make_lake_df, physical_plan, rows, settings
from vidlake import storage
from vidlake.catalogue import QUERIES
from vidlake.entities import VIDEO
from vidlake.functions.partitions import PARTITION_COLUMNS, loaded_between, loaded_on
from vidlake.operators.asof import join_as_of
from vidlake.operators.frames import join_in_tiles, join_lookup
from vidlake.operators.responses import follow_pagination
from vidlake.sources.endpoints import COMMENTS

# Disable automatic broadcast joins and lower the AQE skew thresholds to a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(spark, sample_data):
    return lambda name: physical_plan(
        QUERIES[name](spark, str(sample_data / "sf0.001"))
    )


@pytest.fixture
def crowded(spark):
    """Yield a skewed DataFrame where half the rows share one key, with LARGE_DATA_CONF applied."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    with settings(spark, LARGE_DATA_CONF):
        yield spark.range(0, 40_000, 1, 8).select("id", key.alias("key"))


def executed_plan(df):
    df.collect()
    return physical_plan(df)


@pytest.mark.parametrize(
    "days", [lambda: loaded_on([day(5)]), lambda: loaded_between(day(4), day(5))]
)
def test_load_day_filters_prune_partitions(spark, folder, tmp_path, days):
    lake = folder.lake(VIDEO)
    make_lake_df(spark, VIDEO, [{"day": 5}, {"day": 6}]).write.parquet(
        lake.path, partitionBy=PARTITION_COLUMNS
    )
    for file in tmp_path.rglob("day=6/*.parquet"):
        file.write_text("corrupted on purpose for the test")
    assert len(lake.read().filter(days()).collect()) == 1


def test_lookup_join_to_own_aggregate_uses_skew_join(crowded):
    joined_df = join_lookup(crowded, crowded.groupBy("key").count(), "key")
    assert "skew=true" in executed_plan(joined_df)


def test_as_of_join_uses_skew_join(spark, crowded):
    snapshots_df = spark.range(1000).select(
        col("id").alias("key"), lit(day(1)).alias("date")
    )
    event_day = date_add(lit(day(2)), (col("key") % 3).cast("int"))
    assert "skew=true" in executed_plan(
        join_as_of(crowded, snapshots_df, "key", event_day)
    )


def test_tiled_join_spreads_two_sided_skew_across_tasks(spark):
    key = when(col("id") < 1500, 0).otherwise(col("id")).alias("key")
    left_df, right_df = (
        spark.range(1600).select(key, col("id").alias(name)) for name in "ab"
    )
    with settings(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}):
        joined_df = join_in_tiles(left_df, right_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = dict(rows(joined_df.groupBy("task").count()))
    assert sum(rows_per_task.values()) == 1500**2 + 100
    assert max(rows_per_task.values()) < 1500**2 / 3


def test_pagination_does_not_shuffle_response_bodies(fetched):
    assert "body" not in physical_plan(
        follow_pagination(fetched.responses().attempts(COMMENTS), COMMENTS)
    )


def test_join_does_not_shuffle_bucketed_table(spark, warehouse, crowded):
    source_df = make_df(spark, "key bigint, value int", [(1, 1)])
    bucketed_df = warehouse.replace_table("current", source_df, bucket_by="key")
    plan = physical_plan(
        bucketed_df.join(crowded.groupBy("key").count(), "key", "full")
    )
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "top_comments_per_video",
        "top_commenters",
        "top_videos_by_engagement",
        "trending_videos",
    ],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, name):
    limits = [line for line in plan_of(name).splitlines() if "WindowGroupLimit" in line]
    assert any(line.endswith("Partial") for line in limits)


@pytest.mark.parametrize(
    "name",
    [
        "comment_hour_heatmap",
        "comments_with_snapshot",
        "orphan_comments",
        "vanished_videos",
    ],
)
def test_reports_prune_unused_text_columns(plan_of, name):
    plan = plan_of(name)
    assert "text#" not in plan and "description#" not in plan


def test_sql_parameter_filter_is_pushed_down_through_merged_views(plan_of):
    assert (
        plan_of("warehouse_sql_channel_totals").count("EqualTo(date,2024-01-06)") == 2
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
