"""End-to-end job tests, including crash recovery at every stage."""

from functools import partial

import pytest

from tests.fake_api import FakeApi
from tests.support import SimulatedCrash, day, make_messages_df, rows, inject_crash
from vidlake import storage
from vidlake.entities import CHANNEL, COMMENT, VIDEO
from vidlake.marts.comments import paginate_newest_first
from vidlake.plans import daily
from vidlake.plans.daily import DailyRun, Route, catch_up, collect_day, run_daily_job
from vidlake.plans.promote import backfill_comments, promote, rebuild
from vidlake.sources.api import ApiClient
from vidlake.sources.folder import DataFolder
from vidlake.sources.responses import UnfinishedFetch


@pytest.fixture
def run(fetched, folder, warehouse):
    def run_entity_job(entity):
        pipeline = Route(folder.topic(entity), folder.lake(entity), warehouse)
        channels = fetched.tracked_channels()
        reports_path = folder.failure_reports(entity)
        return run_daily_job(
            channels,
            day(11),
            fetched.responses(),
            pipeline,
            reports_path,
            retry_pause=0,
        )

    return run_entity_job


def test_hidden_statistics_default_to_zero_and_large_counts_do_not_overflow(
    run, warehouse
):
    assert run(CHANNEL) == DailyRun("channel", day(11), failed_requests=0, table_rows=2)
    columns = ["channel_id", "country", "view_count", "subscriber_count", "date", "day"]
    assert rows(warehouse.read_entity(CHANNEL), *columns) == [
        ("big", None, 5_000_000_000, 0, day(11), 11),
        ("small", None, 5_000_000_000, 0, day(11), 11),
    ]


def test_daily_job_is_idempotent(run, folder):
    assert (
        run(VIDEO)
        == run(VIDEO)
        == DailyRun("video", day(11), failed_requests=0, table_rows=54)
    )
    assert folder.topic(VIDEO).read().count() == folder.lake(VIDEO).read().count() == 54


def test_reports_failed_requests_and_loads_successful_ones(
    spark, run, folder, warehouse
):
    assert run(COMMENT).failed_requests == 2
    report_df = spark.read.parquet(f"{folder.failure_reports(COMMENT)}/2024-01-11")
    assert rows(report_df, "subject", "attempts", "last_status", "reason") == [
        ("big-2", 1, 403, "commentsDisabled"),
        ("big-3", 3, None, None),
    ]
    stored_ids = rows(warehouse.read_entity(COMMENT), "comment_id")
    assert stored_ids == [("big-0/0",), ("big-0/1",), ("big-0/2",), ("small-0/0",)]


def test_backfill_adds_previous_day_and_preserves_run_date_partition(
    run, fetched, folder, warehouse
):
    run(COMMENT)
    for _ in range(2):
        backfill_comments(
            fetched.responses().on(day(11)), folder.lake(COMMENT), warehouse
        )
    # Nothing was fetched on the 12th, so the partition for the 11th must not be overwritten.
    backfill_comments(fetched.responses().on(day(12)), folder.lake(COMMENT), warehouse)
    for stored_df in (warehouse.read_entity(COMMENT), folder.lake(COMMENT).read()):
        assert rows(stored_df.groupBy("day").count()) == [(10, 2), (11, 4)]


def test_backfilled_rows_persist_after_daily_rerun_and_appear_in_reports(
    spark, sample_data, folder, warehouse
):
    source = DataFolder(spark, str(sample_data / "sf0.01"))
    lake = folder.lake(COMMENT)
    pipeline = Route(folder.topic(COMMENT), lake, warehouse)
    reports_path = folder.failure_reports(COMMENT)
    run_job = partial(
        run_daily_job, source.tracked_channels(), day(11), source.responses(), pipeline
    )
    initial_row_count = run_job(reports_path).table_rows
    backfill_comments(source.responses().on(day(12)), lake, warehouse)
    ids_after_backfill = rows(warehouse.read_entity(COMMENT), "comment_id")
    assert (
        run_job(reports_path).table_rows == len(ids_after_backfill) > initial_row_count
    )
    promote(lake, warehouse, day(11))
    for stored_df in (lake.read(), warehouse.read_entity(COMMENT)):
        assert set(ids_after_backfill) <= set(
            rows(paginate_newest_first(stored_df), "comment_id")
        )


def test_incomplete_fetch_is_not_promoted_and_late_responses_load_exactly_once(
    fetched, folder, warehouse
):
    channels = fetched.tracked_channels()
    pipeline = Route(folder.topic(VIDEO), folder.lake(VIDEO), warehouse)

    def fetch_and_load(quota, refused_tokens=()):
        client = ApiClient(
            FakeApi(refused_tokens=refused_tokens), concurrency=1, backoff_seconds=0
        )
        [result] = collect_day(
            channels, day(11), client, quota, folder, [pipeline], retry_pause=0
        )
        return result.failed_requests, result.table_rows

    with pytest.raises(UnfinishedFetch):
        fetch_and_load(quota=2)
    with pytest.raises(UnfinishedFetch):
        run_daily_job(
            channels,
            day(11),
            folder.responses(),
            pipeline,
            folder.failure_reports(VIDEO),
        )
    assert not warehouse.has("videos")

    assert fetch_and_load(1000, refused_tokens=["at-50"]) == (1, 51)
    assert fetch_and_load(1000) == fetch_and_load(1000) == (0, 54)
    assert pipeline.topic.read().count() == pipeline.lake.read().count() == 54
    requested_ids = rows(folder.responses().batches().selectExpr("explode(video_ids)"))
    assert len(requested_ids) == len(set(requested_ids)) == 55


@pytest.mark.parametrize(
    "owner, name, after",
    [
        (storage, "move", False),
        *((daily, stage, True) for stage in ("extract", "load", "promote")),
    ],
)
def test_crash_at_any_stage_does_not_lose_or_duplicate_rows(
    run, folder, owner, name, after
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, owner, name, after=after)
        run(CHANNEL)
    assert run(CHANNEL).table_rows == folder.lake(CHANNEL).read().count() == 2


@pytest.fixture
def routes(spark, folder, warehouse):
    for entity in (CHANNEL, VIDEO):
        make_messages_df(spark, [{entity.id_column: "x"}, None]).write.parquet(
            folder.topic(entity).path
        )
    return [Route(folder.topic(e), folder.lake(e), warehouse) for e in (CHANNEL, VIDEO)]


def fail_channel_loads(monkeypatch, times):
    original_load, failures = daily.load, []

    def flaky_load(topic, lake):
        if lake.entity is CHANNEL and len(failures) < times:
            failures.append(lake)
            raise SimulatedCrash
        original_load(topic, lake)

    monkeypatch.setattr(daily, "load", flaky_load)


def test_catch_up_retries_failed_stage_once(routes, monkeypatch):
    fail_channel_loads(monkeypatch, times=1)
    assert rows(catch_up(routes, retry_pause=0)) == [
        ("channel", day(10), 2, 2, 1, 1),
        ("video", day(10), 2, 2, 1, 1),
    ]


def test_catch_up_repromotes_only_partitions_with_new_rows(spark, routes, warehouse):
    pipeline = routes[1]
    catch_up([pipeline])
    rebuild(pipeline.lake, warehouse, day(10), day(10))
    assert rows(catch_up([pipeline]), "message_count", "table_rows") == [(2, 0)]
    make_messages_df(spark, [None]).write.parquet(pipeline.topic.path, "append")
    assert rows(catch_up([pipeline]), "message_count", "table_rows") == [(3, 3)]


def test_failed_entity_is_not_promoted_and_does_not_block_others(
    routes, warehouse, monkeypatch
):
    fail_channel_loads(monkeypatch, times=2)
    with pytest.raises(SimulatedCrash):
        catch_up(routes, retry_pause=0)
    assert not warehouse.has("channels")
    assert warehouse.read_entity(VIDEO).count() == 2
    assert rows(catch_up(routes, retry_pause=0), "table_rows") == [(2,), (2,)]
