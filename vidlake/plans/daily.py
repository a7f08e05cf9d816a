"""End-to-end daily jobs. Every stage is idempotent, so an interrupted job can be rerun."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from vidlake.concurrency import run_concurrently
from vidlake.functions.partitions import PARTITION_COLUMNS, load_date, loaded_on
from vidlake.functions.times import utc_day
from vidlake.operators.frames import union_all
from vidlake.plans.extract import extract, build_extraction
from vidlake.plans.fetch import fetch
from vidlake.plans.load import load
from vidlake.plans.promote import promote, find_unpromoted_days
from vidlake.sources.api import ApiClient
from vidlake.sources.folder import DataFolder
from vidlake.sources.lake import Lake
from vidlake.sources.responses import ResponseArchive, UnfinishedFetch
from vidlake.sources.topics import Topic
from vidlake.sources.warehouse import Warehouse
from vidlake.storage import checkpoint

logger = logging.getLogger(__name__)

T = TypeVar("T")

RETRY_PAUSE_SECONDS = 60.0


@dataclass(frozen=True)
class Route:
    """The topic, lake and warehouse for one entity."""

    topic: Topic
    lake: Lake
    warehouse: Warehouse


@dataclass(frozen=True)
class DailyRun:
    """Summary of a completed daily job."""

    entity: str
    run_date: dt.date
    failed_requests: int
    table_rows: int


def run_daily_job(
    channels: DataFrame,
    run_date: dt.date,
    responses: ResponseArchive,
    route: Route,
    reports: str,
    retry_pause: float = RETRY_PAUSE_SECONDS,
) -> DailyRun:
    """Take one day's responses for ``channels`` through topic and lake into the warehouse.

    All stages get the same ``run_date``, so a job that runs past midnight still promotes what it
    loaded. Requests that failed are listed under ``reports``. A day whose fetch is unfinished is
    refused. Running again adds the records of requests answered since, and changes nothing else.
    """
    return run_daily_jobs(channels, [run_date], responses, route, reports, retry_pause)[
        0
    ]


def run_daily_jobs(
    channels: DataFrame,
    run_dates: Sequence[dt.date],
    responses: ResponseArchive,
    route: Route,
    reports: str,
    retry_pause: float = RETRY_PAUSE_SECONDS,
) -> list[DailyRun]:
    """Run the daily job for each date sequentially, reading all their responses in one pass."""
    entity = route.lake.entity
    run_stage = partial(_retry_once, retry_pause)
    extraction = build_extraction(entity, responses.on(*run_dates), channels)
    if len(run_dates) > 1:
        extraction = run_stage(extraction.stored, responses.spark)
    results = []
    for day in run_dates:
        failure_count = run_stage(
            extract, entity, extraction.on(day), route.topic, reports, day.isoformat()
        )
        run_stage(load, route.topic, route.lake, day)
        table_rows = run_stage(
            promote, route.lake, route.warehouse, day, only_if_changed=True
        )
        results.append(DailyRun(entity.name, day, failure_count, table_rows))
    return results


def collect_day(
    channels: DataFrame,
    run_date: dt.date,
    client: ApiClient,
    quota: int,
    data: DataFolder,
    routes: Sequence[Route],
    retry_pause: float = RETRY_PAUSE_SECONDS,
) -> list[DailyRun]:
    """Fetch a day into the archive of ``data``, then take each entity through to the warehouse.

    If the quota runs out, nothing is published and ``UnfinishedFetch`` is raised. A later run sends
    only the requests that are still open or have failed, and lands their records once.
    """
    if not fetch(channels, run_date, client, data.responses(), quota):
        raise UnfinishedFetch(
            f"the quota of {run_date} ran out; run again with a higher one"
        )

    def run_pipeline(route: Route) -> DailyRun:
        reports = data.failure_reports(route.lake.entity)
        return run_daily_job(
            channels, run_date, data.responses(), route, reports, retry_pause
        )

    return run_concurrently(
        data.spark, *(partial(run_pipeline, route) for route in routes)
    )


def catch_up(
    routes: Sequence[Route], retry_pause: float = RETRY_PAUSE_SECONDS
) -> DataFrame:
    """Load and promote each topic's backlog as if a job had run at the end of every day.

    Entities run concurrently. If one fails, the others finish before its error is raised. Returns
    received message counts and the corresponding warehouse counts per entity and day.
    """
    jobs = [partial(_catch_up_route, route, retry_pause) for route in routes]
    return union_all(run_concurrently(routes[0].lake.spark, *jobs))


def _catch_up_route(route: Route, retry_pause: float) -> DataFrame:
    entity = route.lake.entity
    run_stage = partial(_retry_once, retry_pause)
    message_counts = route.topic.read().groupBy(
        utc_day("received_at").alias("run_date")
    )
    message_counts = checkpoint(message_counts.agg(count("*").alias("message_count")))
    days = [row.run_date for row in message_counts.collect()]
    # One pass over the topic loads every day, since the run date is derived from each message.
    run_stage(load, route.topic, route.lake)
    for day in find_unpromoted_days(route.lake, route.warehouse, among=days):
        run_stage(promote, route.lake, route.warehouse, day)

    table_stats = (
        route.warehouse.read_entity(entity)
        .filter(loaded_on(days))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("table_rows"),
            count_if(isnull(entity.id_column)).alias("null_id_rows"),
            count_distinct(entity.id_column).alias("distinct_ids"),
        )
        .withColumn("run_date", load_date())
        .drop(*PARTITION_COLUMNS)
    )
    reconciliation = message_counts.join(table_stats, "run_date", "left").fillna(0)
    return reconciliation.select(lit(entity.name).alias("entity"), "*")


def _retry_once(
    pause: float, stage: Callable[..., T], *arguments: object, **options: object
) -> T:
    try:
        return stage(*arguments, **options)
    except Exception:
        logger.exception("%s failed; trying once more in %g s", stage.__name__, pause)
    time.sleep(pause)
    return stage(*arguments, **options)
