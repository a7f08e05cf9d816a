"""Fetch: request a day's channels, playlists, videos and comments, and archive every attempt.

Each listing must be paginated sequentially; separate listings are distributed across executors.
Pending requests are always derived from the archive, so a run that was interrupted or exhausted
its quota resumes where it left off, even partway through pagination.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from vidlake.functions.aggregates import any_of
from vidlake.operators.frames import filter_not_null, union_all
from vidlake.operators.records import UPLOAD_KEY, ends_before_previous_day
from vidlake.operators.responses import links, succeeded
from vidlake.operators.uploads import (
    build_detail_batches,
    extract_playlist_items,
    extract_uploads_playlists,
)
from vidlake.sources import endpoints
from vidlake.sources.api import RETRYABLE_REASONS, TOO_MANY_REQUESTS, ApiClient
from vidlake.sources.endpoints import CHANNELS, COMMENTS, PLAYLISTS, VIDEOS, Endpoint
from vidlake.sources.responses import ResponseArchive
from vidlake.storage import checkpoint

logger = logging.getLogger(__name__)

# Maximum attempts per task before archiving, which limits the requests repeated after a crash.
ATTEMPTS_PER_PASS = 10_000


@dataclass(frozen=True)
class _Stage:
    """Requests to one endpoint. ``openers`` holds the request columns for each first page."""

    endpoint: Endpoint
    resource: str
    openers: DataFrame
    query: dict[str, Column | str]
    oldest_day: dt.date | None = None


def fetch(
    channels: DataFrame,
    run_date: dt.date,
    client: ApiClient,
    archive: ResponseArchive,
    quota: int,
) -> bool:
    """Fetch the daily jobs' input for ``channels`` and return whether all requests were sent.

    ``quota`` is the maximum number of attempts for the run date, including those already archived.
    Cheap endpoints go first, so snapshots take priority over comments if the quota is too small.
    Spark task retries resend their requests, so leave a margin below the actual API quota.

    The day is marked as unfinished and cannot be extracted until the last request is sent.
    A rerun sends only pending or failed requests.
    """
    archive.mark_fetch(run_date, finished=False)
    for journal in (*map(archive.journal, endpoints.ENDPOINTS), archive.batch_journal):
        journal.create()
    archive = archive.on(run_date)
    remaining_quota = quota - read_attempt_log(archive).count()
    for stage in _plan_stages(channels, run_date, archive):
        remaining_quota, is_complete = _run_stage(
            stage, run_date, client, archive, remaining_quota
        )
        if not is_complete:
            logger.warning(
                "the quota of %s ran out at the %s requests", run_date, stage.resource
            )
            return False
    archive.mark_fetch(run_date, finished=True)
    return True


def read_attempt_log(archive: ResponseArchive) -> DataFrame:
    """Return the union of request attempts across all four endpoints."""
    return union_all(
        archive.attempts(endpoint).select(
            lit(endpoint.name).alias("endpoint"),
            "request_id",
            "run_date",
            col(endpoint.subject[-1]).alias("subject"),
            col(endpoint.detail).alias("detail"),
            "fetched_at",
            "status",
            "body",
        )
        for endpoint in endpoints.ENDPOINTS
    )


def _plan_stages(
    channels: DataFrame, run_date: dt.date, archive: ResponseArchive
) -> Iterator[_Stage]:
    """Yield the fetch stages, planning each from the previous stage's archived responses.

    Resource and query parameter names match the API, and requests use its maximum page sizes.
    """
    sections = explode(lit([endpoints.PROFILE_SECTIONS, endpoints.UPLOADS_SECTIONS]))
    channel_requests = filter_not_null(channels, "channel_id").select(
        lit(run_date).alias("run_date"), "channel_id", sections.alias("sections")
    )
    query = {"part": col("sections"), "id": col("channel_id")}
    yield _Stage(CHANNELS, "channels", channel_requests, query)

    first_page_token = lit(None).cast("string").alias("page_token")
    playlists = checkpoint(
        extract_uploads_playlists(archive.attempts(CHANNELS), channels)
    )
    query = {"part": "snippet", "playlistId": col("playlist_id"), "maxResults": "50"}
    yield _Stage(
        PLAYLISTS,
        "playlistItems",
        playlists.select(*PLAYLISTS.chain, first_page_token),
        query,
    )

    items = filter_not_null(
        extract_playlist_items(archive.attempts(PLAYLISTS), playlists), "video_id"
    )
    videos = checkpoint(items.select(*UPLOAD_KEY).distinct())
    query = {"part": "snippet,statistics", "id": array_join("video_ids", ",")}
    yield _Stage(
        VIDEOS, "videos", _get_or_create_batches(videos, run_date, archive), query
    )

    query = {
        "part": "snippet",
        "videoId": col("video_id"),
        "maxResults": "100",
        "textFormat": "plainText",
        "order": "time",
    }
    # Paginate through the previous day so that it can be backfilled from the same pages.
    previous_day = run_date - dt.timedelta(days=1)
    yield _Stage(
        COMMENTS,
        "commentThreads",
        videos.select("*", first_page_token),
        query,
        previous_day,
    )


def _get_or_create_batches(
    videos: DataFrame, run_date: dt.date, archive: ResponseArchive
) -> DataFrame:
    """Return the day's batches for ``videos``, creating and saving new ones for unbatched videos.

    Persisting batches keeps existing assignments stable when a playlist page arrives late.
    """

    def read_batched_videos() -> DataFrame:
        return archive.batches().withColumn("video_id", explode("video_ids"))

    unbatched_videos = checkpoint(
        videos.join(read_batched_videos(), UPLOAD_KEY, "anti")
    )
    if not unbatched_videos.isEmpty():
        archive.add_batches(run_date, build_detail_batches(unbatched_videos))
    batch_ids = (
        read_batched_videos().join(videos, UPLOAD_KEY, "semi").select("batch_id")
    )
    batches = (
        archive.batches().join(batch_ids, "batch_id", "semi").groupBy(*VIDEOS.request)
    )
    return batches.agg(F.max("video_ids").alias("video_ids"))


def _run_stage(
    stage: _Stage,
    run_date: dt.date,
    client: ApiClient,
    archive: ResponseArchive,
    remaining_quota: int,
) -> tuple[int, bool]:
    """Send a stage's requests. Return the remaining quota and whether the stage completed."""
    first_request_id = archive.journal(stage.endpoint).next_number()
    while True:
        pending = checkpoint(
            _get_pending_requests(stage, archive, first_request_id, client.max_tries)
        )
        pending_count = pending.count()
        if not pending_count or remaining_quota <= 0:
            return remaining_quota, not pending_count
        # Split the quota evenly across tasks. Requests over a task's budget move to the next pass.
        num_tasks = min(client.concurrency, pending_count, remaining_quota)
        task_budget = min(remaining_quota // num_tasks, ATTEMPTS_PER_PASS)
        partitioned = pending.repartition(num_tasks).sortWithinPartitions(
            stage.endpoint.subject[-1]
        )
        send = partial(client.send, resource=stage.resource, budget=task_budget)
        attempts = partitioned.mapInPandas(send, stage.endpoint.outcome_schema)
        attempt_count = archive.add(stage.endpoint, run_date, attempts).count()
        remaining_quota -= attempt_count
        if attempt_count < task_budget:
            return remaining_quota, True


def _get_pending_requests(
    stage: _Stage, archive: ResponseArchive, first_request_id: int, max_tries: int
) -> DataFrame:
    """Return requests yet to succeed that have tries left and no permanent error in this run."""
    endpoint = stage.endpoint
    attempts = archive.attempts(stage.endpoint)
    requests = stage.openers
    if endpoint.detail == "page_token":
        stop_condition = ends_before_previous_day() if stage.oldest_day else None
        next_pages = links(attempts, endpoint, stop_condition).where(
            col("next_token") != ""
        )
        next_pages = next_pages.select(
            *endpoint.chain, col("next_token").alias("page_token")
        )
        requests = requests.unionByName(
            next_pages.join(stage.openers, endpoint.chain, "semi")
        )

    is_current_run = col("request_id") >= first_request_id
    history = attempts.groupBy(struct(*endpoint.request).alias("request")).agg(
        bool_or(succeeded() | (is_current_run & ~_is_retryable())).alias("settled"),
        count_if(is_current_run).alias("tried"),
    )
    query = [lit(part) for parameter in stage.query.items() for part in parameter]
    tries_left = when(col("settled"), 0).otherwise(max_tries - zeroifnull("tried"))
    return (
        requests.distinct()
        .withColumn("request", struct(*endpoint.request))
        .join(history, "request", "left")
        .select(
            *endpoint.request,
            create_map(*query).alias("query"),
            tries_left.alias("tries_left"),
            lit(stage.oldest_day).cast("date").alias("oldest_day"),
        )
        .where(col("tries_left") > 0)
    )


def _is_retryable() -> Column:
    """Return whether a failed attempt is retryable, using the same rule as the API client."""
    status = col("status")
    body = coalesce("body", lit(""))
    is_transient = status.isNull() | (status >= 500) | (status == TOO_MANY_REQUESTS)
    return is_transient | any_of(body.contains(reason) for reason in RETRYABLE_REASONS)
