"""Audits of the saved API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from vidlake.functions.aggregates import sum_or_zero
from vidlake.operators.frames import filter_not_null
from vidlake.operators.records import is_off_day
from vidlake.operators.responses import (
    get_successful_responses,
    succeeded,
    follow_pagination,
    with_parsed_page,
)
from vidlake.operators.uploads import listed_video_ids
from vidlake.sources.endpoints import COMMENTS, PLAYLISTS, VIDEOS, Endpoint


def usage_by_day(attempts: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Summarize an endpoint's daily call volume, failed or redundant calls, and items received."""
    pages_df = with_parsed_page(attempts, item_schema="id: string")
    requests_df = pages_df.groupBy(*endpoint.request).agg(
        count("*").alias("attempts"),
        count_if(succeeded()).alias("successes"),
        count_if("readable").alias("readable"),
        F.sum(array_size("items")).alias("items"),
    )
    successes = F.sum("successes")
    return requests_df.groupBy("run_date", lit(endpoint.name).alias("endpoint")).agg(
        F.sum("attempts").alias("attempts"),
        count("*").alias("requests"),
        (F.sum("attempts") - successes).alias("failures"),
        (successes - count_if(col("successes") > 0)).alias("repeated_successes"),
        (successes - F.sum("readable")).alias("unreadable"),
        sum_or_zero("items").alias("items_received"),
    )


def find_videos_without_details(
    playlist_attempts: DataFrame, video_attempts: DataFrame
) -> DataFrame:
    """Find videos on any playlist page that have no details for that day (often private videos)."""
    listed_df = get_successful_responses(playlist_attempts, PLAYLISTS).withColumn(
        "video_id", explode(listed_video_ids())
    )
    details_df = get_successful_responses(video_attempts, VIDEOS).withColumn(
        "video_id", explode("items.id")
    )
    return (
        filter_not_null(listed_df, "video_id")
        .groupBy("run_date", "playlist_id", "video_id")
        .agg(count("*").alias("times_listed"))
        .join(
            details_df.select("run_date", "video_id").distinct(),
            ["run_date", "video_id"],
            "anti",
        )
        .select("run_date", "playlist_id", "video_id", "times_listed")
    )


def audit_playlist_pagination(attempts: DataFrame) -> DataFrame:
    """Report how many pages of each playlist were read and why pagination stopped.

    Any ``ending`` other than ``complete`` means the day's jobs may have missed older videos.
    """
    last_page = max_by(struct("readable", "next_token"), "page_no").alias("last")
    pagination_df = (
        follow_pagination(attempts, PLAYLISTS, keep=array_size("items"))
        .groupBy(*PLAYLISTS.chain)
        .agg(count("*").alias("pages"), sum_or_zero("items").alias("items"), last_page)
        .select(*PLAYLISTS.chain, "pages", "items", "last.*")
    )
    requests_df = attempts.groupBy(*PLAYLISTS.request).agg(
        bool_or(succeeded()).alias("answered")
    )
    playlists_df = requests_df.groupBy(*PLAYLISTS.chain).agg(
        count_if("answered").alias("answers")
    )
    next_requests_df = requests_df.withColumnRenamed("page_token", "next_token")
    last_pages_df = pagination_df.join(
        next_requests_df, [*PLAYLISTS.chain, "next_token"], "left"
    )
    stop_reason = (
        when(isnull("pages"), "no_first_page")
        .when(~col("readable"), "unreadable_page")
        .when(coalesce("next_token", lit("")) == "", "complete")
        .when(col("answered"), "loop")
        .otherwise("missing_page")
    )
    return playlists_df.join(last_pages_df, PLAYLISTS.chain, "left").select(
        *PLAYLISTS.chain,
        zeroifnull("pages").alias("pages_read"),
        zeroifnull("items").alias("items_read"),
        (col("answers") - zeroifnull("pages")).alias("pages_unreached"),
        stop_reason.alias("ending"),
    )


def find_early_stop_losses(attempts: DataFrame) -> DataFrame:
    """Find videos with fetched comments from the run date that the daily job skips.

    The job stops at the first thread from another day, such as a pinned one. ``missed`` counts the
    distinct comments from the run date that appear only after that thread.
    """

    def flag_off_day(thread: Column) -> Column:
        off_day = is_off_day(thread)
        return struct(
            off_day.alias("off_day"), when(~off_day, thread["id"]).alias("id")
        )

    group_keys = COMMENTS.chain
    pos = col("place.pos")
    paginated_df = follow_pagination(
        attempts, COMMENTS, keep=transform("items", flag_off_day)
    )
    threads_df = paginated_df.select("*", posexplode("items").alias("pos", "item"))
    first_seen_df = threads_df.groupBy(*group_keys, "item").agg(
        F.min(struct("page_no", "pos")).alias("place")
    )
    # Pre-aggregate by page so that only two counts per page are shuffled to each video's task.
    stop_pos = F.min(when(col("item.off_day"), pos))
    positions = collect_list(when(isnotnull("item.id"), pos))
    pages = first_seen_df.groupBy(*group_keys, col("place.page_no").alias("page_no"))
    pages = pages.agg(stop_pos.alias("stop"), positions.alias("positions")).select(
        *group_keys,
        "page_no",
        when(isnotnull("stop"), col("page_no")).alias("stop_page"),
        size("positions").alias("published"),
        size(F.filter("positions", lambda position: position > col("stop"))).alias(
            "after_stop"
        ),
    )
    pages_past_stop = col("page_no") - col("stop_page")
    missed = when(pages_past_stop > 0, col("published")).when(
        pages_past_stop == 0, col("after_stop")
    )
    return (
        pages.withColumn(
            "stop_page", F.min("stop_page").over(Window.partitionBy(*group_keys))
        )
        .groupBy(*group_keys)
        .agg(F.sum("published").alias("published"), F.sum(missed).alias("missed"))
        .filter(col("missed") > 0)
    )
