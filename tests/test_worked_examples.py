"""Tests for reports and audits on small datasets with hand-calculated expected results."""

import json

import pytest

from tests.support import utc_timestamp, day, make_df, make_lake_df, rows
from vidlake.audits import api, lakes
from vidlake.audits.queries import positive_posts
from vidlake.entities import CHANNEL, COMMENT, VIDEO
from vidlake.marts import comments as comment_marts
from vidlake.marts import videos as video_marts
from vidlake.operators.records import extract_video_records
from vidlake.sources.endpoints import COMMENTS, PLAYLISTS, VIDEOS
from vidlake.sources.folder import LABELLED_POSTS_SCHEMA, TRACKED_CHANNELS_SCHEMA


@pytest.fixture(scope="module")
def videos(spark):
    """Video a has a two-day gap, a reverted title change and hidden views. Video b disappears."""
    columns = ("video_id", "date", "view_count", "title", "description")
    snapshots = [
        ("a", day(1), 10, "Old", "#gone"),
        ("a", day(1), 8, None, None),
        ("a", day(4), 40, "New", None),
        ("a", day(5), 0, "Old", "#Cats and#dogs #cats"),
        ("b", day(1), 7, "Other", "#cats"),
        (None, day(9), 99, "No id", None),
    ]
    return make_lake_df(
        spark, VIDEO, [dict(zip(columns, row), channel_id="c") for row in snapshots]
    )


@pytest.fixture(scope="module")
def comments(spark):
    columns = ("comment_id", "video_id", "author", "published_at", "like_count")
    records = [
        ("1", "a", "ann", utc_timestamp(1, 23, 59), 1),
        ("1", "a", None, utc_timestamp(1, 23, 59), 5),
        ("2", "a", "ann", utc_timestamp(3), 5),
        ("3", "a", "bob", utc_timestamp(3, 0, 30), None),
        ("4", "A", "bob", utc_timestamp(4, 12), 0),
    ]
    return make_lake_df(
        spark, COMMENT, [dict(zip(columns, row), channel_id="c") for row in records]
    )


def test_video_time_series(videos):
    gains = rows(
        video_marts.daily_growth(videos),
        "video_id",
        "date",
        "view_gain",
        "views_per_day",
    )
    assert [row[2:] for row in gains] == [
        (None, None),
        (30, 10.0),
        (-40, -40.0),
        (None, None),
    ]
    filled_rows = rows(
        video_marts.fill_daily_view_gaps(videos).filter("video_id = 'a'")
    )
    assert [row[3:] for row in filled_rows] == [
        (10, 10),
        (10, 20),
        (10, 30),
        (40, 40),
        (0, 0),
    ]
    assert rows(video_marts.build_title_history(videos))[:3] == [
        ("a", 1, "Old", day(1), day(4), 1),
        ("a", 2, "New", day(4), day(5), 1),
        ("a", 3, "Old", day(5), None, 1),
    ]
    assert rows(video_marts.compute_hashtag_performance(videos)) == [
        ("cats", 2, 1, 7, 3.5)
    ]


def test_percentiles_preserve_values_beyond_double_precision(spark):
    videos_df = make_lake_df(
        spark, VIDEO, [{"video_id": "a", "date": day(1), "view_count": 2**53 + 1}]
    )
    assert (
        rows(video_marts.estimate_view_percentiles(videos_df), "views")
        == [(2**53 + 1,)] * 4
    )


def test_comment_reports(comments, videos):
    assert rows(comment_marts.compute_daily_totals(comments))[1:] == [
        ("a", day(1), 1, 1, 1, 5, 1),
        ("a", day(3), 2, 2, 1, 5, 3),
    ]
    expected_heatmap = [
        ("c", 1, 23, 1, 0.25),
        ("c", 3, 0, 2, 0.5),
        ("c", 4, 12, 1, 0.25),
    ]
    assert rows(comment_marts.build_hourly_heatmap(comments)) == expected_heatmap
    most_liked = rows(
        comment_marts.get_most_liked_comments(comments), "comment_id", "rank"
    )
    assert most_liked == [("1", 1), ("2", 2), ("3", 3), ("4", 1)]
    joined_rows = rows(
        comment_marts.with_video_snapshot(comments, videos), "comment_id", "view_count"
    )
    assert joined_rows == [("1", 10), ("2", 10), ("3", 10), ("4", None)]


def test_lake_audits(comments, videos):
    assert rows(lakes.find_snapshot_gaps(videos, VIDEO)) == [("a", day(2), day(3), 2)]
    assert rows(lakes.vanished_videos(videos)) == [("b", "c", "Other", day(1), 7, 2)]
    assert rows(lakes.orphan_comments(comments, videos)) == [
        ("A", 1, utc_timestamp(4, 12), utc_timestamp(4, 12))
    ]
    assert rows(lakes.repeated_keys(videos, VIDEO)) == [("video", "a", day(1), 2, 2, 1)]
    expected_decreases = [("video", "a", day(5), "view_count", 40, 0, "hidden")]
    assert rows(lakes.find_counter_decreases(videos, VIDEO)) == expected_decreases
    lags = rows(lakes.arrival_lags(comments, COMMENT), "lag_days", "row_count", "share")
    assert lags == [(6, 1, 0.2), (7, 2, 0.4), (9, 2, 0.4)]
    expected_history = [("comment", "c", 5, 1, 7, day(1), day(4), 5)]
    assert rows(lakes.summarize_channel_history(comments, COMMENT)) == expected_history


def test_tracked_channel_coverage(spark):
    tracked_df = make_df(
        spark,
        TRACKED_CHANNELS_SCHEMA,
        [(channel_id,) for channel_id in ("A", "A", "b", "new")],
    )
    collected_df = make_lake_df(
        spark,
        CHANNEL,
        [{"channel_id": channel_id, "date": day(1)} for channel_id in "AB"],
    )
    assert rows(lakes.compute_tracking_coverage(tracked_df, collected_df)) == [
        ("A", "collected", 2, 1, day(1), None),
        ("B", "not_listed", 0, 1, day(1), None),
        ("b", "mistyped", 1, 0, None, "B"),
        ("new", "never_collected", 1, 0, None, None),
    ]


def test_positive_posts(spark, folder):
    posts_df = make_df(
        spark, LABELLED_POSTS_SCHEMA, [(4, 1), (2, 2), (None, 3), (4, 1)]
    )
    posts_df.write.parquet(folder.path("labelled_posts"))
    assert rows(positive_posts(spark, folder.root), "id") == [(1,), (1,)]


def make_successful_attempts(spark, endpoint, pages):
    """Build successful attempts for 11 January from (subject, detail, items, next token) tuples."""
    common_fields = {"run_date": day(11), "channel_id": "c", "status": 200}
    attempts = [
        {
            **common_fields,
            "request_id": request_id,
            endpoint.subject[-1]: subject,
            endpoint.detail: detail,
            "body": json.dumps({"items": items, "nextPageToken": next_token}),
        }
        for request_id, (subject, detail, items, next_token) in enumerate(pages)
    ]
    return make_df(spark, endpoint.attempt_schema, attempts)


def test_playlist_pagination_stop_reasons(spark):
    pages = [
        ("done", None, [{}], "2"),
        ("done", "2", [{}, {}], None),
        ("done", "9", [{}], None),
    ]
    pages += [("cut", None, [], "2"), ("late", "2", [], None)]
    pages += [("round", None, [], "2"), ("round", "2", [], "2")]
    assert rows(
        api.audit_playlist_pagination(
            make_successful_attempts(spark, PLAYLISTS, pages)
        ).drop("run_date")
    ) == [
        ("cut", 1, 0, 0, "missing_page"),
        ("done", 2, 3, 1, "complete"),
        ("late", 0, 0, 1, "no_first_page"),
        ("round", 2, 0, 0, "loop"),
    ]


def test_counts_distinct_comments_missed_after_pinned_thread(spark):
    def make_thread(thread_id):
        snippet = {
            "publishedAt": f"2024-01-{'02' if thread_id == '!' else '11'}T08:00:00Z"
        }
        return {"id": thread_id, "snippet": {"topLevelComment": {"snippet": snippet}}}

    page_specs = [
        ("v", None, "a", "2"),
        ("v", "2", "b!c", "3"),
        ("v", "3", "cad!e", None),
    ]
    page_specs += [("w", None, "ab!", None), ("x", None, "ab", None)]
    pages = [
        (video_id, token, [*map(make_thread, ids)], next_token)
        for video_id, token, ids, next_token in page_specs
    ]
    losses_df = api.find_early_stop_losses(
        make_successful_attempts(spark, COMMENTS, pages)
    )
    assert rows(losses_df, "video_id", "published", "missed") == [("v", 5, 3)]


@pytest.mark.parametrize("odd", [7, "text", [{"id": "nested"}], {"snippet": 1}])
def test_malformed_item_does_not_affect_other_items_on_page(spark, odd):
    items = [{"id": "a", "statistics": {"viewCount": 12345678.9}}, odd, {"id": "b"}]
    attempts_df = make_successful_attempts(spark, VIDEOS, [("c", "batch", items, None)])
    expected = [(None, "0"), ("a", "12345678.9"), ("b", "0")]
    assert (
        rows(extract_video_records(attempts_df), "video_id", "view_count") == expected
    )
    assert rows(
        api.usage_by_day(attempts_df, VIDEOS), "items_received", "unreadable"
    ) == [(3, 0)]
