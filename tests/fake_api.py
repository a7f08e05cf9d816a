"""Fake video platform API for tests. All channels, comments and errors are synthetic."""

import json
import sys
from collections import Counter

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANNELS = {"big": 53, "small": 2}

# Publication days in January of each video's comments, newest first.
COMMENT_DAYS = {
    "big-0": [11, 11, 11, 10, 10, 9, 8, 7],
    "small-0": [11, 2, 11],
    "small-1": [12, 11],
}


def _error_response(status, reason):
    return status, json.dumps({"error": {"errors": [{"reason": reason}]}})


def _page_response(items, query, page_size):
    start = int(query.get("pageToken", "at-0").removeprefix("at-"))
    next_page = (
        {"nextPageToken": f"at-{start + page_size}"}
        if start + page_size < len(items)
        else {}
    )
    return 200, json.dumps({"items": items[start : start + page_size], **next_page})


class FakeApi:
    """Fake API where video big-1 is private, big-2 has comments disabled, and big-3 always times out.

    The first request for the small channel's playlist fails, and its retry succeeds.
    """

    def __init__(self, comments_per_page=3, refused_tokens=()):
        self.comments_per_page = comments_per_page
        self.refused_tokens = refused_tokens
        self.calls = Counter()

    def __call__(self, resource, query):
        if query.get("pageToken") in self.refused_tokens:
            return _error_response(403, "forbidden")
        return getattr(self, resource)(query)

    def channels(self, query):
        channel_id = query["id"]
        item = {
            "id": channel_id,
            "snippet": {
                "title": channel_id.title(),
                "publishedAt": "2020-01-01T00:00:00Z",
            },
            "statistics": {
                "viewCount": "5000000000",
                "videoCount": CHANNELS.get(channel_id),
            },
            "contentDetails": {
                "relatedPlaylists": {"uploads": f"uploads-{channel_id}"}
            },
        }
        return _page_response([item] if channel_id in CHANNELS else [], query, 1)

    def playlistItems(self, query):
        channel_id = query["playlistId"].removeprefix("uploads-")
        self.calls[channel_id] += 1
        if channel_id == "small" and self.calls[channel_id] == 1:
            return _error_response(503, "unavailable")
        video_ids = [f"{channel_id}-{n}" for n in range(CHANNELS[channel_id])]
        items = [
            {"snippet": {"resourceId": {"videoId": video_id}}} for video_id in video_ids
        ]
        return _page_response(items, query, int(query["maxResults"]))

    def videos(self, query):
        video_ids = query["id"].split(",")
        if len(video_ids) > 50:
            return _error_response(400, "tooManyIds")
        public_ids = [video_id for video_id in video_ids if video_id != "big-1"]
        items = [
            {"id": video_id, "statistics": {"viewCount": "7"}}
            for video_id in public_ids
        ]
        return _page_response(items, query, 50)

    def commentThreads(self, query):
        video_id = query["videoId"]
        if video_id in ("big-2", "big-3"):
            return (
                _error_response(403, "commentsDisabled")
                if video_id == "big-2"
                else (None, None)
            )
        threads = []
        for n, day in enumerate(COMMENT_DAYS.get(video_id, [])):
            comment = {
                "textDisplay": "hi",
                "publishedAt": f"2024-01-{day:02d}T08:00:00Z",
            }
            snippet = {"topLevelComment": {"snippet": comment}}
            threads.append({"id": f"{video_id}/{n}", "snippet": snippet})
        return _page_response(threads, query, self.comments_per_page)
