"""Request keys and response item schemas for the four API endpoints."""

from __future__ import annotations

from dataclasses import dataclass

# The two sets of response sections used in channel requests.
PROFILE_SECTIONS = "snippet,statistics"
UPLOADS_SECTIONS = "contentDetails"

# Maximum number of IDs per video details request.
VIDEO_BATCH_SIZE = 50


@dataclass(frozen=True)
class Endpoint:
    """An endpoint whose requests are keyed by run date, ``subject`` and one ``detail`` column."""

    name: str
    subject: tuple[str, ...]
    detail: str
    item_schema: str

    @property
    def chain(self) -> list[str]:
        """Key columns shared by all pages of a paginated listing."""
        return ["run_date", *self.subject]

    @property
    def request(self) -> list[str]:
        """Key columns shared by all attempts at the same request."""
        return [*self.chain, self.detail]

    @property
    def outcome_schema(self) -> str:
        """Schema of a request attempt before the archive assigns its ``request_id``."""
        key_fields = ", ".join(
            f"{name} string" for name in (*self.subject, self.detail)
        )
        return f"run_date date, {key_fields}, fetched_at timestamp, status int, body string"

    @property
    def attempt_schema(self) -> str:
        return f"request_id bigint, {self.outcome_schema}"


# Item schemas use the API's own field names. All values are read as strings, so a malformed value
# reaches the topic unchanged instead of making the whole page fail to parse.
CHANNELS = Endpoint(
    name="channel",
    subject=("channel_id",),
    detail="sections",
    item_schema="""
        id: string,
        snippet: struct<title: string, description: string, publishedAt: string, country: string>,
        statistics: struct<viewCount: string, subscriberCount: string, videoCount: string>,
        contentDetails: struct<relatedPlaylists: struct<uploads: string>>
    """,
)

PLAYLISTS = Endpoint(
    name="playlist",
    subject=("playlist_id",),
    detail="page_token",
    item_schema="snippet: struct<resourceId: struct<videoId: string>>",
)

VIDEOS = Endpoint(
    name="video",
    subject=("channel_id",),
    detail="batch_tag",
    item_schema="""
        id: string,
        snippet: struct<title: string, description: string, publishedAt: string>,
        statistics: struct<viewCount: string, likeCount: string, commentCount: string>
    """,
)

COMMENTS = Endpoint(
    name="comment",
    subject=("channel_id", "video_id"),
    detail="page_token",
    item_schema="""
        id: string,
        snippet: struct<topLevelComment: struct<snippet: struct<
            textDisplay: string, authorDisplayName: string, publishedAt: string, likeCount: string
        >>>
    """,
)

ENDPOINTS = (CHANNELS, PLAYLISTS, VIDEOS, COMMENTS)
