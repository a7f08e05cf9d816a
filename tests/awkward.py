"""Generate small datasets of edge-case rows.

All data is synthetic, including the deliberately malformed messages and response bodies.
Values have low cardinality to produce key collisions, ties and pagination cycles.
"""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, as_bytes, utc_timestamp, day
from vidlake.entities import CHANNEL, COMMENT, ENTITIES, VIDEO
from vidlake.sources import endpoints
from vidlake.sources.folder import LABELLED_POSTS_SCHEMA, TRACKED_CHANNELS_SCHEMA
from vidlake.sources.topics import MESSAGE_SCHEMA

SCHEMAS = {
    "tracked_channels": TRACKED_CHANNELS_SCHEMA,
    "labelled_posts": LABELLED_POSTS_SCHEMA,
    **{
        f"{endpoint.name}_pages": endpoint.attempt_schema
        for endpoint in endpoints.ENDPOINTS
    },
    **{f"{entity.name}_messages": MESSAGE_SCHEMA for entity in ENTITIES},
    **{f"{entity.name}_lake": entity.lake_schema for entity in ENTITIES},
}

CHANNEL_IDS = ["Ca", "Ca", "Ca", "ca", "Cb", "Cc", "Cd", "", "C～", "C\U0001f600"]
VIDEO_IDS = ["hot"] * 8 + ["Hot", "", *(f"v{n}" for n in range(14))]
AUTHORS = ["bot"] * 10 + ["Bot", " bot", "", *(f"a{n}" for n in range(40))]
TEXTS = [
    "",
    " ",
    "null",
    'say "hi" \\ there\nand\there',
    "Ve\N{COMBINING ACUTE ACCENT}ry v\xe9ry V\xc9RY good2go 42 \U0001f600",
    "#Tag #tag x#no ##no\n#два_2 #",
    "Buy the best followers today at our shop",
    "  buy the  BEST followers\ttoday at our shop ",
    "～",
    "\U0001f600",
]
COUNTER_SAMPLES = [
    0,
    7,
    "12",
    " 7 ",
    "+3",
    "-1",
    "",
    "abc",
    "1e3",
    "12.7",
    "1,204",
    2**31,
    "9" * 20,
]
TIMESTAMP_STRINGS = [
    "",
    "unknown",
    "2024-13-01T00:00:00Z",
    "2024-02-30T00:00:00Z",
    "2024-01-09",
]
DATE_STRINGS = [
    *(f"2024-01-{n:02d}" for n in range(5, 11)),
    "2024-1-9",
    "2024-02-30",
    "",
]
LOAD_DAYS = [(2024, 1, 5), (2024, 1, 6), (2024, 1, 7), (2023, 12, 6), (2024, 2, 30)]
MALFORMED_PAYLOADS = [
    None,
    "",
    "timed out",
    '{"a": "cut',
    '[{"video_id": "v1"}]',
    "{}",
    "null",
    "{} {}",
]


def write_edge_case_datasets(root: Path, seed: int = 1) -> Path:
    return _write(root, _EdgeCaseGenerator(seed).datasets())


def write_empty_datasets(root: Path) -> Path:
    return _write(root, {name: [] for name in SCHEMAS})


def _write(root, datasets):
    for name, rows in datasets.items():
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), root / f"{name}.parquet")
    return root


class _EdgeCaseGenerator(random.Random):
    def datasets(self):
        lake_sizes = {CHANNEL: 150, VIDEO: 900, COMMENT: 700}
        page_counts = {"channel": 70, "playlist": 45, "video": 50, "comment": 260}
        return {
            "tracked_channels": [
                (name, None) for name in ["Ca", "Ca", "Cb", "cc", "Cd", "", "Cx"]
            ],
            "labelled_posts": [self.post() for _ in range(80)],
            **{
                f"{endpoint.name}_pages": [
                    self.attempt(endpoint, n) for n in range(page_counts[endpoint.name])
                ]
                for endpoint in endpoints.ENDPOINTS
            },
            **{
                f"{entity.name}_messages": [
                    self.message(entity, 3 * n) for n in range(300)
                ]
                for entity in ENTITIES
            },
            **{
                f"{entity.name}_lake": self.with_copies(
                    [self.lake_row(entity) for _ in range(size)]
                )
                for entity, size in lake_sizes.items()
            },
        }

    def with_copies(self, rows):
        return rows + self.sample(rows, len(rows) // 10)

    def with_holes(self, record, rate=0.06):
        """Randomly drop some fields and set others to null."""
        fields = {name: value for name, value in record.items() if self.random() > rate}
        return {
            name: value if self.random() > rate else None
            for name, value in fields.items()
        }

    def json_or(self, record, malformed):
        return (
            json.dumps(self.with_holes(record))
            if self.random() > 0.1
            else self.choice(malformed)
        )

    def words(self):
        return self.choice([*TEXTS, f"rare{self.randrange(60)}"])

    def names(self):
        return {
            "channel_id": self.choice(CHANNEL_IDS),
            "video_id": self.choice(VIDEO_IDS),
            "comment_id": self.choice(
                ["same", *(f"m{self.randrange(600)}" for _ in range(4))]
            ),
            "author": self.choice(AUTHORS),
            "title": self.choice(["One", "One", "one", "One ", ""]),
            "country": self.choice(["NA", "VN", "vn", "unknown"]),
            "description": self.words(),
            "text": self.words(),
        }

    def time_text(self, day_of_month):
        if self.random() < 0.08:
            return self.choice(TIMESTAMP_STRINGS)
        hour_minute = (
            f"{self.choice([0, 1, 2, 23]):02d}:{self.choice([0, 14, 15, 30, 45]):02d}"
        )
        suffix = self.choice(
            [":00Z", ":00Z", ":00.000001Z", ":00+07:00", ":00-03:30", ":00"]
        )
        return f"{day(day_of_month)}T{hour_minute}{suffix}"

    def post(self):
        label = self.choice([0, 2, 4, 4, -1])
        text = self.words()
        return self.with_holes(
            {"target": label, "id": self.randrange(-20, 40), "text": text}
        )

    def lake_row(self, entity):
        age_days = self.randrange(18)
        counters = {
            name: self.choice([0, age_days, 10 * age_days, 10 * age_days])
            for name in entity.counters
        }
        publish_offset = dt.timedelta(
            hours=6 * self.randrange(70), microseconds=self.randrange(2)
        )
        record = {
            **self.names(),
            **counters,
            "published_at": utc_timestamp(7) - publish_offset,
        }
        record["date"] = dt.date(2023, 12, 22) + dt.timedelta(days=age_days)
        if self.random() < 0.02:
            record.update(
                view_count=2**33, video_id=self.choice(["hot", f"only-{entity.name}"])
            )
        load_day = self.choice(LOAD_DAYS)
        return {
            **self.with_holes(record),
            **dict(zip(("year", "month", "day"), load_day)),
        }

    def message(self, entity, offset):
        record = {
            **self.names(),
            **{name: self.choice(COUNTER_SAMPLES) for name in entity.counters},
        }
        record.update(
            published_at=self.time_text(self.choice([8, 9])),
            date=self.choice(DATE_STRINGS),
        )
        record = {name: record[name] for name in entity.columns}
        record[self.choice(["tags", "Title"])] = self.choice(
            [[1], {"text": 1}, True, 1.5, "x"]
        )
        payload = self.json_or(record, [*MALFORMED_PAYLOADS, b"\xff{}"])
        return (
            offset,
            utc_timestamp(self.choice([8, 9, 10]), self.choice([0, 2, 23])),
            as_bytes(payload),
        )

    def attempt(self, endpoint, request_id):
        day_of_month = self.choice([11, 12])
        count = self.choice(
            [0, 1, 1, 2, 3, 40 if endpoint is endpoints.PLAYLISTS else 5]
        )
        page = {
            "items": [self.item(endpoint, day_of_month) for _ in range(count)],
            "nextPageToken": self.choice(["p1", "p1", "p2", "p3", ""]),
        }
        status = self.choice([200] * 8 + [403, None])
        body = (
            page
            if status == 200
            else {"error": {"errors": [{"reason": "forbidden"}][:count]}}
        )
        return {
            "request_id": request_id,
            "run_date": day(day_of_month),
            "channel_id": self.choice(["Ca", "Ca", "ca", "Cb", "Cd"]),
            "video_id": self.choice(["hot", "v1", "v2", "unlisted"]),
            "playlist_id": self.choice(["Pa", "Pb", "Pc"]),
            "sections": self.choice(
                [endpoints.PROFILE_SECTIONS, endpoints.UPLOADS_SECTIONS]
            ),
            "page_token": self.choice([None, None, "p1", "p1", "p2", "p3", ""]),
            "batch_tag": self.choice("xyz"),
            "fetched_at": utc_timestamp(day_of_month),
            "status": status,
            "body": self.json_or(body, MALFORMED_PAYLOADS),
        }

    def item(self, endpoint, day_of_month):
        fields = self.names()
        with_missing = self.with_holes
        published_at = self.time_text(
            day_of_month - self.choice([0, 0, 0, 0, 1, 1, 2, -1])
        )
        comment = {
            "textDisplay": fields["text"],
            "authorDisplayName": fields["author"],
            "publishedAt": published_at,
            "likeCount": self.choice(COUNTER_SAMPLES),
        }
        snippet = {
            **{name: fields[name] for name in ("title", "description", "country")},
            "publishedAt": published_at,
            "resourceId": with_missing({"videoId": fields["video_id"]}),
            "topLevelComment": {"snippet": with_missing(comment)},
        }
        counters = [
            "viewCount",
            "subscriberCount",
            "videoCount",
            "likeCount",
            "commentCount",
        ]
        item = {
            "id": fields.get(f"{endpoint.name}_id"),
            "snippet": with_missing(snippet, 0.02),
            "statistics": with_missing(
                {name: self.choice(COUNTER_SAMPLES) for name in counters}
            ),
            "contentDetails": {
                "relatedPlaylists": {"uploads": self.choice(["Pa", "Pb", "Pc"])}
            },
        }
        return with_missing(item, 0.03)
