import io
import json
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pandas as pd
import pytest

from tests.fake_api import FakeApi
from tests.support import day, make_df, rows
from vidlake.plans.fetch import read_attempt_log, fetch
from vidlake.sources import api
from vidlake.sources.api import ApiClient, HttpTransport
from vidlake.sources.endpoints import CHANNELS


def get_attempt_statuses(data_folder, subject):
    """Return the page token and status of each request attempt for a subject, oldest first."""
    attempts_df = read_attempt_log(data_folder.responses()).where(
        f"subject = '{subject}'"
    )
    return [row[1:] for row in rows(attempts_df, "request_id", "detail", "status")]


def get_successful_responses(data_folder):
    return rows(
        read_attempt_log(data_folder.responses()).where("status = 200"),
        "subject",
        "detail",
        "body",
    )


def test_fetches_all_playlist_pages(fetched):
    assert get_attempt_statuses(fetched, "uploads-big") == [(None, 200), ("at-50", 200)]


def test_comment_pagination_stops_after_covering_previous_day(fetched):
    assert get_attempt_statuses(fetched, "big-0") == [(None, 200), ("at-3", 200)]


def test_retries_only_transient_failures(fetched):
    assert get_attempt_statuses(fetched, "uploads-small") == [(None, 503), (None, 200)]
    assert get_attempt_statuses(fetched, "big-2") == [(None, 403)]
    assert get_attempt_statuses(fetched, "big-3") == [(None, None)] * 3


def test_reading_run_date_does_not_list_files_from_other_runs(spark, folder):
    archive = folder.responses()
    imported_df = make_df(
        spark, CHANNELS.attempt_schema, [{"request_id": 5, "run_date": day(11)}]
    )
    imported_df.coalesce(1).write.parquet(archive.journal(CHANNELS).path)
    for day_of_month in (11, 12):
        outcome_df = make_df(
            spark, CHANNELS.outcome_schema, [{"run_date": day(day_of_month)}]
        ).coalesce(1)
        archive.add(CHANNELS, day(day_of_month), outcome_df)

    attempts_df = archive.on(day(11)).attempts(CHANNELS)
    assert rows(attempts_df, "request_id") == [(5,), (6,)]
    assert len(attempts_df.inputFiles()) == 2
    assert archive.on(day(13)).attempts(CHANNELS).isEmpty()


def test_fetch_respects_quota_and_resumes_without_refetching(
    fetched, folder, monkeypatch
):
    client = ApiClient(FakeApi(), concurrency=1, backoff_seconds=0)
    channels = fetched.tracked_channels()
    # The quota covers six channel requests and the first of the big channel's two playlist pages.
    assert not fetch(channels, day(11), client, folder.responses(), quota=7)
    assert read_attempt_log(folder.responses()).count() == 7
    assert get_attempt_statuses(folder, "uploads-big") == [(None, 200)]

    monkeypatch.setattr("vidlake.plans.fetch.ATTEMPTS_PER_PASS", 40)
    assert fetch(channels, day(11), client, folder.responses(), quota=1000)
    assert get_successful_responses(folder) == get_successful_responses(fetched)


@pytest.mark.parametrize(
    "body, pages",
    [('{"nextPageToken": "same"}', 2), ('{"nextPageToken": ""}', 1), ('{"ite', 1)],
)
def test_pagination_stops_on_repeated_token_empty_token_or_malformed_body(body, pages):
    request = {"page_token": None, "query": {}, "tries_left": 3, "oldest_day": day(10)}
    client = ApiClient(lambda resource, query: (200, body))
    assert (
        len(pd.concat(client.send([pd.DataFrame([request])], "commentThreads", 100)))
        == pages
    )


def test_http_transport_maps_responses_errors_and_timeouts_to_status_and_body(
    monkeypatch,
):
    def fake_urlopen(url, timeout):
        if "id=slow" in url:
            raise URLError(TimeoutError())
        if "id=gone" in url:
            raise HTTPError(url, 404, "Not Found", {}, io.BytesIO(b"{}"))
        return addinfourl(io.BytesIO(json.dumps(url).encode()), {}, url, 200)

    monkeypatch.setattr(api, "urlopen", fake_urlopen)
    # The API key and URL are dummy values.
    monkeypatch.setenv("VIDLAKE_API_KEY", "not-a-key")
    transport = HttpTransport("https://api.example/v3")
    url = "https://api.example/v3/videos?id=a%2Cb&key=not-a-key"
    assert transport("videos", {"id": "a,b"}) == (200, json.dumps(url))
    assert transport("videos", {"id": "gone"}) == (404, "{}")
    assert transport("videos", {"id": "slow"}) == (None, None)
