"""Client for calling the live API from executors."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from itertools import islice
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps a resource name and query parameters to (status, body), or (None, None) with no response.
Transport = Callable[[str, Mapping[str, str]], tuple[int | None, str | None]]

# An error response is retryable if its status is 429 or at least 500, or if its body contains one
# of these reasons. Any other error, such as disabled comments, is permanent.
TOO_MANY_REQUESTS = 429
RETRYABLE_REASONS = ("quotaExceeded", "rateLimitExceeded")

_ATTEMPTS_PER_FRAME = 200


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport for the API at ``base_url``.

    The API key is read from an environment variable on the executor, which keeps it out of query
    plans, event logs and the response archive.
    """

    base_url: str
    key_variable: str = "VIDLAKE_API_KEY"
    timeout: float = 30.0

    def __call__(
        self, resource: str, query: Mapping[str, str]
    ) -> tuple[int | None, str | None]:
        query_string = urlencode({**query, "key": os.environ[self.key_variable]})
        try:
            try:
                response = urlopen(
                    f"{self.base_url}/{resource}?{query_string}", timeout=self.timeout
                )
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class ApiClient:
    """API client with configurable task concurrency, retries and exponential backoff."""

    transport: Transport
    concurrency: int = 8
    max_tries: int = 3
    backoff_seconds: float = 1.0

    def send(
        self, requests: Iterator[pd.DataFrame], resource: str, budget: int
    ) -> Iterator[pd.DataFrame]:
        """Send a task's requests in ``mapInPandas``, yielding every attempt up to ``budget``.

        Each request has its key columns, ``query`` parameters, ``tries_left`` and ``oldest_day``.
        Comment pagination stops once a page ends before ``oldest_day``; null means no cutoff.
        """
        attempts = (
            attempt
            for pdf in requests
            for request in pdf.to_dict("records")
            for attempt in self._page_through(resource, **request)
        )
        limited_attempts = islice(attempts, budget)
        while batch := list(islice(limited_attempts, _ATTEMPTS_PER_FRAME)):
            yield pd.DataFrame(batch).astype({"status": "Int32"})

    def reply(
        self, resource: str, query: Mapping[str, str], request_key: Mapping[str, Any]
    ) -> tuple[int | None, str | None]:
        """Make a single attempt. ``request_key`` identifies the request in the archive."""
        return self.transport(resource, query)

    def _page_through(
        self,
        resource: str,
        query: dict,
        tries_left: int,
        oldest_day: dt.date | None,
        **request_key: Any,
    ) -> Iterator[dict[str, Any]]:
        seen_tokens = {None, "", request_key.get("page_token")}
        while tries_left > 0:
            page_params = (
                {"pageToken": request_key["page_token"]}
                if request_key.get("page_token")
                else {}
            )
            status, body = self.reply(resource, {**query, **page_params}, request_key)
            now = dt.datetime.now(dt.timezone.utc)
            yield {**request_key, "fetched_at": now, "status": status, "body": body}
            if status == 200:
                token = (
                    _get_next_page_token(body, oldest_day)
                    if "page_token" in request_key
                    else None
                )
                if token in seen_tokens:
                    return
                seen_tokens.add(token)
                request_key["page_token"], tries_left = token, self.max_tries
            elif _is_retryable(status, body) and tries_left > 1:
                time.sleep(self.backoff_seconds * 2 ** (self.max_tries - tries_left))
                tries_left -= 1
            else:
                return


def _is_retryable(status: int | None, body: str | None) -> bool:
    if status is None or status >= 500 or status == TOO_MANY_REQUESTS:
        return True
    return any(reason in (body or "") for reason in RETRYABLE_REASONS)


def _get_next_page_token(body: str | None, oldest_day: dt.date | None) -> str | None:
    try:
        page = json.loads(body)
        token = page.get("nextPageToken")
    except (ValueError, TypeError, AttributeError):
        return None
    if not isinstance(token, str) or (oldest_day and _ends_before(page, oldest_day)):
        return None
    return token


def _ends_before(page: dict, day: dt.date) -> bool:
    try:
        raw_timestamp = page["items"][-1]["snippet"]["topLevelComment"]["snippet"][
            "publishedAt"
        ]
        published_at = dt.datetime.fromisoformat(raw_timestamp)
    except (LookupError, TypeError, ValueError):
        return False
    return (published_at - (published_at.utcoffset() or dt.timedelta())).date() < day
