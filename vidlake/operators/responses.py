"""Extract response pages and failed requests from stored request attempts.

A request's response is its latest attempt with status 200. If that body is not a JSON object, the
response has no items; there is no fallback to an earlier successful attempt.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from vidlake.concurrency import run_concurrently
from vidlake.operators.chains import find_long_chains, number_pages
from vidlake.operators.documents import parse_array_elements, with_json_object
from vidlake.sources.endpoints import Endpoint
from vidlake.storage import checkpoint

_ERROR_SCHEMA = "struct<error: struct<errors: array<struct<reason: string>>>>"


def succeeded() -> Column:
    """Check whether an attempt returned status 200. Timeouts have no status and count as failures."""
    return col("status").eqNullSafe(200)


def with_parsed_page(attempts: DataFrame, item_schema: str) -> DataFrame:
    """Replace ``body`` with its parsed ``items`` and ``next_token``, and a ``readable`` flag."""
    body = when(succeeded(), col("body"))
    item_type = f"struct<{item_schema}>"
    schema = f"struct<items: array<{item_type}>, nextPageToken: string>"
    is_parsed = isnotnull("page")
    # A single non-object item makes the whole array null. Only those pages are parsed again.
    items = coalesce(
        "page.items", when(is_parsed, parse_array_elements(body, "items", item_type))
    )
    page_cols = {
        "readable": is_parsed,
        "items": items,
        "next_token": col("page.nextPageToken"),
    }
    return (
        with_json_object(attempts, "page", body, schema)
        .withColumns(page_cols)
        .drop("page", "body")
    )


def _parse_successful_attempts(attempts: DataFrame, endpoint: Endpoint) -> DataFrame:
    return with_parsed_page(attempts.filter(succeeded()), endpoint.item_schema)


def _get_latest_attempts(
    pages: DataFrame, endpoint: Endpoint, *columns: str
) -> DataFrame:
    latest = max_by(struct("request_id", *columns), "request_id").alias("last")
    return (
        pages.groupBy(*endpoint.request).agg(latest).select(*endpoint.request, "last.*")
    )


def get_successful_responses(attempts: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the request columns, ``request_id`` and ``items`` for each successful request."""
    return _get_latest_attempts(
        _parse_successful_attempts(attempts, endpoint), endpoint, "items"
    )


def links(
    attempts: DataFrame, endpoint: Endpoint, stop_after: Column | None = None
) -> DataFrame:
    """Return the request columns, ``request_id`` and ``next_token`` for each successful request.

    ``stop_after`` is a predicate on a page's ``items``; where it is true, the token is set to null.
    """
    pages = _apply_stop_condition(
        _parse_successful_attempts(attempts, endpoint), stop_after
    )
    return _get_latest_attempts(pages, endpoint, "next_token")


def follow_pagination(
    attempts: DataFrame,
    endpoint: Endpoint,
    stop_after: Column | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Follow page tokens from each listing's first page and return the pages with their ``page_no``.

    Each body is parsed once, before any shuffle, and ``keep`` reduces ``items`` to what is needed.
    Page order is computed from the tokens alone and joined back on the unique ``request_id``, so
    even the longest listing is distributed evenly across the cluster.
    """
    pages = _apply_stop_condition(
        _parse_successful_attempts(attempts, endpoint), stop_after
    ).drop("fetched_at", "status")
    if keep is not None:
        pages = pages.withColumn("items", keep)
    long_chains = find_long_chains(attempts, endpoint.chain)
    pages, long_chain_count = run_concurrently(
        attempts.sparkSession, partial(checkpoint, pages), long_chains.count
    )
    tokens = _get_latest_attempts(pages, endpoint, "next_token")
    return pages.join(
        number_pages(tokens, endpoint.chain, long_chains, long_chain_count),
        "request_id",
    )


def _apply_stop_condition(pages: DataFrame, stop_after: Column | None) -> DataFrame:
    if stop_after is None:
        return pages
    return pages.withColumn(
        "next_token", when(stop_after, None).otherwise(col("next_token"))
    )


def failures(
    attempts: DataFrame, endpoint: Endpoint, among: DataFrame | None = None
) -> DataFrame:
    """Return each request that never succeeded, with its last attempt's status and error reason.

    If given, ``among`` has a subset of the request columns and limits the result to matching rows.
    """
    outcome = struct(
        "request_id", "status", when(~succeeded(), col("body")).alias("body")
    )
    requests = attempts.groupBy(*endpoint.request).agg(
        count("*").alias("attempts"),
        bool_or(succeeded()).alias("answered"),
        max_by(outcome, "request_id").alias("last"),
    )
    failed_requests = requests.filter(~col("answered"))
    if among is not None:
        failed_requests = failed_requests.join(among, among.columns, "semi")
    return with_json_object(
        failed_requests, "reply", col("last.body"), _ERROR_SCHEMA
    ).select(
        lit(endpoint.name).alias("endpoint"),
        "run_date",
        col(endpoint.subject[-1]).alias("subject"),
        col(endpoint.detail).alias("detail"),
        "attempts",
        col("last.request_id").alias("last_request_id"),
        col("last.status").alias("last_status"),
        get("reply.error.errors", 0)["reason"].alias("reason"),
    )
