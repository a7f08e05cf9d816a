"""Ordering of pages that are linked by continuation tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    element_at,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from vidlake.operators.frames import broadcast_if_small, filter_not_null, join_lookup
from vidlake.storage import checkpoint

# Chains of up to this many pages are traversed within one row; longer ones use iterative joins.
MAX_SHORT_CHAIN_LENGTH = 1024

# The empty token identifies the first page, and a page without a next token links back to it. This
# leaves only two termination conditions for a chain: an already visited page or a missing page.
_FIRST_PAGE_TOKEN = ""


def find_long_chains(
    pages: DataFrame, chain_key: Sequence[str], threshold: int = MAX_SHORT_CHAIN_LENGTH
) -> DataFrame:
    """Return the keys of chains with more than ``threshold`` rows after their first page."""
    sizes = filter_not_null(pages, "page_token").groupBy(*chain_key).count()
    return sizes.filter(col("count") > threshold).select(*chain_key)


def number_pages(
    pages: DataFrame,
    chain_key: Sequence[str],
    long_chains: DataFrame,
    long_count: int | None = None,
) -> DataFrame:
    """Return ``request_id`` and zero-based ``page_no`` for pages reachable from a chain's start.

    ``pages`` has the ``chain_key`` columns, ``request_id``, ``page_token`` (null on a first page
    and unique within a chain) and ``next_token``. A chain ends at a token that is null or empty,
    has no page, or was already visited. ``long_chains`` comes from :func:`find_long_chains`; it is
    passed in because callers can usually compute and count it without reading any page content.
    """
    links = pages.filter(~col("page_token").eqNullSafe(_FIRST_PAGE_TOKEN)).select(
        *chain_key,
        "request_id",
        coalesce("page_token", lit(_FIRST_PAGE_TOKEN)).alias("token"),
        coalesce("next_token", lit(_FIRST_PAGE_TOKEN)).alias("target"),
    )
    long_count = long_chains.count() if long_count is None else long_count
    if not long_count:
        return _number_short_chains(links, chain_key)
    long_flags = broadcast_if_small(
        long_chains.withColumn("long", lit(True)), long_count
    )
    links = checkpoint(join_lookup(links, long_flags, list(chain_key), "left"))
    numbered = _number_short_chains(links.filter(isnull("long")), chain_key)
    return numbered.unionByName(
        _number_by_pointer_doubling(links.filter(isnotnull("long")), chain_key)
    )


def _number_short_chains(links: DataFrame, chain_key: Sequence[str]) -> DataFrame:
    """Collect each short chain's links into a map and traverse it. Takes one shuffle."""
    entry = struct("token", struct("target", "request_id"))
    chains = links.groupBy(*chain_key).agg(
        map_from_entries(collect_list(entry)).alias("links")
    )

    def get_link(token: Column) -> Column:
        return try_element_at("links", token)

    def extend_path(path: Column, _: Column) -> Column:
        target = get_link(element_at(path, -1))["target"]
        return array_union(path, array(coalesce(target, lit(_FIRST_PAGE_TOKEN))))

    tokens = aggregate(map_keys("links"), array(lit(_FIRST_PAGE_TOKEN)), extend_path)
    request_ids = transform(tokens, lambda token: get_link(token)["request_id"])
    return chains.select(
        posexplode(request_ids).alias("page_no", "request_id")
    ).dropna()


def _number_by_pointer_doubling(
    links: DataFrame, chain_key: Sequence[str]
) -> DataFrame:
    """Number a chain of n pages in about log2(n) passes, each distributed across the cluster.

    Before a pass, the first ``stride`` pages are numbered and each page's ``ahead`` points to the
    page ``stride`` positions later. The pass numbers the next ``stride`` pages and doubles the stride.
    """
    targets = links.select(*chain_key, "token", "request_id").toDF(
        *chain_key, "target", "ahead"
    )
    linked = links.join(targets, [*chain_key, "target"], "left")
    initial_page_no = when(col("token") == _FIRST_PAGE_TOKEN, 0).alias("page_no")
    pages = checkpoint(linked.select("request_id", "ahead", initial_page_no))
    stride = 1
    while not pages.filter(col("page_no") == stride - 1).isEmpty():
        candidate_numbers = (
            filter_not_null(pages, "page_no", "ahead")
            .groupBy(col("ahead").alias("request_id"))
            .agg((F.min("page_no") + stride).alias("offered"))
        )
        pointers = pages.select("request_id", "ahead").toDF("via", "beyond")
        # A page with a null pointer joins to itself, which avoids skew on a null join key.
        advanced = (
            pages.join(candidate_numbers, "request_id", "left")
            .withColumn("via", coalesce("ahead", "request_id"))
            .join(pointers, "via")
        )
        page_no = coalesce("page_no", "offered").alias("page_no")
        pages = checkpoint(
            advanced.select("request_id", col("beyond").alias("ahead"), page_no)
        )
        stride *= 2
    return pages.select("page_no", "request_id").dropna()
