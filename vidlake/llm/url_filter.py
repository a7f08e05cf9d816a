"""Allow or block URLs with a sort-merge range join, using only DataFrame operations.

With its labels reversed, a host sorts directly before all its subdomains, just as a path sorts
before its extensions. Every rule is therefore a key range, and any two ranges are either nested or
disjoint. One sorted sweep finds the rules matching a URL's host, and a second finds those matching
its path. Rules are never broadcast, and a host's URLs do not need to share a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sha2,
    size,
    split,
    struct,
    substring_index,
    translate,
    trim,
    unhex,
    when,
)

from vidlake.llm.corpus import temp_column_name
from vidlake.operators import frames, ordering
from vidlake.storage import checkpoint, checkpoint_and_count

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the ``url`` path. The
    longest rule takes precedence, with ties going to the longer host and then to block. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. Null and duplicate ids pass
    through. A rule without a path matches every path; one without a host or verdict is ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    matches = _best_matching_rules(
        parsed.select("host", "path").distinct(), _canonicalize_rules(rules)
    )
    return frames.join_lookup(parsed, matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def normalize_url(url: Column) -> Column:
    """Reduce a URL to ``://``, host and path, so alternative host spellings cannot bypass rules.

    Strips user info, the port and trailing dots from the host. An empty path becomes ``/``; other
    paths are unchanged. A URL that is null or has no ``://`` has an empty host.
    """
    trimmed = trim(coalesce(url, lit("")), lit(" \t\r\n"))
    authority, path = (
        regexp_extract(trimmed, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = regexp_replace(substring_index(authority, "@", -1), r":\d*\z", "")
    normalized_path = when(path == "", "/").otherwise(path)
    return concat(lit("://"), rtrim(host, lit(".")), normalized_path)


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the rows whose normalized ``url`` is allowed, keeping all columns.

    Ids are ignored, and each distinct URL is classified once. If the blocked set is small enough
    to broadcast, no other column is shuffled.
    """

    def hash_url(normalized_url: Column) -> Column:
        return unhex(sha2(normalized_url, 256))

    url = col("url")
    join_key = temp_column_name(pages)
    urls = (
        pages.select(normalize_url(url).alias("url"))
        .distinct()
        .withColumn("page_id", hash_url(url))
    )
    blocked = classify_urls(urls, rules, default).filter(col("verdict") == "block")
    hashes = frames.broadcast_if_small(
        *checkpoint_and_count(blocked.select("page_id").toDF(join_key))
    )
    return pages.join(hashes, hash_url(normalize_url(url)) == col(join_key), "anti")


def with_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each probe's ``item`` and a ``stack`` of the prefixes of its key, shortest first.

    Both inputs have a ``key`` column, which must be unique in ``prefixes``. The sweep tracks the
    latest prefix at each nesting depth and, at each probe, drops those whose range has ended.
    """
    nested = checkpoint(_with_depth(prefixes))
    depths = range(1, (nested.agg(F.max("depth")).first()[0] or 1) + 1)
    events = nested.unionByName(
        probes.withColumn("sweep", lit(0)), allowMissingColumns=True
    )
    levels = {
        f"at_{depth}": when(col("depth") == depth, col("prefix")) for depth in depths
    }
    # Prefix rows have a null item, so they sort before probes with the same key.
    running = ordering.with_running_max(
        checkpoint(events), ["sweep"], ["key", "item"], levels
    )
    stack = F.filter(array(*levels), lambda prefix: col("key").startswith(prefix.key))
    return running.filter(isnull("depth")).select("item", stack.alias("stack"))


def _with_depth(prefixes: DataFrame) -> DataFrame:
    """Add each prefix's nesting depth: the number of ranges containing it, including its own."""
    range_start = col("key").cast("binary")
    # Byte 0xFF never occurs in UTF-8, so this sorts after every string that starts with the key.
    range_end = concat(range_start, lit(b"\xff"))
    bounds = prefixes.select(
        lit(0).alias("sweep"),
        "key",
        struct("key", *prefixes.drop("key").columns).alias("prefix"),
        F.stack(lit(2), range_start, lit(1), range_end, lit(-1)).alias("bound", "step"),
    )
    totals = ordering.with_running_total(
        checkpoint(bounds), ["sweep"], ["bound"], col("step")
    )
    depth = col("running_total").alias("depth")
    return totals.filter("step = 1").select("sweep", "key", "prefix", depth)


def _ascii_lower(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _host_key(host: Column) -> Column:
    """Map ``www.example.org`` to ``org.example.www.``; the last dot stops partial label matches."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    return concat(host_key, lit("#"), path)


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path. Block sorts after allow, so it takes precedence."""
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
    keys = _ascii_lower(col("host")).alias("host"), coalesce("path", lit("")).alias(
        "path"
    )
    return checkpoint(valid_rules.groupBy(*keys).agg(F.max("verdict").alias("verdict")))


def _best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each matched ``host`` and ``path``."""
    host_key = _host_key(col("host"))
    by_host = with_matching_prefixes(
        urls.select(host_key.alias("key"), struct("host", "path").alias("item")),
        rules.select(host_key.alias("key")).distinct(),
    )
    host_matches = by_host.select("item", explode("stack.key").alias("rule_host"))
    by_path = with_matching_prefixes(
        host_matches.select(
            _path_key(col("rule_host"), col("item.path")).alias("key"), "item"
        ),
        rules.select(
            _path_key(host_key, col("path")).alias("key"),
            concat("host", "path").alias("rule"),
            length("host").alias("host_length"),
            "verdict",
        ),
    )
    longest_path_matches = by_path.filter(size("stack") > 0).select(
        "item.*", inline(F.slice("stack", -1, 1))
    )
    best_rule = F.max(struct(length("rule"), "host_length", "rule", "verdict")).alias(
        "best"
    )
    best_matches = longest_path_matches.groupBy("host", "path").agg(best_rule)
    return best_matches.select("host", "path", "best.rule", "best.verdict")
