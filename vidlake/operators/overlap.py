"""Exact set similarity join that avoids comparing all pairs.

A member of n sets would generate n * n / 2 candidate pairs, so the most frequent members are
excluded from candidate generation (prefix filtering: Xiao et al., 2008). A set that needs k shared
members to qualify can exclude k - 1 of its own (the suffix) and still find every match through the
rest (the prefix). Suffixes are verified afterwards, only for pairs that can still qualify. There
are no false negatives, and all counts are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, lit, struct, when

from vidlake.operators.frames import join_in_tiles, join_lookup
from vidlake.storage import checkpoint


@dataclass(frozen=True)
class SimilarityThresholds:
    """Minimum Jaccard similarity and overlap for two sets to count as similar."""

    min_jaccard: Fraction
    min_shared: int

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        union_size = size + other_size - overlap
        meets_jaccard = (
            overlap * self.min_jaccard.denominator
            >= union_size * self.min_jaccard.numerator
        )
        return meets_jaccard & (overlap >= self.min_shared)


def find_similar_sets(
    memberships: DataFrame, similarity: SimilarityThresholds
) -> DataFrame:
    """Return all similar pairs as ``set_a`` < ``set_b``, with ``size_a``, ``size_b`` and ``shared``.

    ``memberships`` has the non-null columns ``set_id`` and ``member``; duplicates are ignored.
    """
    members = _with_member_frequency(memberships)
    limits = _compute_search_limits(members, similarity)
    members = checkpoint(
        join_lookup(members.filter(col("reach") > 1), limits, "set_id")
    )
    candidates = checkpoint(_generate_candidate_pairs(members, similarity))

    suffix_members = members.filter(col("reach") > col("as_smaller.max_reach"))
    suffix_matches = (
        candidates.join(suffix_members, col("a.set_id") == col("set_id"))
        .filter(col("reach") > col("a.max_reach"))
        .select("a", "b", col("b.set_id").alias("set_id"), "member")
        .join(members, ["set_id", "member"], "semi")
        .select("a", "b", lit(1).alias("shared"))
    )
    pairs = (
        candidates.unionByName(suffix_matches)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(similarity.holds(col("shared"), col("a.size"), col("b.size")))
    )
    sides = [struct(f"{side}.set_id", f"{side}.size") for side in "ab"]
    first = least(*sides)
    second = greatest(*sides)
    return pairs.select(
        first["set_id"].alias("set_a"),
        second["set_id"].alias("set_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
    )


def _with_member_frequency(memberships: DataFrame) -> DataFrame:
    """Deduplicate memberships and add ``reach``, the number of sets containing the member."""
    deduplicated = memberships.select("set_id", "member").distinct()
    frequencies = deduplicated.groupBy("member").agg(count("*").alias("reach"))
    return checkpoint(join_lookup(deduplicated, frequencies, "member"))


def _compute_search_limits(
    members: DataFrame, similarity: SimilarityThresholds
) -> DataFrame:
    """Compute each set's prefix frequency limit (``max_reach``) and suffix size (``set_aside``).

    As the larger of a pair, a set must allow for the other being a subset of it. As the smaller, it
    is compared with sets of at least its own size, so it needs more overlap and can exclude more.
    """
    set_window = Window.partitionBy("set_id")
    size = col("size")
    cumulative_count = col("widest")
    histogram = (
        members.groupBy("set_id", "reach")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn("widest", F.sum("count").over(set_window.orderBy(desc("reach"))))
    )
    suffix_size = (cumulative_count - col("count")).alias("set_aside")
    limit = struct(col("reach").alias("max_reach"), "set_id", size, suffix_size)
    return histogram.groupBy("set_id").agg(
        F.max(when(similarity.holds(cumulative_count, size, size), limit)).alias(
            "as_smaller"
        ),
        F.max(
            when(similarity.holds(cumulative_count, size, cumulative_count), limit)
        ).alias("as_larger"),
    )


def _meetings(members: DataFrame, similarity: SimilarityThresholds) -> DataFrame:
    """Return one row per shared prefix member for each pair of sets with compatible sizes."""

    def select_prefix(role: str) -> DataFrame:
        return members.filter(col("reach") <= col(role)["max_reach"]).select(
            "member", role
        )

    def sort_key(side: Column) -> Column:
        return struct(side["size"].alias("size"), side["set_id"].alias("set_id"))

    smaller = col("as_smaller")
    larger = col("as_larger")
    sizes_compatible = similarity.holds(
        smaller["size"], smaller["size"], larger["size"]
    )
    joined = join_in_tiles(
        select_prefix("as_smaller"), select_prefix("as_larger"), ["member"]
    )
    return joined.filter((sort_key(smaller) < sort_key(larger)) & sizes_compatible)


def _generate_candidate_pairs(
    members: DataFrame, similarity: SimilarityThresholds
) -> DataFrame:
    """Return the pairs that may qualify, with their prefix overlap as ``shared``.

    Set ``a`` has the lower frequency limit, so only its suffix can increase the overlap.
    """
    roles = ("as_smaller", "as_larger")
    max_overlap = col("shared") + col("a.set_aside")
    return (
        _meetings(members, similarity)
        .groupBy(least(*roles).alias("a"), greatest(*roles).alias("b"))
        .agg(count("*").alias("shared"))
        .filter(similarity.holds(max_overlap, col("a.size"), col("b.size")))
    )
