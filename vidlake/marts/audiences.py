"""Channel audience marts: commenter retention, reach, overlap, communities and influence."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from vidlake.entities import COMMENT
from vidlake.functions.times import utc_day, week_start
from vidlake.operators.frames import filter_not_null, join_lookup
from vidlake.operators.graphs import connected_components, page_rank
from vidlake.operators.ordering import with_previous
from vidlake.operators.overlap import SimilarityThresholds, find_similar_sets
from vidlake.operators.repeats import merge_duplicates
from vidlake.storage import checkpoint

SIGNIFICANT_OVERLAP = SimilarityThresholds(min_jaccard=Fraction(1, 20), min_shared=2)

# A sketch with 2**14 registers takes 16 KB at most and has a standard error below 1%.
SKETCH_BITS = 14


def compute_cohort_retention(comments: DataFrame) -> DataFrame:
    """Compute weekly retention for each channel's weekly cohorts of first-time commenters."""
    week = week_start(utc_day("published_at"))
    weekly_activity = (
        filter_not_null(comments, "channel_id", "author", "published_at")
        .select("channel_id", "author", week.alias("week"))
        .distinct()
        .withColumn(
            "cohort_week",
            F.min("week").over(Window.partitionBy("channel_id", "author")),
        )
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active_counts = weekly_activity.groupBy(
        "channel_id", "cohort_week", weeks_later
    ).count()
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("count").over(Window.partitionBy("channel_id", "cohort_week"))
    return active_counts.select(
        "channel_id",
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        col("count").alias("active_authors"),
        (col("count") / cohort_size).alias("retention"),
    )


def build_daily_commenter_sketches(comments: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of authors per ``channel_id`` and ``comment_date``."""
    # Hash author names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("author"), SKETCH_BITS)
    return (
        filter_not_null(comments, "channel_id", "author", "published_at")
        .groupBy("channel_id", utc_day("published_at").alias("comment_date"))
        .agg(sketch.alias("sketch"))
    )


def rollup_commenter_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct commenters per channel and week. Null marks a total over that dimension."""
    weekly = sketches.withColumn("week_start", week_start("comment_date"))
    commenters = hll_sketch_estimate(hll_union_agg("sketch")).alias("commenters")
    return weekly.cube("channel_id", "week_start").agg(commenters)


def overlap(
    comments: DataFrame, thresholds: SimilarityThresholds = SIGNIFICANT_OVERLAP
) -> DataFrame:
    """Find all channel pairs whose commenter sets meet the similarity thresholds."""
    memberships = filter_not_null(comments, "channel_id", "author").select(
        col("channel_id").alias("set_id"), col("author").alias("member")
    )
    shared = col("shared")
    return find_similar_sets(memberships, thresholds).select(
        col("set_a").alias("channel_a"),
        col("set_b").alias("channel_b"),
        col("size_a").alias("authors_a"),
        col("size_b").alias("authors_b"),
        shared.alias("shared_authors"),
        (shared / (col("size_a") + col("size_b") - shared)).alias("jaccard"),
    )


def detect_communities(comments: DataFrame) -> DataFrame:
    """Find connected components of the audience overlap graph, labeled by minimum channel ID."""
    nodes = filter_not_null(comments, "channel_id", "author").select(
        col("channel_id").alias("node")
    )
    edges = checkpoint(
        overlap(comments).select("channel_a", "channel_b").toDF("source", "target")
    )
    endpoints = edges.select(explode(array("source", "target")).alias("node"))
    degrees = endpoints.groupBy("node").count()
    components = connected_components(nodes.distinct(), edges)
    sizes = components.groupBy("component").agg(count("*").alias("community_size"))
    return join_lookup(
        components.join(degrees, "node", "left"), sizes, "component"
    ).select(
        col("node").alias("channel_id"),
        col("component").alias("community_id"),
        "community_size",
        zeroifnull("count").alias("links"),
    )


def compute_influence_scores(
    comments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over channel transitions between each author's consecutive comments."""
    events = filter_not_null(
        merge_duplicates(comments, COMMENT), "author", "channel_id", "published_at"
    )
    events = events.select("author", "published_at", "comment_id", "channel_id")
    transitions = checkpoint(
        with_previous(events, ["author"], ["published_at", "comment_id"], "channel_id")
        .groupBy(col("previous").alias("source"), col("channel_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    is_cross_channel = col("source") != col("target")
    edges = transitions.filter(is_cross_channel)
    # Every comment is the target of a transition, so channels with no inbound edges are included.
    in_degrees = transitions.groupBy(col("target").alias("node"))
    in_degrees = in_degrees.agg(
        F.sum(when(is_cross_channel, col("weight"))).alias("moves_in")
    )
    out_degrees = edges.groupBy(col("source").alias("node"))
    out_degrees = out_degrees.agg(F.sum("weight").alias("moves_out"))
    ranked = page_rank(in_degrees, edges, iterations, damping).join(
        out_degrees, "node", "left"
    )
    return ranked.fillna(0, ["moves_in", "moves_out"]).select(
        col("node").alias("channel_id"), "score", "moves_in", "moves_out"
    )
