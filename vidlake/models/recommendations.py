"""Channel recommendations for commenters.

Channels are clustered hierarchically into groups by shared commenters. A channel's score for an
author is the share of the author's comments that fall in one of its groups, times the channel's
share of that group's audience. The root group contains all channels.

Training and scoring use every author-channel interaction, yet the cost stays linear in the number
of interactions, even for an author who comments on every channel. Top-k retrieval is exact without
scoring every channel: if an author has commented on d channels of a group, their top k unseen
channels are among the group's top d + k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
)

from vidlake.operators.frames import filter_not_null, join_lookup, top_per_group
from vidlake.operators.graphs import connected_components
from vidlake.operators.ordering import with_running_total
from vidlake.storage import checkpoint

# Number of merge rounds. An extra root level holds all channels in one group.
HIERARCHY_LEVELS = 2
# Weight of higher-level groups relative to first-level groups.
PARENT_LEVEL_WEIGHT = 0.3

_GROUP_KEY = ["level", "group"]


def recommend(comments: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend up to ``top_n`` channels per author, excluding those they have commented on."""
    interactions = (
        filter_not_null(comments, "author", "channel_id")
        .groupBy("author", "channel_id")
        .count()
    )
    author_stats = interactions.groupBy("author").agg(
        count("*").alias("breadth"),
        F.sum("count").alias("comments"),
        F.max(struct("count", "channel_id"))["channel_id"].alias("home"),
    )
    interactions = checkpoint(join_lookup(interactions, author_stats, "author"))
    rankings = checkpoint(_rank_channels_by_group(_cluster_channels(interactions)))

    interest = F.sum(col("count")) / F.max("comments")
    candidate_ranks = (
        join_lookup(interactions, rankings, "channel_id")
        .groupBy("author", *_GROUP_KEY)
        .agg(count("*").alias("known"), interest.alias("interest"))
        .withColumn("place", explode(sequence(lit(1), col("known") + top_n)))
    )
    level_weight = when(col("level") == 0, 1.0).otherwise(PARENT_LEVEL_WEIGHT)
    score = col("interest") * col("share") * level_weight
    candidates = (
        candidate_ranks.join(rankings, [*_GROUP_KEY, "place"])
        .groupBy("author", "channel_id")
        .agg(F.max(score).alias("score"))
        .join(interactions, ["author", "channel_id"], "anti")
    )
    top_channels = top_per_group(
        candidates, ["author"], [desc("score"), "channel_id"], top_n
    )
    return top_channels.select("author", "rank", "channel_id", "score")


def _cluster_channels(interactions: DataFrame) -> DataFrame:
    """Return each channel's ``audience`` size and its ``groups``, from finest to coarsest."""
    # Each author adds edges of total weight 1 from their most commented channel to their others.
    non_home = interactions.filter(col("channel_id") != col("home"))
    edges = non_home.selectExpr(
        "home AS source", "channel_id AS target", "1 / (breadth - 1) AS weight"
    )
    edges = edges.union(edges.select("target", "source", "weight"))
    channels = interactions.groupBy("channel_id").agg(count("*").alias("audience"))
    channels = channels.withColumn("group", col("channel_id"))
    for level in range(HIERARCHY_LEVELS):
        edges = checkpoint(
            edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
        components = checkpoint(_merge_nearest_neighbours(edges))
        edges = _map_to_components(
            _map_to_components(edges, "source", components), "target", components
        )
        channels = _map_to_components(channels, "group", components).withColumn(
            f"at_{level}", col("group")
        )
    groups = array(*(f"at_{level}" for level in range(HIERARCHY_LEVELS)), lit(""))
    return channels.select("channel_id", "audience", groups.alias("groups"))


def _merge_nearest_neighbours(edges: DataFrame) -> DataFrame:
    """Merge each ``node`` with the neighbour whose edge weight most exceeds chance, if any does."""
    degrees = edges.groupBy("source").agg(F.sum("weight"))
    with_degrees = edges
    for endpoint in ("source", "target"):
        with_degrees = join_lookup(
            with_degrees, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    expected_weight = (
        col("source_degree")
        * col("target_degree")
        / edges.agg(F.sum("weight")).scalar()
    )
    residual = F.round((col("weight") - expected_weight) / sqrt(expected_weight), 9)
    scored_edges = with_degrees.withColumn("surprise", residual).filter(
        "source != target AND surprise > 0"
    )
    target = F.max(struct("surprise", "target"))["target"].alias("target")
    nearest_neighbours = scored_edges.groupBy("source").agg(target)
    return connected_components(
        degrees.select(col("source").alias("node")), nearest_neighbours
    )


def _map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    joined = join_lookup(
        df, components.withColumnRenamed("node", column), column, "left"
    )
    return joined.withColumn(column, coalesce("component", column)).drop("component")


def _rank_channels_by_group(channels: DataFrame) -> DataFrame:
    """Return each channel's audience rank (``place``) and ``share`` within each of its groups."""
    members = checkpoint(
        channels.select("*", posexplode("groups").alias(*_GROUP_KEY)).drop("groups")
    )
    ranked = with_running_total(
        members, _GROUP_KEY, [-col("audience"), "channel_id"], lit(1)
    )
    totals = members.groupBy(*_GROUP_KEY).agg(F.sum("audience").alias("total"))
    share = (col("audience") / col("total")).alias("share")
    rank = col("running_total").alias("place")
    return join_lookup(ranked, totals, _GROUP_KEY).select(
        *_GROUP_KEY, "channel_id", rank, share
    )
