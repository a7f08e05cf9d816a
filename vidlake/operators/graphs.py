"""Iterative graph algorithms, checkpointed so that losing an executor costs only one iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from vidlake.operators import frames
from vidlake.storage import checkpoint, checkpoint_and_count

LINKS_PER_TASK = 1_000_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node id reachable from it."""
    labelled = nodes.join(find_component_roots(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a smaller node.

    ``edges`` has the columns ``source`` and ``target`` and is treated as undirected. Edges are
    rewired until each component is a star around its smallest node (Kiveris et al., 2014). This
    takes about log(n) iterations even for a long path, and never collects a node's adjacency list.
    """
    links = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("lower"),
    )
    links, edge_count = _checkpoint_distinct_edges(links)
    while not _is_star_forest(links):
        rewired = _rewire_lower_neighbours(
            _rewire_higher_neighbours(links, edge_count), edge_count
        )
        links, edge_count = _checkpoint_distinct_edges(rewired)
    return links.toDF("node", "component")


def _checkpoint_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count distinct edges, coalescing small results since they are reread often."""
    edges, edge_count = checkpoint_and_count(edges.distinct())
    num_partitions = max(
        edge_count // LINKS_PER_TASK, edges.sparkSession.sparkContext.defaultParallelism
    )
    return edges.coalesce(num_partitions), edge_count


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, edge_count: int
) -> DataFrame:
    """Add ``least``, an endpoint's smallest lower neighbour. ``edge_count`` is an upper bound."""
    min_neighbours = edges.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("lower").alias("least")
    )
    return frames.join_lookup(
        edges,
        frames.broadcast_if_small(min_neighbours, edge_count),
        endpoint_col,
        "left",
    )


def _rewire_higher_neighbours(edges: DataFrame, edge_count: int) -> DataFrame:
    """Large-star step: replace each lower endpoint with its own smallest lower neighbour, if any."""
    joined = _with_min_neighbour(edges, "lower", edge_count)
    return joined.select("node", coalesce("least", "lower").alias("lower"))


def _rewire_lower_neighbours(edges: DataFrame, edge_count: int) -> DataFrame:
    """Small-star step: connect each node and its lower neighbours to the smallest of them."""
    new_node = when(col("lower") == col("least"), col("node")).otherwise(col("lower"))
    joined = _with_min_neighbour(edges, "node", edge_count)
    return joined.select(new_node.alias("node"), col("least").alias("lower"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has exactly one edge."""
    by_endpoint = edges.unpivot([], ["node", "lower"], "role", "end").groupBy("end")
    has_extra_edges = (count("*") > 1) & bool_or(col("role") == "node")
    return by_endpoint.agg(has_extra_edges.alias("tangled")).filter("tangled").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add the weighted PageRank ``score`` of each ``node`` after a fixed number of iterations.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. Dangling nodes distribute their
    score over all nodes. Scores sum to 1, so any mass not propagated along edges is shared equally,
    which takes one scalar per iteration rather than a join with all nodes.
    """
    nodes = checkpoint(nodes)
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transition_prob = (col("weight") / col("outgoing")).alias("share")
    # Zero-weight self-loops keep nodes without incoming edges in every aggregation.
    transitions = checkpoint(
        frames.join_lookup(edges, out_weights, "source")
        .select(col("source").alias("node"), "target", transition_prob)
        .union(nodes.select("node", "node", lit(0.0)))
    )
    if node_count <= frames.BROADCAST_ROWS:
        # With scores broadcast and transitions partitioned by target, iterations need no shuffle.
        transitions = transitions.repartition("target")
    transitions.persist()

    scores = nodes.select("node", lit(1 / node_count).alias("score"))
    inflow = (F.sum(col("score") * col("share")) * damping).alias("inflow")
    for _ in range(iterations):
        contributions = transitions.join(
            frames.broadcast_if_small(scores, node_count), "node"
        )
        inflows = checkpoint(contributions.groupBy("target").agg(inflow))
        base_score = (1 - inflows.agg(F.sum("inflow")).scalar()) / node_count
        scores = inflows.select("target", col("inflow") + base_score).toDF(
            "node", "score"
        )
    transitions.unpersist()
    return nodes.join(scores, "node")
