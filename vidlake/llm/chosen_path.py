"""Chosen Path trees for set similarity candidate generation (Christiani, Pagh, Sivertsen, 2018).

Each set is represented by a MinHash signature, with one token per hash function. Two sets match
on a token with probability equal to their Jaccard similarity. Each tree node samples some tokens
and partitions its sets by their values. Nodes are split until they are small enough for all-pairs
comparison, and independent trees are added until the target recall is met.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from vidlake.llm import arrays
from vidlake.llm.tasks import Batches, map_batches
from vidlake.operators import frames
from vidlake.storage import checkpoint, checkpoint_and_count

SIGNATURE_TOKENS = 256
TOKENS_PER_STEP = 3
LEAF_SIZE = 64
# Nodes with up to this many sets are split within one task. Larger nodes are split across tasks.
TASK_SIZE = 512
_NODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class TreeConfig:
    """Tree count, branching factor, and minimum number of matching tokens per candidate pair."""

    count: int
    branches: int
    min_agreement: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float) -> TreeConfig:
        """Return a config that finds a pair at exactly ``similarity`` with probability ``recall``.

        The false negative budget is split evenly between pairs that match on too few tokens by
        chance and pairs that every tree separates, at any depth. More similar pairs have higher
        recall.
        """
        if not (0.5 <= similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "similarity must be from 0.5 to 1, and recall between 0 and 1"
            )
        miss_budget = (1 - recall) / 2
        matches = np.arange(SIGNATURE_TOKENS + 1)
        coefficients = np.array(
            [math.comb(SIGNATURE_TOKENS, k) for k in matches], float
        )
        pmf = (
            coefficients
            * similarity**matches
            * (1 - similarity) ** (SIGNATURE_TOKENS - matches)
        )
        min_agreement = int(np.searchsorted(pmf.cumsum(), miss_budget, "right"))
        p_collision = (matches[min_agreement:] / SIGNATURE_TOKENS) ** TOKENS_PER_STEP
        # With more than one shared child on average, a pair can keep colliding at any depth.
        branches = math.ceil(1.1 / p_collision[0])
        p_separated = np.zeros(len(p_collision))
        for _ in range(1000):
            p_separated = (1 - p_collision * (1 - p_separated)) ** branches
        n_trees = 1
        while (
            pmf[min_agreement:] @ (1 - p_collision * (1 - p_separated)) ** n_trees
            > miss_budget
        ):
            n_trees += 1
        return cls(n_trees, branches, min_agreement)

    @property
    def crowded_agreement(self) -> float:
        """Matching token count above which a node's children hold more sets in total than it does."""
        shared_fraction = self.branches ** (-1 / TOKENS_PER_STEP)
        return SIGNATURE_TOKENS * shared_fraction / (2 - shared_fraction)


def sketch(
    elements: np.ndarray, offsets: np.ndarray, config: TreeConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash set's signature (one byte per token) and its first node in each tree.

    Output rows for empty sets are undefined.
    """
    values = np.append(elements, np.uint64(0)).astype(np.uint32)
    permuted = np.empty_like(values)
    tokens = np.empty((len(offsets) - 1, SIGNATURE_TOKENS), np.uint64)
    for token_index, seed in enumerate(
        arrays.odd_seeds(SIGNATURE_TOKENS).astype(np.uint32)
    ):
        np.multiply(values, seed, out=permuted)
        tokens[:, token_index] = np.minimum.reduceat(permuted, offsets)[:-1]
    tokens = arrays.mix64(tokens)
    nodes = np.tile(arrays.mix64(arrays.odd_seeds(config.count)), (len(tokens), 1))
    for _ in range(TOKENS_PER_STEP):
        indices = (nodes % SIGNATURE_TOKENS).astype(np.intp)
        nodes = arrays.mix64(nodes + np.take_along_axis(tokens, indices, axis=1))
    return tokens.astype(np.uint8), nodes.view(np.int64)


def candidate_edges(sketches: DataFrame, config: TreeConfig) -> DataFrame:
    """Return edges (``source``, ``target``) that transitively connect all candidate pairs.

    ``sketches`` has ``doc_id``, ``signature`` and ``first_nodes``. A node emits fewer edges than it
    has members, rather than one per pair. A large node is dense if its sets are so similar that
    splitting would replicate them instead of separating them; it is emitted as a single cluster.
    """
    assignments = sketches.select("doc_id", explode("first_nodes").alias("node"))
    # Most sets land in singleton nodes. Drop those before joining to avoid shuffling their signatures.
    members = _drop_singleton_nodes(assignments).join(
        sketches.select("doc_id", "signature"), "doc_id"
    )
    is_large = col("size") > TASK_SIZE
    small_nodes = []
    hub_edges = []
    while True:
        members, _, n_large_members = checkpoint_and_count(members, is_large)
        small_nodes.append(members.filter(~is_large))
        if not n_large_members:
            break
        large_nodes = members.filter(is_large)
        hubs, n_nodes, n_to_split = checkpoint_and_count(
            _find_hubs(large_nodes, config), isnull("hub")
        )
        large_nodes = large_nodes.join(frames.broadcast_if_small(hubs, n_nodes), "node")
        hub_edges.append(
            frames.filter_not_null(large_nodes, "hub")
            .select("doc_id", "hub")
            .toDF("source", "target")
        )
        if not n_to_split:
            break
        members = _drop_singleton_nodes(
            checkpoint(_expand_children(large_nodes.filter(isnull("hub")), config))
        )

    def search_nodes(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _NODE_BATCH_SIZE):
                yield _search(batch.slice(start, _NODE_BATCH_SIZE), config)

    member_list = sort_array(collect_list(struct("doc_id", "signature"))).alias(
        "members"
    )
    grouped = frames.union_all(small_nodes).groupBy("node").agg(member_list)
    local_edges = map_batches(grouped, search_nodes, "source long, target long")
    return frames.union_all([local_edges, *hub_edges])


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop single-member nodes and add the node's ``size`` to each remaining member."""
    sizes = members.groupBy("node").agg(F.count("*").alias("size"))
    return frames.join_lookup(members, sizes.filter("size > 1"), "node")


def _signature_token(signature: Column, index: Column) -> Column:
    return signature.substr(index + 1, lit(1))


def _find_hubs(members: DataFrame, config: TreeConfig) -> DataFrame:
    """Return the ``hub`` that all members of each dense node link to, or null for other nodes.

    Density is estimated from two random pairs of members. A wrong estimate costs time, but does
    not reduce recall.
    """

    def is_sample_similar(seed: int) -> Column:
        sample_key = xxhash64("node", "doc_id", lit(seed))
        left = min_by("signature", sample_key)
        right = max_by("signature", sample_key)
        indices = sequence(lit(0), lit(SIGNATURE_TOKENS - 1))
        matches = F.filter(
            indices, lambda i: _signature_token(left, i) == _signature_token(right, i)
        )
        return size(matches) >= config.crowded_agreement

    hub = when(is_sample_similar(0) & is_sample_similar(1), F.min("doc_id"))
    return members.groupBy("node").agg(hub.alias("hub"))


def _expand_children(members: DataFrame, config: TreeConfig) -> DataFrame:
    def hash_child(branch: Column) -> Column:
        indices = (
            pmod(xxhash64("node", branch, lit(step)), lit(SIGNATURE_TOKENS)).cast("int")
            for step in range(TOKENS_PER_STEP)
        )
        return xxhash64(
            "node", branch, *(_signature_token(col("signature"), i) for i in indices)
        )

    children = transform(sequence(lit(1), lit(config.branches)), hash_child)
    return members.select("doc_id", explode(children).alias("node"), "signature")


def _search(batch: pa.RecordBatch, config: TreeConfig) -> pa.RecordBatch:
    """Expand a batch of nodes to their leaves and link each member to its component's minimum id."""
    members = batch["members"].flatten()
    signatures = np.frombuffer(
        b"".join(members.field("signature").to_pylist()), np.uint8
    )
    signatures = signatures.reshape(-1, SIGNATURE_TOKENS)

    def count_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (signatures[left] == signatures[right]).sum(axis=1)

    nodes = batch["node"].to_numpy().view(np.uint64)
    nodes = np.repeat(nodes, batch["members"].value_lengths())
    rows, edges = np.arange(len(members)), []
    while len(rows):
        first, last = arrays.find_runs(nodes)
        sizes = last - first + 1
        in_leaf = np.repeat(sizes <= LEAF_SIZE, sizes)
        n_following = (np.repeat(last, sizes) - np.arange(len(rows))) * in_leaf
        for gap in range(1, n_following.max() + 1):
            pairs = rows[np.flatnonzero(n_following >= gap) + [[0], [gap]]]
            edges.append(pairs[:, count_matches(*pairs) >= config.min_agreement])

        hubs = np.repeat(rows[first], sizes)
        is_dense = (
            np.add.reduceat(count_matches(rows, hubs), first)
            >= sizes * config.crowded_agreement
        )
        in_dense_node = np.repeat(is_dense, sizes) & ~in_leaf
        edges.append([rows[in_dense_node], hubs[in_dense_node]])
        needs_split = ~(in_leaf | in_dense_node)
        rows, nodes = _branch(rows[needs_split], nodes[needs_split], signatures, config)

    ids, inverse = np.unique(members.field("doc_id").to_numpy(), return_inverse=True)
    min_ids = ids[arrays.label_components(len(ids), *inverse[np.hstack(edges)])]
    return pa.record_batch(
        {"source": ids[ids != min_ids], "target": min_ids[ids != min_ids]}
    )


def _branch(
    rows: np.ndarray, nodes: np.ndarray, signatures: np.ndarray, config: TreeConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Replicate each row per branch, hash its tokens to a child node, and sort by child."""
    rows = np.repeat(rows, config.branches)
    nodes = arrays.mix64(nodes[:, None] + arrays.odd_seeds(config.branches)).ravel()
    for _ in range(TOKENS_PER_STEP):
        nodes = arrays.mix64(nodes + signatures[rows, nodes % SIGNATURE_TOKENS])
    order = np.argsort(nodes, kind="stable")
    return rows[order], nodes[order]
