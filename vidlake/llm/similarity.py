"""Link documents by exact Jaccard similarity of full shingle sets, within clusters of any size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    greatest,
    isnull,
    lit,
    octet_length,
    row_number,
    sequence,
    sort_array,
    struct,
)

from vidlake.llm import arrays
from vidlake.llm.tasks import Batches, map_batches, apply_text_udf
from vidlake.llm.words import Words, chunk_by_size, encode_utf8
from vidlake.operators import frames
from vidlake.operators.graphs import find_component_roots
from vidlake.storage import checkpoint, checkpoint_and_count

# Target size, in documents and bytes of text, of the block that a task compares at a time.
BLOCK_DOCUMENTS = 256
BLOCK_BYTES = 2 << 20
# With at most this many unmatched documents (not connected to their cluster's anchor), comparing
# them with every block is cheaper than splitting their clusters first.
FEW_STRAYS = 8 * BLOCK_DOCUMENTS
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Similarity:
    """Two texts are linked if the Jaccard similarity of their shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text that has words, but too few for a shingle, is hashed whole as a single shingle.
        """
        words = Words(texts)
        shingles, offsets = words.shingles(self.shingle_words)
        sorted_shingles = (
            np.sort(hashes) for hashes in np.split(shingles, offsets[1:-1])
        )
        shingle_sets = [
            hashes[arrays.find_runs(hashes)[0]] for hashes in sorted_shingles
        ]
        for doc_index in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            normalized_text = b" ".join(
                words.spelled(*words.offsets[doc_index : doc_index + 2])
            )
            shingle_sets[doc_index] = np.array(
                [xxhash.xxh3_64_intdigest(normalized_text)], np.uint64
            )
        return shingle_sets

    def links(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the adjacency matrix of linked sets using incidence matrix products."""
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        elements = np.concatenate(shingle_sets)
        order = np.argsort(elements)
        first, last = arrays.find_runs(elements[order])
        first, counts = first[last > first], (last - first + 1)[last > first]
        set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
        intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        for start in range(0, len(first), _COLUMN_BATCH_SIZE):
            batch = slice(start, start + _COLUMN_BATCH_SIZE)
            columns = np.repeat(np.arange(len(first[batch])), counts[batch])
            incidence = np.zeros((len(shingle_sets), len(first[batch])), np.float32)
            incidence[
                set_indices[arrays.ranges(first[batch], counts[batch])], columns
            ] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        return 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )


def confirmed_components(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    may_split: bool = True,
) -> DataFrame:
    """Return the ``component`` of each ``doc_id`` transitively linked to a lower id in its cluster.

    A cluster is a connected component of the ``candidates`` edges (``source``, ``target``). The
    result is equivalent to an all-pairs comparison of ``texts`` within each cluster. A small
    cluster is processed as a single block.
    """
    is_large = col("n_blocks") > 1
    members = checkpoint(_assign_clusters(texts, candidates))
    blocked, _, large_member_count = checkpoint_and_count(
        _assign_blocks(members), is_large
    )
    components = _link_within_blocks(blocked.filter(~is_large), ["cluster"], similarity)
    if large_member_count:
        large_clusters = _filter_linkable(blocked.filter(is_large), similarity)
        components = components.union(
            find_component_roots(
                _links_across_blocks(large_clusters, similarity, may_split)
            )
        )
    return components.toDF("doc_id", "component")


def _assign_clusters(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the texts that appear in ``edges``, labelled with their ``cluster``."""
    roots = find_component_roots(edges)
    nodes = roots.select(explode(array("node", "component")), "component").distinct()
    clusters = frames.broadcast_if_small(
        *checkpoint_and_count(nodes.toDF("doc_id", "cluster"))
    )
    return texts.select("doc_id", "text").join(clusters, "doc_id")


def _assign_blocks(members: DataFrame) -> DataFrame:
    weight = greatest(octet_length("text"), lit(BLOCK_BYTES // BLOCK_DOCUMENTS))
    return frames.with_hash_blocks(members, ["cluster"], "doc_id", weight, BLOCK_BYTES)


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _shingles_column(similarity: Similarity) -> Column:
    return apply_text_udf(
        lambda chunk: pa.array(
            [hashes.view(np.int64) for hashes in similarity.sets(chunk)]
        ),
        "array<long>",
        col("text"),
    )


def _partner_bounds() -> tuple[Column, Column]:
    """Return aggregates giving lower bounds on any match's ``size`` and ``private`` counts."""
    return F.min("size").alias("least_size"), F.min("private").alias("least_private")


def _may_link(similarity: Similarity) -> Column:
    """Check whether the upper bound on a set's Jaccard similarity meets the threshold.

    The bound assumes a best-case match that shares all but the set's ``private`` shingles.
    """
    size = col("size")
    private_count = col("private")
    min_union_size = greatest(
        size + col("least_private"), private_count + col("least_size")
    )
    return 100 * (size - private_count) >= similarity.percent * min_union_size


def _filter_linkable(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep members that could be linked, adding their ``size`` and ``private`` shingle counts.

    A private shingle is unique to one member, so it adds to every union but to no intersection.
    This prunes pages that share only a template, without any pairwise comparison.
    """
    shingle_sets = _shingles_column(similarity)
    exploded = members.select(
        "cluster", "doc_id", explode_outer(shingle_sets).alias("shingle")
    )
    doc_frequencies = exploded.groupBy("cluster", "shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    stat_rows = members.withColumn("size", F.size(shingle_sets).cast("long"))
    stat_rows = stat_rows.unionByName(
        doc_frequencies.filter("holders = 1"), allowMissingColumns=True
    )
    doc_aggs = F.max("text").alias("text"), F.max("size").alias("size")
    private_count = F.count("holders").alias("private")
    doc_stats = checkpoint(
        stat_rows.groupBy("cluster", "doc_id").agg(*doc_aggs, private_count)
    )

    bounds = checkpoint_and_count(doc_stats.groupBy("cluster").agg(*_partner_bounds()))
    with_bounds = doc_stats.join(frames.broadcast_if_small(*bounds), "cluster")
    return with_bounds.filter(_may_link(similarity)).select(*doc_stats.columns)


def _rare_shingle_edges(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Generate candidate edges by prefix filtering (Xiao, Wang, Lin, Yu, 2008).

    The edges transitively connect all linked members, but not those that share only boilerplate.
    Each set is sorted by ascending shingle frequency. Two sets have no overlap before their first
    shared shingle, so they can only be linked if that shingle is in the prefix of both. For each
    shingle in its prefix, a member gets an edge to one representative member with that shingle.
    """
    join_keys = ["cluster", "shingle"]
    size = col("size")
    shingle = explode_outer(_shingles_column(similarity)).alias("shingle")
    exploded = members.select("cluster", "doc_id", size, shingle)
    with_frequency = frames.join_lookup(
        exploded, exploded.groupBy(*join_keys).count(), join_keys
    )
    frequency_rank = (
        row_number().over(Window.partitionBy("doc_id").orderBy("count", "shingle")) - 1
    )
    in_prefix = 100 * (size - col("private")) >= similarity.percent * size
    prefixes = checkpoint(
        with_frequency.withColumn("private", frequency_rank)
        .filter(in_prefix)
        .filter("count > 1")
    )

    representative = F.min(struct("private", "doc_id")).doc_id.alias("target")
    with_bounds = frames.join_lookup(
        prefixes,
        prefixes.groupBy(*join_keys).agg(representative, *_partner_bounds()),
        join_keys,
    )
    return with_bounds.filter(_may_link(similarity)).select(
        col("doc_id").alias("source"), "target"
    )


def _links_across_blocks(
    members: DataFrame, similarity: Similarity, may_split: bool
) -> DataFrame:
    """Return edges that span each component of linked documents in multi-block clusters.

    A representative member (the anchor) is replicated to every block, which connects a group of
    near duplicates in linear time. Only unmatched members, which have no path to the anchor, are
    then compared with all blocks. Many unmatched members indicate several groups sharing one
    template, so their clusters are split first.
    """
    members = checkpoint(_assign_blocks(members))
    anchors = frames.top_per_group(
        members, ["cluster"], ["private", desc("size"), "doc_id"], 1
    )
    anchors, count = checkpoint_and_count(anchors)
    replicated_anchors = anchors.withColumn("block", _explode_range("n_blocks"))
    with_anchors = members.unionByName(replicated_anchors, allowMissingColumns=True)
    links = checkpoint(
        _link_within_blocks(
            with_anchors, ["cluster", "block"], similarity, isnull("rank")
        )
    )

    anchor_ids = frames.broadcast_if_small(
        anchors.select(col("doc_id").alias("target")), count
    )
    connected = (
        links.join(anchor_ids, "target", "semi")
        .select("source")
        .union(anchors.select("doc_id"))
    )
    unmatched, count = checkpoint_and_count(
        members.join(connected.toDF("doc_id"), "doc_id", "anti")
    )
    if may_split and count > FEW_STRAYS:
        clusters_to_split = frames.semi_join_keys(
            members, unmatched.select("cluster").distinct()
        )
        edges = _rare_shingle_edges(clusters_to_split, similarity)
        return links.union(
            confirmed_components(clusters_to_split, edges, similarity, may_split=False)
        )
    return links.union(_stray_links(unmatched, members, similarity)) if count else links


def _stray_links(
    unmatched: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each block of unmatched members with every block in the same cluster."""
    blocked = _assign_blocks(
        unmatched.withColumnRenamed("n_blocks", "cluster_blocks").drop("block")
    )
    blocked = blocked.withColumnsRenamed(
        {"block": "stray_block", "n_blocks": "stray_blocks"}
    )
    block_counts = checkpoint_and_count(
        blocked.select("cluster", "stray_blocks").distinct()
    )
    cluster_members = members.join(frames.broadcast_if_small(*block_counts), "cluster")
    block_pairs = blocked.withColumn(
        "block", _explode_range("cluster_blocks")
    ).unionByName(
        cluster_members.withColumn("stray_block", _explode_range("stray_blocks")),
        allowMissingColumns=True,
    )
    return _link_within_blocks(
        block_pairs, ["cluster", "block", "stray_block"], similarity
    )


def _link_within_blocks(
    members: DataFrame, block: list[str], similarity: Similarity, *order: Column
) -> DataFrame:
    """Return an edge from each non-root document to its component's root within the block.

    The root is the component's first document, sorted by ``order`` and then by id.
    """
    sorted_members = sort_array(collect_list(struct(*order, "doc_id", "text"))).alias(
        "members"
    )

    def link_blocks(batches: Batches) -> Batches:
        blocks = (row.values for batch in batches for row in batch["members"])
        for chunk in chunk_by_size(blocks, lambda block_rows: block_rows.nbytes):
            edges = np.hstack(
                [_find_component_roots(block_rows, similarity) for block_rows in chunk]
            )
            sources, targets = edges[:, edges[0] != edges[1]]
            yield pa.record_batch({"source": sources, "target": targets})

    members_by_block = members.groupBy(*block).agg(sorted_members).select("members")
    return map_batches(members_by_block, link_blocks, "source long, target long")


def _find_component_roots(block: pa.StructArray, similarity: Similarity) -> np.ndarray:
    ids = block.field("doc_id").to_numpy()
    shingle_sets = [
        hashes
        for chunk in chunk_by_size(encode_utf8(block.field("text")))
        for hashes in similarity.sets(chunk)
    ]
    root_indices = arrays.label_components(
        len(ids), *np.nonzero(np.triu(similarity.links(shingle_sets), 1))
    )
    return np.array([ids, ids[root_indices]])
