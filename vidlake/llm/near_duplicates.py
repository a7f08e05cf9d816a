"""Near-duplicate document detection and removal.

1. Sketch every text in one pass and deduplicate documents with identical shingle sets.
2. Cluster the sketches with Chosen Path trees to generate candidates.
3. Re-read only the candidate texts and verify their matches on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, first, inline

from vidlake.llm import arrays, chosen_path, corpus
from vidlake.llm.similarity import Similarity, confirmed_components
from vidlake.llm.tasks import apply_text_udf
from vidlake.operators import frames
from vidlake.storage import checkpoint

RECALL = 0.999_999


def group_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity(), recall: float = RECALL
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag per document.

    ``component_id`` is the minimum id in the connected component, and that document is kept. There
    are no false positive edges, and a pair exactly at the threshold is found with probability
    ``recall``. Words are split on ASCII whitespace, with A to Z lower-cased.

    A null text or one without words matches nothing. Rows are deduplicated by id, keeping the text
    that sorts last. Rows with a null id are excluded.
    """
    return _assign_components(
        corpus.deduplicate_by_id(corpus.select_texts_with_id(documents)),
        similarity,
        recall,
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity(), recall: float = RECALL
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns. Rows with a null id are kept."""
    documents = corpus.deduplicate_by_id(documents)
    components = _assign_components(
        corpus.select_texts_with_id(documents), similarity, recall
    )
    return corpus.exclude_ids(
        documents, components.filter(~col("kept")).select("doc_id")
    )


def _assign_components(
    texts: DataFrame, similarity: Similarity, recall: float
) -> DataFrame:
    tree_config = chosen_path.TreeConfig.for_recall(similarity.percent / 100, recall)
    sketches = checkpoint(_compute_sketches(texts, similarity, tree_config))
    # Identical sets have identical sketches, so it does not matter which row first() picks.
    sketch_aggs = (first(name).alias(name) for name in ("signature", "first_nodes"))
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    distinct_sets = checkpoint(
        by_fingerprint.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )
    components = confirmed_components(
        texts, chosen_path.candidate_edges(distinct_sets, tree_config), similarity
    )

    component_lookup = distinct_sets.join(components, "doc_id", "left").select(
        "fingerprint", coalesce("component", "doc_id").alias("component")
    )
    component_id = coalesce("component", "doc_id")
    return frames.join_lookup(sketches, component_lookup, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _compute_sketches(
    texts: DataFrame, similarity: Similarity, tree_config: chosen_path.TreeConfig
) -> DataFrame:
    def sketch_chunk(chunk: list[bytes]) -> pa.Array:
        shingle_sets = similarity.sets(chunk)
        sizes = [len(shingles) for shingles in shingle_sets]
        offsets = arrays.lengths_to_offsets(sizes)
        signatures, nodes = chosen_path.sketch(
            np.concatenate(shingle_sets), offsets, tree_config
        )
        columns = {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "signature": [signature.tobytes() for signature in signatures],
            "first_nodes": list(nodes),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = (
        "n_shingles long, fingerprint binary, signature binary, first_nodes array<long>"
    )
    return texts.select(
        "doc_id", inline(array(apply_text_udf(sketch_chunk, schema, col("text"))))
    )
