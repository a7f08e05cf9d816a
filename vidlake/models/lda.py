"""Latent Dirichlet allocation, fitted by expectation maximisation without shuffling documents.

Initialization and updates match ``LDA(optimizer="em")``, so the same seed gives the same topics.
That optimizer sends a vector for every word of every document in each iteration. Here each task
updates blocks of documents within its partition, and only topic-feature totals are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.clustering import LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import unwrap_udt

from vidlake.shipping import ship_package
from vidlake.storage import unique_name

# Shared by both Dirichlet priors: document-topic and topic-feature.
CONCENTRATION = 1.1

# An entry is one (document, feature) pair. A block's arrays should fit in the CPU cache.
BLOCK_ENTRIES = 2**13
TASK_ENTRIES = 2**23

# Above this many partitions, totals are summed in a shuffle rather than on the driver.
_COLLECTED_TOTALS = 8

# Spark's default, used to initialize a document's topic distribution during inference.
_GAMMA_SHAPE = 100.0


class _Block(NamedTuple):
    """A batch of whole documents as flat entry arrays, with per-document topic weights (``mixes``).

    ``features`` holds the block's distinct features, and ``places`` each entry's index into them.
    """

    lengths: np.ndarray
    features: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    mixes: np.ndarray | None = None


def fit(
    documents: DataFrame,
    features: int,
    entries: int,
    topics: int,
    updates: int,
    seed: int,
) -> LocalLDAModel:
    """Fit LDA to a ``features`` column of non-empty sparse vectors with ``entries`` total values."""
    spark = documents.sparkSession
    shape = (topics, features)
    ship_package(spark)
    vectors = documents.select(unwrap_udt("features").alias("vector"))
    rows = vectors.select("vector.indices", "vector.values").rdd
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * (1 + entries // (num_cores * TASK_ENTRIES))
    state = rows.mapPartitionsWithIndex(partial(_initialize_partition, shape, seed))
    counts = _persist_and_sum_counts(state)
    for _ in range(updates):
        smoothed = counts + (CONCENTRATION - 1)
        feature_probs = spark.sparkContext.broadcast(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        previous_state = state
        if state.getNumPartitions() > num_tasks:
            state = state.coalesce(num_tasks)
        state = state.mapPartitions(partial(_update_partition, feature_probs))
        counts = _persist_and_sum_counts(state)
        previous_state.unpersist()
        feature_probs.unpersist()
    state.unpersist()
    return _to_local_lda_model(spark, counts)


def _persist_and_sum_counts(state: RDD) -> np.ndarray:
    """Persist the blocks for the next iteration and sum the totals that end each partition."""
    state.persist(StorageLevel.MEMORY_AND_DISK)
    totals = state.filter(lambda item: not isinstance(item, _Block))
    if totals.getNumPartitions() <= _COLLECTED_TOTALS:
        return totals.reduce(add)
    per_topic = (
        totals.flatMap(enumerate).reduceByKey(add, _COLLECTED_TOTALS).collectAsMap()
    )
    return np.stack([per_topic[topic] for topic in sorted(per_topic)])


def _initialize_partition(
    shape: tuple[int, int], seed: int, partition: int, rows: Iterator[Row]
) -> Iterator:
    """Distribute each entry's weight randomly across the topics."""
    rng = _JavaRandom(seed + partition)
    totals = np.zeros(shape)
    for block in _build_blocks(rows):
        draws = rng.uniform(len(block.places) * shape[0]).reshape(-1, shape[0])
        yield _allocate_topic_weights(block, draws.T.copy(), totals)
    yield totals


def _update_partition(chances: Broadcast, state: Iterator) -> Iterator:
    """Redistribute each entry's weight by document-topic weight times topic-feature probability."""
    totals = np.zeros(chances.value.shape)
    for block in state:
        if isinstance(block, _Block):
            topic_scores = np.repeat(
                block.mixes + (CONCENTRATION - 1), block.lengths, axis=1
            )
            topic_scores *= chances.value.take(block.features, axis=1).take(
                block.places, axis=1
            )
            yield _allocate_topic_weights(block, topic_scores, totals)
    yield totals


def _allocate_topic_weights(
    block: _Block, topic_scores: np.ndarray, totals: np.ndarray
) -> _Block:
    """Split entry weights by ``topic_scores``, sum them per document and add them to ``totals``."""
    topic_scores *= block.weights / topic_scores.sum(axis=0)
    local_indices = block.places.astype(np.intp)
    for topic_totals, entry_weights in zip(totals, topic_scores):
        topic_totals[block.features] += np.bincount(local_indices, entry_weights)
    doc_offsets = block.lengths.cumsum() - block.lengths
    return block._replace(mixes=np.add.reduceat(topic_scores, doc_offsets, axis=1))


def _build_blocks(rows: Iterator[Row]) -> Iterator[_Block]:
    rows = iter(rows)
    while True:
        lengths, indices, weights = [], [], []
        for doc_indices, doc_weights in rows:
            lengths.append(len(doc_indices))
            indices += doc_indices
            weights += doc_weights
            if len(indices) >= BLOCK_ENTRIES:
                break
        if not lengths:
            return
        features, local_indices = np.unique(indices, return_inverse=True)
        local_indices = local_indices.astype(np.min_scalar_type(len(features)))
        yield _Block(np.array(lengths), features, local_indices, np.array(weights))


class _JavaRandom:
    """A vectorized implementation of ``java.util.Random.nextDouble``."""

    MULTIPLIER, INCREMENT, MASK = 0x5DEECE66D, 11, 2**48 - 1

    def __init__(self, seed: int):
        self.state = np.uint64((seed ^ self.MULTIPLIER) & self.MASK)
        self.factors = self.offsets = np.empty(0, np.uint64)

    def uniform(self, size: int) -> np.ndarray:
        steps = 2 * size
        if len(self.factors) < steps:
            self.factors = np.full(steps, self.MULTIPLIER, np.uint64).cumprod()
            self.offsets = (self.factors.cumsum() - self.factors + 1) * self.INCREMENT
        states = (self.factors[:steps] * self.state + self.offsets[:steps]) & self.MASK
        self.state = states[-1]
        return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2**53


def _to_local_lda_model(spark: SparkSession, counts: np.ndarray) -> LocalLDAModel:
    """Build a ``LocalLDAModel`` via the JVM, as the Python class cannot be built from a matrix."""
    (num_topics, num_features), spark_package = (
        counts.shape,
        spark._jvm.org.apache.spark,
    )
    matrix = DenseMatrix(num_features, num_topics, counts.ravel())
    hyperparams = DenseVector([CONCENTRATION] * num_topics), CONCENTRATION, _GAMMA_SHAPE
    constructor = spark_package.mllib.clustering.LocalLDAModel
    mllib_model = callJavaFunc(spark.sparkContext, constructor, matrix, *hyperparams)
    uid = f"lda_{unique_name()}"
    java_session = spark._jsparkSession
    return LocalLDAModel(
        spark_package.ml.clustering.LocalLDAModel(
            uid, num_features, mllib_model, java_session
        )
    )
