"""Tests for word count aggregation and LDA topic fitting. The comment data is synthetic."""

import random

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from tests.support import make_df, make_lake_df, rows, settings
from vidlake.entities import COMMENT
from vidlake.models import lda, topics
from vidlake.operators.tallies import merge_counts_by_key
from vidlake.storage import checkpoint


def count_shuffles(spark, action):
    def next_shuffle_id():
        return spark.sparkContext._jsc.sc().newShuffleId()

    start_id = next_shuffle_id()
    action()
    return next_shuffle_id() - start_id - 1


def test_merge_counts_sums_across_arrow_batches_and_handles_null_keys(spark):
    counts = (
        [("a", ["x", "y", "x"], [1, 2, 3])] * 5
        + [(None, ["x"], [7])] * 3
        + [("b", [], [])]
    )
    schema = "name string, items array<string>, occurrences array<bigint>"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = rows(
            merge_counts_by_key(make_df(spark, schema, counts).coalesce(1), ["name"])
        )
    assert actual == [(None, ["x"], [21]), ("a", ["x", "y"], [20, 10]), ("b", [], [])]


def test_lda_matches_spark_em_optimizer_with_same_seed(spark):
    rng = random.Random(3)
    term_weights = [
        {n: rng.uniform(0.1, 5) for n in rng.sample(range(300), 100)}
        for _ in range(200)
    ]
    documents_df = spark.createDataFrame(
        [(Vectors.sparse(300, weights),) for weights in term_weights], ["features"]
    )
    documents_df = checkpoint(documents_df.coalesce(2))
    expected = LDA(k=3, seed=5, maxIter=3, optimizer="em", docConcentration=[1.1]).fit(
        documents_df
    )
    actual = lda.fit(
        documents_df, features=300, entries=20_000, topics=3, updates=3, seed=5
    )
    np.testing.assert_allclose(
        actual.topicsMatrix().toArray(), expected.topicsMatrix().toArray(), 1e-9
    )


def test_lda_iterations_do_not_shuffle_documents(spark):
    comments = [
        {
            "channel_id": "c",
            "video_id": f"v{n % 5}",
            "comment_id": str(n),
            "text": f"a{n % 7} b{n}",
        }
        for n in range(30)
    ]
    comments_df = make_lake_df(spark, COMMENT, comments)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            count_shuffles(
                spark, lambda: topics.compute_topic_distribution(comments_df, topics=2)
            )
            < topics.NUM_ITERATIONS
        )
