"""Topic modelling of comments with latent Dirichlet allocation.

A single comment is too short to infer a topic from, so each video's comments form one document.
Every training iteration uses every word of every document.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDAModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    explode,
    flatten,
    inline,
    lit,
    log2,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from vidlake.entities import COMMENT
from vidlake.functions.text import words
from vidlake.models import lda
from vidlake.operators.frames import filter_not_null
from vidlake.operators.repeats import merge_duplicates
from vidlake.operators.tallies import merge_counts_by_key
from vidlake.session import get_shuffle_partitions
from vidlake.storage import checkpoint

TOPIC_MIX_SCHEMA = "channel_id string, topic int, share double, leading_words string"

# Words are hashed into this many features, which bounds model size regardless of vocabulary size.
NUM_FEATURES = 2**18
NUM_TOP_WORDS = 8
NUM_ITERATIONS = 20

_VIDEO_KEY = ("channel_id", "video_id")


def compute_topic_distribution(
    comments: DataFrame, topics: int = 12, seed: int = 1
) -> DataFrame:
    """Return every topic's ``share`` and top words for each channel whose comments have words."""
    texts = filter_not_null(merge_duplicates(comments, COMMENT), "channel_id", "text")
    word_counts = checkpoint(_count_words_per_video(texts))
    feature_counts = checkpoint(_count_features_per_video(word_counts))
    videos_per_feature = (
        feature_counts.select(explode("items").alias("feature"))
        .groupBy("feature")
        .count()
    )
    doc_freqs = dict(
        sorted((str(feature), freq) for feature, freq in videos_per_feature.collect())
    )
    if not doc_freqs:
        return comments.sparkSession.createDataFrame([], TOPIC_MIX_SCHEMA)

    documents = checkpoint(_build_document_vectors(feature_counts, doc_freqs))
    model = lda.fit(
        documents, len(doc_freqs), sum(doc_freqs.values()), topics, NUM_ITERATIONS, seed
    )
    labels = lit(_get_top_words(model, list(doc_freqs), word_counts))
    topic_shares = posexplode(vector_to_array("topicDistribution")).alias(
        "topic", "share"
    )
    return (
        model.setSeed(seed)
        .transform(documents)
        .select("channel_id", "weight", topic_shares)
        .groupBy("channel_id", "topic")
        .agg((F.sum(col("share") * col("weight")) / F.sum("weight")).alias("share"))
        .withColumn("leading_words", labels[col("topic")])
    )


def _feature_index(word: Column | str) -> Column:
    return pmod(xxhash64(word), lit(NUM_FEATURES)).cast("int")


def _count_words_per_video(texts: DataFrame) -> DataFrame:
    """Count words per video. A heavily commented video is split across several tasks and rows."""
    rebalanced = texts.select(*_VIDEO_KEY, "text").hint("rebalance", *_VIDEO_KEY)
    ones = array_repeat(lit(1).cast("bigint"), size("items"))
    tokenized = rebalanced.withColumn("items", words("text")).withColumn(
        "occurrences", ones
    )
    return merge_counts_by_key(tokenized, _VIDEO_KEY).filter(size("items") > 0)


def _count_features_per_video(word_counts: DataFrame) -> DataFrame:
    """Return one row of hashed feature counts per video, with at most ``NUM_FEATURES`` items."""
    hashed = word_counts.withColumn("items", transform("items", _feature_index))
    # Documents are small but costly to process, so fix the partition count to avoid AQE coalescing.
    return merge_counts_by_key(
        hashed.repartition(
            get_shuffle_partitions(word_counts.sparkSession), *_VIDEO_KEY
        ),
        _VIDEO_KEY,
    )


def _build_document_vectors(
    feature_counts: DataFrame, doc_freqs: dict[str, int]
) -> DataFrame:
    """Build each video's TF-IDF ``features``, given the videos per feature in ``doc_freqs``.

    Counts are log-scaled, which bounds the document size even for the most commented video.
    IDF downweights common words, which replaces a stop word list in any language.
    """

    def repeat_by_log_count(feature: Column, occurrences: Column) -> Column:
        return array_repeat(
            feature.cast("string"), ceil(log2(occurrences + 1)).cast("int")
        )

    bag = flatten(zip_with("items", "occurrences", repeat_by_log_count)).alias("bag")
    weight = aggregate(
        "occurrences", lit(0).cast("bigint"), lambda acc, x: acc + x
    ).alias("weight")
    num_docs = feature_counts.count()
    idf = Vectors.dense(
        [math.log((num_docs + 1) / freq) for freq in doc_freqs.values()]
    )
    stages = [
        CountVectorizerModel.from_vocabulary(
            list(doc_freqs), inputCol="bag", outputCol="uses"
        ),
        ElementwiseProduct(scalingVec=idf, inputCol="uses", outputCol="features"),
    ]
    return (
        PipelineModel(stages)
        .transform(feature_counts.select(*_VIDEO_KEY, bag, weight))
        .drop("bag", "uses")
    )


def _get_top_words(
    model: LDAModel, vocabulary: list[str], word_counts: DataFrame
) -> list[str]:
    """Return each topic's top features, each shown as the most frequent word that hashes to it."""
    topic_rows = sorted(model.describeTopics(NUM_TOP_WORDS).collect())
    top_features = [
        [int(vocabulary[index]) for index in topic.termIndices] for topic in topic_rows
    ]
    exploded = word_counts.select(inline(arrays_zip("items", "occurrences"))).toDF(
        "word", "occurrences"
    )
    is_top_feature = col("feature").isin(
        [feature for features in top_features for feature in features]
    )
    candidates = exploded.withColumn("feature", _feature_index("word")).filter(
        is_top_feature
    )
    word_totals = candidates.groupBy("feature", "word").agg(
        F.sum("occurrences").alias("uses")
    )
    word_by_feature = dict(
        word_totals.groupBy("feature")
        .agg(F.max(struct("uses", "word"))["word"])
        .collect()
    )
    return [
        ", ".join(word_by_feature[feature] for feature in features)
        for features in top_features
    ]
