"""Binary sentiment classification: positive versus non-positive text.

The model is naive Bayes over the words and emoji present in a text. Training takes two counting
passes regardless of the number of posts, and scoring needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, lit, when

from vidlake import storage
from vidlake.entities import POSITIVE
from vidlake.functions.text import WORD_PATTERN
from vidlake.operators.frames import filter_not_null
from vidlake.operators.profile import binarize

# Words are hashed into this many features, which bounds model size regardless of vocabulary size.
NUM_FEATURES = 2**20

# Uppercasing before lowercasing also case-folds pairs such as "ß" and "SS".
_TOKENIZE_SQL = rf"""
SELECT *, transform(
    regexp_extract_all(lower(upper(coalesce(text, ''))), r'{WORD_PATTERN}|\p{{So}}', 0),
    word -> string(pmod(xxhash64(word), {NUM_FEATURES}))
) AS tokens
FROM __THIS__
"""


def build_training_examples(posts: DataFrame) -> DataFrame:
    """Return posts that have a label and text, with ``target_new`` set to 1 for positive ones."""
    return binarize(
        filter_not_null(posts, "target", "text"), "target", POSITIVE, "target_new"
    )


def split_posts(posts: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split posts into training and held-out sets, deduplicated by ID so that none is in both."""
    deduplicated = (
        filter_not_null(posts, "id", "target", "text")
        .groupBy("id")
        .agg(F.max("target").alias("target"), F.max("text").alias("text"))
    )
    examples = build_training_examples(deduplicated)
    is_held_out = col("id") % folds == 0
    return examples.filter(~is_held_out), examples.filter(is_held_out)


def train(examples: DataFrame) -> PipelineModel:
    """Fit a model that needs only a ``text`` column, and can be saved and loaded on its own."""
    # Add the same word once per class, so that both classes exist even if the examples lack one.
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).select(
        lit("a"), "id"
    )
    stages = [
        SQLTransformer(statement=_TOKENIZE_SQL),
        # The vocabulary can hold every feature. Indexing only observed ones limits smoothing to them.
        CountVectorizer(
            inputCol="tokens", outputCol="features", binary=True, vocabSize=NUM_FEATURES
        ),
        NaiveBayes(labelCol="target_new"),
    ]
    labelled = examples.select("text", "target_new").union(dummy_examples)
    return Pipeline(stages=stages).fit(storage.checkpoint(labelled.hint("rebalance")))


def save(model: PipelineModel, metrics: DataFrame, path: str) -> None:
    """Save a model with its ``evaluation`` metrics. An existing one moves to ``<path>.earlier``."""
    spark = metrics.sparkSession
    path = path.rstrip("/")
    run_id = storage.unique_name()
    if storage.exists(spark, path) and not storage.exists(spark, f"{path}/stages"):
        raise FileExistsError(f"{path} exists and holds no model")
    staging_path = f"{path}.staging/{run_id}"
    model.save(staging_path)
    metrics.write.json(f"{staging_path}/evaluation")
    if storage.exists(spark, path):
        storage.move(spark, path, f"{path}.earlier/{run_id}")
    storage.move(spark, staging_path, path)


def with_score(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the estimated probability that ``text`` is positive; null for null text."""
    score = when(isnotnull("text"), vector_to_array("probability")[1])
    return model.transform(texts).select(*texts.columns, score.alias("score"))


def predict(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each example's true label, score and predicted label."""
    predicted = (col("score") > 0.5).cast("int").alias("predicted")
    return with_score(examples, model).select("id", "target_new", "score", predicted)


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy and confusion matrix counts for :func:`predict` output."""
    actual = col("target_new") == 1
    predicted = col("predicted") == 1
    return predictions.agg(
        avg((actual == predicted).cast("int")).alias("accuracy"),
        count_if(actual & predicted).alias("true_positives"),
        count_if(~actual & predicted).alias("false_positives"),
        count_if(actual & ~predicted).alias("false_negatives"),
        count_if(~actual & ~predicted).alias("true_negatives"),
    )
