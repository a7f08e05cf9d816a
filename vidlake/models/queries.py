"""Entry points that run each model on a data folder."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vidlake.entities import COMMENT, VIDEO
from vidlake.functions.times import utc_midnight
from vidlake.models import forecast, recommendations, segments, sentiment, topics
from vidlake.operators.repeats import merge_duplicates
from vidlake.sources.folder import DataFolder, read_lake
from vidlake.sources.warehouse import Warehouse, create_scratch_warehouse
from vidlake.storage import checkpoint, scratch_folder

logger = logging.getLogger(__name__)

# The last day of training data for backtests. Later data is held out for evaluation.
BACKTEST_CUTOFF = dt.date(2023, 12, 31)


def train_sentiment_model(
    spark: SparkSession, data_dir: str, model_path: str = ""
) -> DataFrame:
    """Train on 80% of the labelled posts, save the model, and score the held-out 20%."""
    training, held_out = sentiment.split_posts(
        DataFolder(spark, data_dir).labelled_posts()
    )
    model = sentiment.train(training)
    model_path = model_path or scratch_folder(spark)
    predictions = checkpoint(sentiment.predict(held_out, model))
    metrics = sentiment.evaluate(predictions)
    sentiment.save(model, metrics, model_path)
    logger.info(
        "saved the sentiment model to %s: %s", model_path, metrics.first().asDict()
    )
    return predictions


def score_comment_sentiment(
    spark: SparkSession,
    data_dir: str,
    model_path: str = "",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Score and store every comment's sentiment using a saved model or one trained on all posts."""
    source = DataFolder(spark, data_dir)
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        model = sentiment.train(
            sentiment.build_training_examples(source.labelled_posts())
        )
    scored = sentiment.with_score(
        merge_duplicates(source.lake(COMMENT).read(), COMMENT), model
    )
    table = scored.select("comment_id", "video_id", "score")
    return (warehouse or create_scratch_warehouse(spark)).replace_table(
        "comment_sentiment", table
    )


def forecast_video_views(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = BACKTEST_CUTOFF,
    horizon: int = 7,
) -> DataFrame:
    """Return each video's predicted and actual views ``horizon`` days after the cutoff."""
    return forecast.backtest(read_lake(spark, data_dir, VIDEO), cutoff, horizon)


def segment_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the videos into five segments of similar reach and engagement."""
    return segments.segment(read_lake(spark, data_dir, VIDEO))


def recommend_channels(
    spark: SparkSession, data_dir: str, cutoff: dt.date = BACKTEST_CUTOFF
) -> DataFrame:
    """Recommend five new channels to each commenter, using comments through the cutoff date."""
    in_training_period = col("published_at") < utc_midnight(
        cutoff + dt.timedelta(days=1)
    )
    return recommendations.recommend(
        read_lake(spark, data_dir, COMMENT).filter(in_training_period)
    )


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's distribution over comment topics, with each topic's top words."""
    return topics.compute_topic_distribution(read_lake(spark, data_dir, COMMENT))
