"""Segments of videos with similar reach and engagement."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log1p

from vidlake.entities import VIDEO
from vidlake.operators.repeats import get_latest_snapshots
from vidlake.storage import checkpoint

FEATURE_COLUMNS = ["reach", "like_level", "comment_level"]


def build_engagement_features(videos: DataFrame) -> DataFrame:
    """Return each video's latest views, likes per view and comments per view, on a log scale."""
    is_valid = (
        (col("view_count") > 0) & (col("like_count") >= 0) & (col("comment_count") >= 0)
    )
    reach = log1p("view_count")
    return (
        get_latest_snapshots(videos, VIDEO)
        .filter(is_valid)
        .select(
            "video_id",
            reach.alias("reach"),
            (log1p("like_count") - reach).alias("like_level"),
            (log1p("comment_count") - reach).alias("comment_level"),
        )
    )


def segment(videos: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return the engagement features with a ``segment`` from k-means on the standardized values."""
    features = checkpoint(build_engagement_features(videos))
    if len(features.take(2)) < 2:
        return features.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*features.columns, "segment")
    )
