"""Comment text analytics: keywords, frequent words and spam campaigns. Text is never truncated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    length,
    log,
    xxhash64,
)

from vidlake.entities import COMMENT
from vidlake.functions.text import wording, words
from vidlake.functions.times import utc_day, week_start
from vidlake.operators.frames import (
    filter_not_null,
    join_lookup,
    top_per_group,
    with_column_evaluated_once,
    semi_join_keys,
)
from vidlake.operators.repeats import merge_duplicates
from vidlake.storage import checkpoint


def count_words(texts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` per group, with map-side partial aggregation."""
    tokens = texts.select(*group_cols, explode(words("text")).alias("word"))
    return tokens.groupBy(*tokens.columns).agg(count("*").alias("occurrences"))


def extract_channel_keywords(comments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each channel's top keywords by TF-IDF, treating its comments as one document."""
    texts = filter_not_null(merge_duplicates(comments, COMMENT), "channel_id", "text")
    counts = checkpoint(count_words(texts, "channel_id"))
    channel_count = counts.select("channel_id").distinct().count()
    doc_freqs = counts.groupBy("word").agg(count("*").alias("channels_using"))
    distinctive_words = doc_freqs.filter(col("channels_using") < channel_count)
    score = col("occurrences") * log(channel_count / col("channels_using"))
    scored = join_lookup(counts, distinctive_words, "word").withColumn("score", score)
    # Round to six decimals so that mathematically equal scores tie despite floating-point error.
    order = [F.round("score", 6).desc(), "word"]
    return top_per_group(scored, ["channel_id"], order, top_n).select(
        "channel_id", "rank", "word", "occurrences", "channels_using", "score"
    )


def find_frequent_words(comments: DataFrame, one_in: int = 500) -> DataFrame:
    """Return exact counts of words with a weekly relative frequency of at least ``1 / one_in``."""
    texts = filter_not_null(merge_duplicates(comments, COMMENT), "published_at", "text")
    counts = count_words(texts, week_start(utc_day("published_at")).alias("week_start"))
    # One row per calendar week, so this is small enough to broadcast at any scale.
    weekly_totals = counts.groupBy("week_start").agg(
        F.sum("occurrences").alias("total_words")
    )
    is_frequent = col("occurrences") * one_in >= col("total_words")
    return counts.join(broadcast(weekly_totals), "week_start").filter(is_frequent)


def detect_spam_campaigns(
    comments: DataFrame, min_length: int = 30, min_videos: int = 3
) -> DataFrame:
    """Find long comment texts repeated across videos, with their reach and author counts.

    Nearly all normalized texts are unique. A first pass counts their hashes to find candidates
    that occur often enough to qualify, and only those are grouped by their full text.
    """

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        df = with_column_evaluated_once(df, "wording", wording("text"))
        long_texts = df.filter(length("wording") >= min_length)
        return long_texts.withColumn("hash", xxhash64("wording"))

    hash_counts = normalize_and_hash(comments).groupBy("hash").count()
    candidate_hashes = hash_counts.filter(col("count") >= min_videos).select("hash")
    campaigns = (
        semi_join_keys(
            normalize_and_hash(merge_duplicates(comments, COMMENT)), candidate_hashes
        )
        .groupBy("wording")
        .agg(
            count("*").alias("comments"),
            count_distinct("video_id").alias("videos"),
            count_distinct("channel_id").alias("channels"),
            count_distinct("author").alias("authors"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )
    return campaigns.filter(col("videos") >= min_videos)
