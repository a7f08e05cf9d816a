"""Validate results with no SQL equivalent using brute force, error bounds or holdout accuracy."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    length,
    lit,
    timestamp_seconds,
)

from tests.support import dense_page_rank, make_df, make_lake_df, rows, sql_connection
from vidlake.crosscheck import with_shared_ctes
from vidlake.entities import COMMENT, VIDEO
from vidlake.marts import audiences
from vidlake.marts import queries as marts
from vidlake.models import (
    forecast,
    queries,
    recommendations,
    segments,
    sentiment,
    topics,
)
from vidlake.sources.folder import read_lake


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_data):
    return str(sample_data / "sf0.01" if request.param == "sample" else awkward_data)


@pytest.fixture
def sample_dir(sample_data):
    return str(sample_data / "sf0.01")


def select(data_dir, sql):
    table = sql_connection(data_dir).sql(with_shared_ctes(sql)).to_arrow_table()
    return list(zip(*table.to_pydict().values()))


def test_influence_matches_page_rank_over_author_channel_transitions(spark, data_dir):
    interactions = select(
        data_dir,
        """-- uses: merged_comments
        SELECT author, channel_id FROM merged_comments
        WHERE author IS NOT NULL AND channel_id IS NOT NULL AND published_at IS NOT NULL
        ORDER BY author, published_at, comment_id""",
    )
    pairs = itertools.pairwise(interactions)
    transitions = Counter(
        (a[1], b[1]) for a, b in pairs if a[0] == b[0] and a[1] != b[1]
    )
    channels = sorted({channel for _, channel in interactions})
    scores = dense_page_rank(channels, transitions, 20)
    assert rows(marts.channel_influence(spark, data_dir)) == [
        (
            channel,
            pytest.approx(scores[channel], rel=1e-10),
            sum(transitions[source, channel] for source in channels),
            sum(transitions[channel, target] for target in channels),
        )
        for channel in channels
    ]


def test_approx_commenter_counts_are_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    exact = select(
        data_dir,
        """SELECT channel_id, week, count(DISTINCT author)
        FROM (SELECT *, date_trunc('week', published_at)::DATE AS week FROM comment_lake)
        WHERE author IS NOT NULL AND channel_id IS NOT NULL AND week IS NOT NULL
        GROUP BY CUBE (channel_id, week)""",
    )
    estimates = {
        row[:2]: row[2] for row in rows(marts.approx_unique_commenters(spark, data_dir))
    }
    assert estimates == pytest.approx({row[:2]: row[2] for row in exact}, rel=0.03)


def test_hll_sketch_size_is_bounded_at_high_cardinality(spark):
    comments_df = spark.range(300_000).select(
        lit("c").alias("channel_id"),
        col("id").cast("string").alias("author"),
        timestamp_seconds(lit(0)).alias("published_at"),
    )
    sketches_df = audiences.build_daily_commenter_sketches(comments_df)
    [(size, estimate)] = rows(
        sketches_df, length("sketch"), hll_sketch_estimate("sketch")
    )
    assert size < 17_000
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_approx_view_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = "-- uses: daily_views\nSELECT date, list(view_count) FROM daily_views GROUP BY date"
    views = dict(select(data_dir, sql))
    actual = rows(marts.approx_view_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        itertools.product(sorted(views), (25, 50, 90, 99))
    )
    for date, percentile, count, estimate in actual:
        ranks = [
            n for n, value in enumerate(sorted(views[date]), 1) if value == estimate
        ]
        assert count == len(views[date])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 1000 + 1
        )


def test_sentiment_model_beats_majority_baseline_on_holdout_and_reloads(
    spark, sample_dir, tmp_path
):
    path = str(tmp_path / "model")
    holdout = rows(queries.train_sentiment_model(spark, sample_dir, path))
    errors = sum(label != prediction for _, label, _, prediction in holdout)
    assert len(holdout) > 150
    assert errors <= min(Counter(row[1] for row in holdout).values()) / 2
    report = spark.read.json(f"{path}/evaluation").first()
    assert report.false_positives + report.false_negatives == errors
    assert report.accuracy == pytest.approx(1 - errors / len(holdout))

    texts_df = make_df(
        spark, "text string", zip(["I love it", "I LOVE IT", "the worst", "", None])
    )
    scores = dict(rows(sentiment.with_score(texts_df, PipelineModel.load(path))))
    assert scores["I love it"] == scores["I LOVE IT"] > scores[""] > scores["the worst"]
    assert scores[None] is None


def test_save_replaces_existing_model_but_not_unrelated_files(
    spark, sample_data, tmp_path
):
    small_data_dir = str(sample_data / "sf0.001")
    for _ in range(2):
        queries.train_sentiment_model(spark, small_data_dir, str(tmp_path / "model"))
    assert len(list(tmp_path.glob("model.earlier/*/stages"))) == 1
    with pytest.raises(FileExistsError):
        sentiment.save(None, spark.range(0), str(tmp_path))


def test_duplicate_posts_do_not_leak_between_training_and_holdout(spark):
    posts = [
        (4, 5, "a"),
        (0, 5, "b"),
        (0, -10, "c"),
        (4, 6, "d"),
        (None, 7, "e"),
        (4, None, "f"),
    ]
    splits = sentiment.split_posts(
        make_df(spark, "target int, id bigint, text string", posts)
    )
    training, holdout = (
        rows(split_df, "id", "target_new", "text") for split_df in splits
    )
    assert (training, holdout) == ([(6, 1, "d")], [(-10, 0, "c"), (5, 1, "b")])


def test_sentiment_scores_cover_non_null_texts_and_reflect_polarity(spark, sample_dir):
    sql = (
        "-- uses: merged_comments\nSELECT comment_id, lower(text) FROM merged_comments"
    )
    texts = dict(select(sample_dir, sql))
    scored = rows(
        queries.score_comment_sentiment(spark, sample_dir), "comment_id", "score"
    )
    assert [(comment_id, score is None) for comment_id, score in scored] == [
        (comment_id, texts[comment_id] is None) for comment_id in sorted(texts)
    ]
    positive_mean, negative_mean = (
        np.mean(
            [
                score
                for comment_id, score in scored
                if word in (texts[comment_id] or "").split()
            ]
        )
        for word in ("love", "worst")
    )
    assert positive_mean > negative_mean + 0.3


def test_forecast_is_within_tolerance_without_lookahead_bias(spark, sample_dir):
    backtest = rows(queries.forecast_video_views(spark, sample_dir))
    assert all(predicted >= baseline for _, baseline, predicted, _ in backtest)
    growth_rows = [row[1:] for row in backtest if (row[3] or 0) > row[1]]
    errors = [
        abs(predicted - actual) / (actual - baseline)
        for baseline, predicted, actual in growth_rows
    ]
    assert len(errors) > 100 and np.median(errors) < 0.3

    cutoff = queries.BACKTEST_CUTOFF
    history_df = read_lake(spark, sample_dir, VIDEO).where(col("date") <= cutoff)
    assert rows(forecast.forecast_views(history_df, cutoff, 7)) == [
        row[:3] for row in backtest
    ]


def test_forecast_handles_videos_with_no_history_or_decreasing_views(spark):
    cutoff = dt.date(2024, 1, 2)
    observations = [
        ("new", 2, 10),
        ("falling", 1, 50),
        ("falling", 2, 40),
        ("gone", 1, 5),
    ]
    snapshots = [
        {
            "video_id": video_id,
            "date": cutoff.replace(day=day_of_month),
            "view_count": views,
        }
        for video_id, day_of_month, views in observations
    ]
    forecast_df = forecast.forecast_views(
        make_lake_df(spark, VIDEO, snapshots), cutoff, 7
    )
    assert rows(forecast_df) == [("falling", 40, 40.0), ("new", 10, 80.0)]


def test_segmentation_converges_with_low_within_cluster_variance(spark, sample_dir):
    result_pdf = queries.segment_videos(spark, sample_dir).toPandas()
    points = result_pdf[segments.FEATURE_COLUMNS].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result_pdf.segment) == set(range(5))
    centroids = np.array(
        [points[result_pdf.segment == n].mean(axis=0) for n in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == result_pdf.segment).mean() >= 0.98
    assert ((points - centroids[result_pdf.segment]) ** 2).sum() <= 0.45 * (
        points**2
    ).sum()


@pytest.mark.parametrize("count", [1, 7])
def test_identical_videos_share_a_segment(spark, count):
    snapshot = {
        "date": dt.date(2024, 1, 1),
        "view_count": 9,
        "like_count": 1,
        "comment_count": 0,
    }
    videos_df = make_lake_df(
        spark, VIDEO, [{"video_id": str(n), **snapshot} for n in range(count)]
    )
    assert rows(segments.segment(videos_df), "segment") == [(0,)] * count


def get_channels_by_author(data_dir, before):
    """Return the channels each author commented on, either before 2024 or from 2024 onward."""
    sql = f"""SELECT author, list(DISTINCT channel_id) FROM comment_lake
        WHERE author IS NOT NULL AND channel_id IS NOT NULL
            AND (published_at < '2024-01-01') = {before}
        GROUP BY author"""
    return {author: set(channels) for author, channels in select(data_dir, sql)}


def test_recommendations_are_unseen_channels_and_beat_popularity_baseline(
    spark, data_dir
):
    history = get_channels_by_author(data_dir, before=True)
    holdout = get_channels_by_author(data_dir, before=False)
    popularity = Counter(itertools.chain(*history.values()))
    by_popularity = sorted(
        popularity, key=lambda channel: (-popularity[channel], channel)
    )
    recommended = defaultdict(list)
    for author, *recommendation in rows(queries.recommend_channels(spark, data_dir)):
        recommended[author].append(recommendation)
    assert set(recommended) <= set(history)

    hits = baseline_hits = 0
    for author in history:
        unseen = [
            channel for channel in by_popularity if channel not in history[author]
        ]
        ranks, channels, scores = (
            [row[n] for row in recommended[author]] for n in range(3)
        )
        assert ranks == list(range(1, min(5, len(unseen)) + 1))
        assert len(set(channels) & set(unseen)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits += bool(holdout.get(author, set()) & set(channels))
        baseline_hits += bool(holdout.get(author, set()) & set(unseen[:5]))
    if len(popularity) >= 20:
        assert hits > 1.25 * baseline_hits


def test_authors_least_frequent_channel_contributes_recommendations(spark):
    history = {f"fan{n}": [f"a{n % 5}", f"b{n % 5}"] for n in range(20)}
    history |= {f"other{n}": [f"more popular {n % 20}"] for n in range(120)}
    history["wide"] = [f"a{n}" for n in range(5) for _ in range(5 - n)]
    comments = [
        {"author": a, "channel_id": channel}
        for a, channels in history.items()
        for channel in channels
    ]
    result_df = recommendations.recommend(make_lake_df(spark, COMMENT, comments)).where(
        "author = 'wide'"
    )
    assert rows(result_df, "rank", "channel_id") == [(n + 1, f"b{n}") for n in range(5)]


def test_topic_model_separates_channels_with_distinct_vocabularies(spark):
    rng = random.Random(6)
    word_prefixes = {"cooking": "pan", "music": "song"}
    comments = [
        {
            "channel_id": channel,
            "video_id": f"{channel}{n}",
            "comment_id": f"{channel}{n}",
            "text": " ".join(
                ["the", *(f"{prefix}{rng.randrange(40)}" for _ in range(10))]
            ),
        }
        for channel, prefix in word_prefixes.items()
        for n in range(80)
    ]
    # Add one channel with only the most frequent word and one with only a unique word.
    comments += [
        {"channel_id": word, "comment_id": word, "text": word}
        for word in ("the", "rare")
    ]
    result_pdf = topics.compute_topic_distribution(
        make_lake_df(spark, COMMENT, [*comments, {}]), topics=2
    ).toPandas()
    assert result_pdf.groupby("channel_id").share.sum().tolist() == pytest.approx(
        [1] * 4
    )
    dominant_pdf = result_pdf[
        (result_pdf.share > 0.8) & result_pdf.channel_id.isin(word_prefixes)
    ]
    assert sorted(dominant_pdf.channel_id) == sorted(word_prefixes)
    for channel, words in zip(dominant_pdf.channel_id, dominant_pdf.leading_words):
        assert all(
            word.startswith(word_prefixes[channel]) for word in words.split(", ")
        )
