"""Model tests: held-out accuracy, absence of data leakage, and reproducibility."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from coinweir.analytics.entities import get_dated_articles
from coinweir.functions.times import as_utc, parse_epoch, parse_time
from coinweir.models import clusters, forecast, sentiment, themes
from coinweir.models.queries import TRAINED_BEFORE, news_sentiment_classifier
from coinweir.sources.tables import read_table, read_tables
from tests.builders import make_df, with_fetch_metadata
from tests.compare import to_multiset, collect_tuples


def test_classifier_beats_majority_baseline_regardless_of_partitioning(
    spark, data_dir, tmp_path
):
    news_df = read_table(spark, data_dir, "news_articles")
    rows = collect_tuples(
        sentiment.train_and_label(news_df, TRAINED_BEFORE, str(tmp_path / "first"))
    )
    true_labels = [label for _, label, _ in rows if label]
    accuracy = sum(label == predicted for _, label, predicted in rows) / len(
        true_labels
    )
    assert (
        accuracy
        >= max(map(true_labels.count, set(true_labels))) / len(true_labels) + 0.2
    )
    assert to_multiset(
        sentiment.train_and_label(
            news_df.repartition(5), TRAINED_BEFORE, str(tmp_path / "second")
        )
    ) == to_multiset(rows)


def test_saved_classifier_labels_new_text_without_truncation(spark, tmp_path):
    schema = "title string, summary string, label string"
    examples = [("Soars", None, "Bullish")] * 30 + [(None, "crash", "Bearish")] * 40
    sentiment.train(make_df(spark, schema, examples), str(tmp_path / "model"))
    sentiment.train(make_df(spark, schema, []), str(tmp_path / "untrained"))
    articles_df = make_df(
        spark,
        "id int, title string, summary string",
        [(1, None, "filler " * 9000 + "SOARS!"), (2, None, None)],
    )
    assert dict(
        collect_tuples(sentiment.predict(articles_df, str(tmp_path / "model")))
    ) == {1: "Bullish", 2: "Bearish"}
    assert dict(
        collect_tuples(sentiment.predict(articles_df, str(tmp_path / "untrained")))
    ) == {1: "Neutral", 2: "Neutral"}


def test_saved_classifier_predicts_same_labels_with_large_input_plan_without_retraining(
    request, spark, awkward_dir, tmp_path, monkeypatch
):
    labels = to_multiset(
        news_sentiment_classifier(spark, awkward_dir, str(tmp_path / "model"))
    )
    monkeypatch.delattr(sentiment, "train")
    request.getfixturevalue("as_if_large")
    assert (
        to_multiset(
            news_sentiment_classifier(spark, awkward_dir, str(tmp_path / "model"))
        )
        == labels
    )


def test_forecast_is_competitive_with_naive_baseline_and_saved_model_has_no_lookahead(
    spark, data_dir, tmp_path
):
    fear_greed_df, snapshots_df, news_df = read_tables(
        spark, data_dir, "fear_greed_readings", "index_snapshots", "news_articles"
    )
    rows = collect_tuples(
        forecast.backtest(
            fear_greed_df,
            snapshots_df,
            news_df,
            TRAINED_BEFORE,
            str(tmp_path / "model"),
        )
    )
    total_abs_error = sum(abs(actual - predicted) for _, actual, _, predicted in rows)
    assert total_abs_error <= 1.25 * sum(
        abs(actual - previous) for _, actual, previous, _ in rows
    )

    day = date(2025, 5, 1)
    point_in_time_df = forecast.examples(
        fear_greed_df.filter(
            F.coalesce(
                parse_epoch(F.col("epoch_seconds")), parse_time(F.col("update_time"))
            )
            < as_utc(day)
        ),
        snapshots_df.filter(parse_time(F.col("last_update")) < as_utc(day)),
        news_df.filter(parse_time(F.col("time_published")) < as_utc(day)),
    )
    predictions_df = forecast.predict(
        point_in_time_df.filter(F.col("day") == day),
        LinearRegressionModel.load(str(tmp_path / "model")),
    )
    assert collect_tuples(predictions_df) == [
        (day, None, *row[2:]) for row in rows if row[0] == day
    ]


def test_forecast_without_training_data_falls_back_to_previous_value(spark, tmp_path):
    fear_greed_df = make_df(
        spark,
        "fear_greed_readings",
        with_fetch_metadata(
            *({"update_time": f"2025050{day}T000000", "value": day} for day in (1, 2))
        ),
    )
    inputs = (
        fear_greed_df,
        make_df(spark, "index_snapshots", []),
        make_df(spark, "news_articles", []),
    )
    assert collect_tuples(
        forecast.backtest(*inputs, TRAINED_BEFORE, str(tmp_path / "model"))
    ) == [(date(2025, 5, 2), 2, 1, 1.0)]


def test_clusters_are_compact_and_reproducible(spark, data_dir, tmp_path):
    categories_df = read_table(spark, data_dir, "category_records")
    rows = collect_tuples(
        clusters.cluster_categories(categories_df, str(tmp_path / "centres"))
    )
    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    squared_distances = np.stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ],
        axis=1,
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum() <= 0.6 * (points**2).sum()
    )
    sizes_df = spark.read.parquet(str(tmp_path / "centres")).select("cluster", "size")
    assert dict(collect_tuples(sizes_df)) == dict(enumerate(np.bincount(labels)))
    assert to_multiset(
        clusters.cluster_categories(
            categories_df.repartition(5), str(tmp_path / "again")
        )
    ) == to_multiset(rows)


def test_identical_categories_form_one_cluster(spark, tmp_path):
    categories = with_fetch_metadata(
        *(
            {"id": name, "market_cap": 7.0, "volume": 3.0, "num_tokens": 3}
            for name in "abc"
        )
    )
    clustered_df = clusters.cluster_categories(
        make_df(spark, "category_records", categories), str(tmp_path / "centres")
    )
    assert {row.cluster for row in clustered_df.collect()} == {0}


def test_recovers_synthetic_themes_with_share_and_sentiment(spark):
    rng = random.Random(4)
    expected_themes = {
        "mining": (0.5, 120),
        "lawsuit": (-0.5, 60),
        "fund": (0.25, 60),
        "hack": (-1.0, 60),
    }
    articles = [
        {
            "url": f"{subject}/{i}",
            "time_published": "20250115T000000",
            "title": "the market",
            "summary": " ".join(
                f"{subject}{term_id}" for term_id in rng.sample(range(20), 8)
            ),
            "overall_sentiment_score": score,
        }
        for subject, (score, count) in expected_themes.items()
        for i in range(count)
    ]
    theme_rows = themes.monthly_themes(
        make_df(spark, "news_articles", with_fetch_metadata(*articles, *articles[:9])),
        theme_count=4,
    ).collect()
    assert len(theme_rows) == 4
    for row in theme_rows:
        (subject,) = {term.rstrip("0123456789") for term in row.top_terms.split(", ")}
        assert (row.avg_sentiment, row.article_count) == expected_themes[subject]
        assert row.share == pytest.approx(row.article_count / len(articles))


def test_rare_new_theme_and_dominant_theme_retain_top_terms(spark):
    def make_articles(
        subject: str, month: int, count: int, term_count: int
    ) -> list[dict]:
        text = " ".join(f"{subject}{term_id}" for term_id in range(term_count))
        published = f"20250{month}15T000000"
        return [
            {"url": f"{subject}{i}", "time_published": published, "summary": text}
            for i in range(count)
        ]

    background_articles = [
        row
        for subject in ("alpha", "beta", "gamma")
        for row in make_articles(subject, 1, 12, 7000)
    ]
    target_articles = make_articles("dominant", 2, 60, 8) + make_articles(
        "new", 3, 11, 8
    )
    news_df = make_df(
        spark,
        "news_articles",
        with_fetch_metadata(*background_articles, *target_articles),
    )
    theme_by_month = {
        row.month.month: row for row in themes.monthly_themes(news_df).collect()
    }
    for month, subject, count in ((2, "dominant", 60), (3, "new", 11)):
        assert theme_by_month[month].top_terms == ", ".join(
            f"{subject}{term_id}" for term_id in range(8)
        )
        assert (theme_by_month[month].article_count, theme_by_month[month].share) == (
            count,
            1,
        )


def test_every_dated_article_has_a_theme(spark, awkward_dir):
    news_df = read_table(spark, awkward_dir, "news_articles")
    theme_rows = themes.monthly_themes(news_df).collect()
    assert themes.NO_THEME in {row.theme for row in theme_rows}
    assert (
        sum(row.article_count for row in theme_rows)
        == get_dated_articles(news_df).count()
    )
