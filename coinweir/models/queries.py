"""Train models on the collected tables in ``data_dir`` and save them to a new folder (shared scratch by default)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coinweir.models import clusters, forecast, sentiment, themes
from coinweir.sources.tables import read_table
from coinweir.workspace import new_scratch_path

# Data on or after this date is held out of training.
TRAINED_BEFORE = date(2025, 4, 1)


def news_sentiment_classifier(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on article text and predict labels for held-out and unlabelled articles.

    If ``model_folder`` already contains a model, it is reused and training is skipped.
    """
    news = read_table(spark, data_dir, "news_articles")
    return sentiment.train_and_label(
        news, TRAINED_BEFORE, model_folder or new_scratch_path(spark, "sentiment-model")
    )


def fear_greed_forecast(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Return one-day-ahead forecasts of the closing fear-and-greed value alongside the actual values."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("fear_greed_readings", "index_snapshots", "news_articles")
    )
    return forecast.backtest(
        *inputs,
        TRAINED_BEFORE,
        model_folder or new_scratch_path(spark, "forecast-model")
    )


def category_clusters(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Group coin categories into four clusters."""
    categories = read_table(spark, data_dir, "category_records")
    return clusters.cluster_categories(
        categories, model_folder or new_scratch_path(spark, "cluster-centres")
    )


def news_theme_discovery(
    spark: SparkSession, data_dir: str, theme_count: int = themes.THEME_COUNT
) -> DataFrame:
    """Discover themes in article text and return their monthly share and sentiment."""
    return themes.monthly_themes(
        read_table(spark, data_dir, "news_articles"), theme_count
    )
