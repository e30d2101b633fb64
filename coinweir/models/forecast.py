"""Forecast the next day's closing fear-and-greed value.

The index changes little from day to day, so a ridge regression is fitted on the daily change only.
Regularization shrinks uninformative features toward zero, leaving a persistence (previous-day) forecast.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinweir.analytics import entities
from coinweir.functions.numbers import finite
from coinweir.functions.times import parse_time, utc_day
from coinweir.operators.evaluation import with_non_null_column
from coinweir.operators.latest import get_latest_per_key
from coinweir.workspace import checkpoint

_RIDGE_PENALTY = 1.0


def _daily_news_sentiment(news: DataFrame) -> DataFrame:
    # Deduplicate within each day only: redating an article later must not change an earlier day's features.
    dated = with_non_null_column(
        news.filter("url IS NOT NULL"),
        "day",
        utc_day(parse_time(F.col("time_published"))),
    )
    scores = get_latest_per_key(dated, ["day", "url"], ["overall_sentiment_score"])
    return scores.groupBy("day").agg(
        F.avg(finite(F.col("overall_sentiment_score"))).alias("sentiment")
    )


def _over_trailing_days(days: int, aggregate: Column) -> Column:
    return aggregate.over(Window.orderBy(F.unix_date("day")).rangeBetween(1 - days, 0))


def examples(readings: DataFrame, snapshots: DataFrame, news: DataFrame) -> DataFrame:
    """Build one example per ``day`` that follows a day with a reading, with ``features`` from earlier days only.

    ``actual`` is null if the day has no reading yet. Missing features are imputed as zero (no change).
    """
    daily_inputs = (
        entities.get_daily_fear_greed(readings)
        .join(entities.get_daily_closes(snapshots), "day", "full")
        .join(_daily_news_sentiment(news), "day", "full")
    )
    value, close = F.col("value"), F.col("close")
    feature_exprs = (
        value - 50,
        value - _over_trailing_days(2, F.first(value, ignorenulls=True)),
        value - _over_trailing_days(7, F.avg(value)),
        F.log(close) - F.log(_over_trailing_days(2, F.first(close, ignorenulls=True))),
        F.log(close) - F.log(_over_trailing_days(8, F.first(close, ignorenulls=True))),
        F.tanh("sentiment"),
        F.tanh(_over_trailing_days(7, F.avg("sentiment"))),
    )
    # Round off floating-point noise in the averages, which depends on summation order.
    features = F.array(
        *(F.round(F.coalesce(expr, F.lit(0.0)), 9) for expr in feature_exprs)
    )
    return daily_inputs.select(
        F.date_add("day", 1).alias("day"),
        F.max(value)
        .over(Window.orderBy(F.unix_date("day")).rangeBetween(1, 1))
        .alias("actual"),
        value.alias("previous_value"),
        features.alias("features"),
    ).filter("previous_value IS NOT NULL")


def train(train_df: DataFrame, model_folder: str) -> LinearRegressionModel:
    """Fit the day-over-day change on the output of :func:`examples` and save the model to a new folder."""
    changes = train_df.filter("actual IS NOT NULL").selectExpr(
        "features", "double(actual - previous_value) AS label"
    )
    regression = LinearRegression(
        regParam=_RIDGE_PENALTY, solver="normal", predictionCol="change"
    )
    model = regression.fit(
        changes.withColumn("features", array_to_vector(F.col("features")))
    )
    model.write().save(model_folder)
    return model


def predict(examples_df: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Replace the ``features`` from :func:`examples` with ``predicted`` (the previous value if there is no model)."""
    vectors = examples_df.withColumn("features", array_to_vector(F.col("features")))
    predictions = (
        model.transform(vectors) if model else vectors.withColumn("change", F.lit(0.0))
    )
    clamped = F.least(
        F.greatest(F.col("previous_value") + F.col("change"), F.lit(0.0)), F.lit(100.0)
    )
    return predictions.select(
        "day", "actual", "previous_value", F.round(clamped, 6).alias("predicted")
    )


def backtest(
    readings: DataFrame,
    snapshots: DataFrame,
    news: DataFrame,
    cutoff_date: date,
    model_folder: str,
) -> DataFrame:
    """Train on the days before ``cutoff_date`` and forecast each remaining day that has an actual value."""
    labelled = checkpoint(
        examples(readings, snapshots, news).filter("actual IS NOT NULL")
    )
    train_df = labelled.filter(F.col("day") < cutoff_date)
    model = None if train_df.isEmpty() else train(train_df, model_folder)
    return predict(labelled.filter(F.col("day") >= cutoff_date), model)
